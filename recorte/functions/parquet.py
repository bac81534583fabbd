"""Read footer metadata from Parquet files stored in a binary column.

Spark has no built-in function for this, so the footer is parsed with Arrow. It is sliced out in the JVM first, so
only a few kilobytes are sent to Python regardless of file size.
"""

import itertools
import numbers
from collections.abc import Callable
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, conv, substring, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from recorte.frames import column
from recorte.functions.codes import MUNICIPALITY_DIGITS
from recorte.functions.instants import from_nanoseconds

# Arrow raises any of these for invalid Parquet data, depending on which part of the file is corrupt.
CORRUPT_FILE_ERRORS = (
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
    OSError,
    UnicodeDecodeError,
)

FOOTER_COUNTS_TYPE = pa.struct(
    {"linhas": pa.int64(), "row_groups": pa.int32(), "colunas": pa.int32()}
)
LEAF_COLUMNS_TYPE = pa.list_(
    pa.struct({"column_name": pa.string(), "physical_type": pa.string()})
)
ROW_GROUPS_TYPE = pa.list_(
    pa.struct(
        {
            "min_key": pa.string(),
            "max_key": pa.string(),
            "linhas": pa.int64(),
            "bytes": pa.int64(),
        }
    )
)
# Min/max range that covers every municipality code.
FULL_CODE_RANGE = ("", chr(0x10FFFF))

# A Parquet file ends with the footer, its 4-byte little-endian length, and a 4-byte magic number.
TRAILER_BYTES = 8
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
NANOSECONDS_KEY = "nanoseconds"


def parse_footer(tail: bytes | None) -> pq.FileMetaData | None:
    """Parse the Parquet footer at the end of `tail`. Return None if it is missing or invalid."""
    try:
        return pq.read_metadata(pa.BufferReader(tail)) if tail else None
    except CORRUPT_FILE_ERRORS:
        return None


def get_footer_counts(footer: pq.FileMetaData | None) -> tuple[int, int, int] | None:
    """Return the number of rows, row groups and leaf columns."""
    return (
        None
        if footer is None
        else (footer.num_rows, footer.num_row_groups, footer.num_columns)
    )


def get_leaf_columns(footer: pq.FileMetaData | None) -> list[tuple[str, str]] | None:
    """Return the dotted path and physical type of each leaf column."""
    return (
        None
        if footer is None
        else [(leaf.path, leaf.physical_type) for leaf in footer.schema]
    )


def get_row_group_stats(footer: pq.FileMetaData | None, size: int) -> list[tuple]:
    """Return each row group's min and max municipality code, row count and prorated share of the file's `size`."""
    if footer is None:
        return [(*FULL_CODE_RANGE, None, size)]
    groups = [footer.row_group(index) for index in range(footer.num_row_groups)]
    paths = [leaf.path for leaf in footer.schema]
    group_chunks = [
        {path: group.column(index) for index, path in enumerate(paths)}
        for group in groups
    ]
    offsets = list(
        itertools.accumulate(
            sum(chunk.total_compressed_size for chunk in chunks.values())
            for chunks in group_chunks
        )
    )
    shares = [
        stop - start
        for start, stop in itertools.pairwise(
            [0, *(size * end // (offsets[-1] or 1) for end in offsets)]
        )
    ]
    group_info = zip(groups, group_chunks, shares, strict=True)
    return [
        (*_get_code_range(chunks.get("id_municipio")), group.num_rows, share)
        for group, chunks, share in group_info
    ]


def _get_code_range(
    chunk: pq.ColumnChunkMetaData | None,
) -> tuple[str | None, str | None]:
    if chunk is None or (stats := chunk.statistics) is None:
        return FULL_CODE_RANGE
    if not stats.has_min_max:
        return (None, None) if stats.null_count == chunk.num_values else FULL_CODE_RANGE
    if type(stats.min) is int:
        clamped = (
            min(max(bound, 0), 10**MUNICIPALITY_DIGITS - 1)
            for bound in (stats.min, stats.max)
        )
        return tuple(map(_format_code, clamped))
    return (stats.min, stats.max) if isinstance(stats.min, str) else FULL_CODE_RANGE


def infer_spark_schema(file: pq.ParquetFile) -> str | None:
    """Return the Spark read schema of a file as JSON, or None if the file has unsupported types.

    Null-typed columns are omitted because Spark cannot read them. It cannot read nanosecond timestamps either, so
    those are read as longs and tagged for `decode_nanosecond_columns`.
    """
    footer = file.metadata
    # Check the writer: Arrow preserves Spark's schema metadata when it rewrites a file, even if the types change.
    if (footer.created_by or "").startswith("parquet-mr") and SPARK_SCHEMA_KEY in (
        footer.metadata or {}
    ):
        return footer.metadata[SPARK_SCHEMA_KEY].decode()
    typed_fields = [
        field for field in file.schema_arrow if not pa.types.is_null(field.type)
    ]
    if any(
        pa.types.is_nested(field.type) and "timestamp[ns" in str(field.type)
        for field in typed_fields
    ):
        return None
    try:
        return StructType(
            [_to_spark_field(file, field) for field in typed_fields]
        ).json()
    except PySparkTypeError:
        return None


def _to_spark_field(file: pq.ParquetFile, field: pa.Field) -> StructField:
    if not pa.types.is_timestamp(field.type) or field.type.unit != "ns":
        return StructField(
            field.name, from_arrow_type(field.type, prefer_timestamp_ntz=True)
        )
    if dict(get_leaf_columns(file.metadata))[field.name] == "INT96":
        return StructField(field.name, TimestampType())
    arrays = (
        batch[0].cast(pa.int64())
        for batch in file.iter_batches(columns=[field.name], use_threads=False)
    )
    has_sub_micros = file.metadata.num_rows > 0 and any(
        (array.drop_null().to_numpy() % 1000).any() for array in arrays
    )
    decode_options = {"is_zoned": field.type.tz is not None, "is_finer": has_sub_micros}
    return StructField(
        field.name, LongType(), metadata={NANOSECONDS_KEY: decode_options}
    )


def read_municipality_codes(file: pq.ParquetFile) -> set[str | None]:
    """Return a file's distinct municipality codes as strings, zero-padding whole numbers. None means a missing code."""
    if not file.metadata.num_rows:
        return set()
    if "id_municipio" not in file.schema_arrow.names:
        return {None}
    batches = file.iter_batches(columns=["id_municipio"], use_threads=False)
    return {
        _format_code(value)
        for batch in batches
        for value in batch[0].unique().to_pylist()
    }


def _format_code(value: object) -> str | None:
    if isinstance(value, numbers.Number) and value % 1 == 0:
        return str(int(value)).zfill(MUNICIPALITY_DIGITS)
    return None if value is None else str(value)


def decode_nanosecond_columns(df: DataFrame) -> DataFrame:
    """Convert the columns tagged by `infer_spark_schema` to timestamps, or to strings if precision would be lost."""
    tagged = {
        field.name: field.metadata[NANOSECONDS_KEY]
        for field in df.schema
        if NANOSECONDS_KEY in field.metadata
    }
    decoded = {
        name: from_nanoseconds(column(name), **decode_options)
        for name, decode_options in tagged.items()
    }
    return df.withColumns(decoded) if decoded else df


def make_arrow_udf(
    parse_fn: Callable[[pa.Scalar], Any], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `parse_fn` to each binary value."""

    def parse_batch(values: pa.Array) -> pa.Array:
        return pa.array([parse_fn(value) for value in values], return_type)

    # Marked non-deterministic only to keep the optimizer from copying the call into every filter on its result.
    return arrow_udf(parse_batch, from_arrow_type(return_type)).asNondeterministic()


def _read_counts(tail: pa.Scalar) -> tuple[int, int, int] | None:
    return get_footer_counts(parse_footer(tail.as_py()))


def _read_leaf_columns(tail: pa.Scalar) -> list[tuple[str, str]] | None:
    return get_leaf_columns(parse_footer(tail.as_py()))


def _footer_bytes(content: Column) -> Column:
    big_endian = concat(*(substring(content, offset, 1) for offset in (-5, -6, -7, -8)))
    length = conv(F.hex(big_endian), 16, 10).try_cast("long") + TRAILER_BYTES
    valid_length = when(length <= F.length(content), length.try_cast("int"))
    return substring(content, -valid_length, valid_length)


def footer_counts(content: Column) -> Column:
    """Return a struct of `linhas`, `row_groups` and `colunas` (leaf columns), or null for invalid Parquet data."""
    return make_arrow_udf(_read_counts, FOOTER_COUNTS_TYPE)(_footer_bytes(content))


def footer_leaves(content: Column) -> Column:
    """Return an array of `column_name` (dotted path) and `physical_type` structs, or null for invalid Parquet data."""
    return make_arrow_udf(_read_leaf_columns, LEAF_COLUMNS_TYPE)(_footer_bytes(content))
