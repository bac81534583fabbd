"""Losslessly decode stored files with different schemas into one table with the union of their columns."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, inline
from pyspark.sql.types import DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from recorte.frames import unique_column_name
from recorte.functions.exact import find_common_type
from recorte.functions.parquet import CORRUPT_FILE_ERRORS, make_arrow_udf
from recorte.stores.records import (
    get_municipality_codes,
    open_parquet_file,
    iter_record_batches,
)

# A field is `large` if it contains an integer that would lose precision as a double.
FIELD_TYPE = pa.struct({"name": pa.string(), "type": pa.string(), "large": pa.bool_()})
SUMMARY_TYPE = pa.struct(
    {"codes": pa.list_(pa.string()), "fields": pa.list_(FIELD_TYPE)}
)


def summary(content: Column) -> Column:
    """Return a file's distinct municipality `codes` and its `fields`, or null if it is corrupt.

    The whole file is decoded so that corruption is detected up front.
    """
    return make_arrow_udf(_summarize_file, SUMMARY_TYPE)(content)


def _summarize_file(content: pa.Scalar) -> dict | None:
    codes = set()
    large_int_fields = set()
    nanosecond_fields = set()
    try:
        schema = open_parquet_file(content).schema_arrow
        for batch in iter_record_batches(content):
            codes.update(pc.unique(get_municipality_codes(batch)).to_pylist())
            for field, values in zip(batch.schema, batch.columns, strict=True):
                if pa.types.is_int64(field.type) and not _fits_type(
                    values, pa.float64()
                ):
                    large_int_fields.add(field.name)
                if pa.types.is_timestamp(field.type) and not _fits_type(
                    values, pa.timestamp("us", field.type.tz)
                ):
                    nanosecond_fields.add(field.name)
    except CORRUPT_FILE_ERRORS:
        return None
    spark_types = {
        field.name: (
            StringType()
            if field.name in nanosecond_fields
            else _to_spark_type(field.type)
        )
        for field in schema
    }
    return {
        "codes": list(codes),
        "fields": [
            (name, data_type.json(), name in large_int_fields)
            for name, data_type in spark_types.items()
        ],
    }


def _fits_type(values: pa.Array, target_type: pa.DataType) -> bool:
    try:
        values.cast(target_type)
    except pa.ArrowInvalid:
        return False
    return True


def _to_spark_type(arrow_type: pa.DataType) -> DataType:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    except PySparkTypeError:
        return StringType()


def infer_dataset_schemas(summaries_df: DataFrame) -> dict[str, dict[str, DataType]]:
    """Merge the files' `summary` fields per `tipo`, mapping every column except `id_municipio` to a common type."""
    fields_df = summaries_df.select("tipo", inline("summary.fields")).where(
        col("name") != "id_municipio"
    )
    merged_df = fields_df.groupBy("tipo", "name").agg(
        collect_set("type"), bool_or("large")
    )
    schemas = defaultdict(dict)
    for tipo, name, json_types, has_large_ints in sorted(merged_df.collect()):
        variants = StructType.fromJson(
            {
                "fields": [
                    {"name": name, "type": json.loads(json_type)}
                    for json_type in json_types
                ]
            }
        )
        schemas[tipo][name] = find_common_type(
            (field.dataType for field in variants), has_large_ints
        )
    return schemas


def decode(
    files: DataFrame, origin: Sequence[str], columns: Mapping[str, DataType]
) -> DataFrame:
    """Decode each file's `content` into rows with the `origin` columns, `id_municipio` as a string, and `columns`.

    If `files` has a `keep` array column, only records with those municipality codes are returned. A record column whose
    name collides with an earlier column gets the suffix `_origem`.
    """
    schema = StructType(
        [StructField(name, files.schema[name].dataType) for name in origin]
    )
    for name, data_type in [("id_municipio", StringType()), *columns.items()]:
        schema.add(unique_column_name(name, schema.names), data_type)
    return files.mapInArrow(
        partial(_records, origin, list(columns), to_arrow_schema(schema)), schema
    )


def _records(
    origin: Sequence[str],
    names: list[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    target_types = schema.types[len(origin) + 1 :]
    for file_batch in batches:
        for row_index in range(file_batch.num_rows):
            for record_batch in iter_record_batches(file_batch["content"][row_index]):
                if "keep" in file_batch.schema.names:
                    record_batch = record_batch.filter(
                        pc.is_in(
                            get_municipality_codes(record_batch),
                            file_batch["keep"][row_index].values,
                        )
                    )
                origin_arrays = [
                    pa.repeat(file_batch[name][row_index], record_batch.num_rows)
                    for name in origin
                ]
                data_arrays = [
                    _conform_column(record_batch, name, target_type)
                    for name, target_type in zip(names, target_types, strict=True)
                ]
                yield pa.record_batch(
                    [
                        *origin_arrays,
                        get_municipality_codes(record_batch),
                        *data_arrays,
                    ],
                    schema,
                )


def _conform_column(
    batch: pa.RecordBatch, name: str, target_type: pa.DataType
) -> pa.Array:
    if name not in batch.schema.names:
        return pa.nulls(batch.num_rows, target_type)
    values = batch[name]
    if pa.types.is_nested(values.type) and not pa.types.is_nested(target_type):
        json_strings = [
            None if value is None else json.dumps(value, default=str)
            for value in values.to_pylist()
        ]
        return pa.array(json_strings, target_type)
    return values.cast(target_type, safe=False)
