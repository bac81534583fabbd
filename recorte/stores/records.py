"""Read records from Parquet files that are stored in a binary column or referenced by URI.

Schemas drift between releases (columns are added, dropped or change type), so Arrow decodes each file with its own
schema. Operations that span multiple files are left to Spark.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from recorte.errors import StoreError
from recorte.functions.codes import MUNICIPALITY_DIGITS
from recorte.sources.filesystem import resolve_filesystem


def iter_record_batches(
    content: pa.Scalar, columns: Sequence[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Iterate over a file's records in batches of bounded size, ignoring requested `columns` that are not in the file."""
    parquet_file = open_parquet_file(content)
    available_columns = (
        None
        if columns is None
        else [name for name in columns if name in parquet_file.schema_arrow.names]
    )
    return (
        parquet_file.iter_batches(columns=available_columns, use_threads=False)
        if parquet_file.metadata.num_rows
        else iter(())
    )


def open_parquet_file(content: pa.Scalar) -> pq.ParquetFile:
    """Open a Parquet file from a binary value (zero-copy) or from a URI (read lazily)."""
    if isinstance(content, pa.StringScalar):
        filesystem, path = resolve_filesystem(content.as_py())
        try:
            file = filesystem.open_input_file(path)
        except OSError as error:
            raise StoreError(
                f"{content} cannot be reached, which is not to be taken for damage."
            ) from error
        return pq.ParquetFile(file)
    return pq.ParquetFile(pa.BufferReader(content.as_buffer()))


def get_string_column(records: pa.RecordBatch, name: str) -> pa.Array:
    """Return a column cast to string, or all nulls if the column is missing."""
    if name not in records.schema.names:
        return pa.nulls(records.num_rows, pa.string())
    return records[name].cast(pa.string())


def get_municipality_codes(records: pa.RecordBatch) -> pa.Array:
    """Return `id_municipio` as strings, zero-padding integer codes, or all nulls if the column is missing."""
    codes = get_string_column(records, "id_municipio")
    is_integer = "id_municipio" in records.schema.names and pa.types.is_integer(
        records["id_municipio"].type
    )
    return pc.utf8_lpad(codes, MUNICIPALITY_DIGITS, "0") if is_integer else codes
