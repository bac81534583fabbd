"""Distributed file listing, hashing and reading, with results exposed as DataFrames.

Spark's `binaryFile` source is unsuitable here. It skips zero-byte files and names starting with `.` or `_`, which are
exactly the files that validation must detect, and it loads each file fully into memory, with a 2 GB limit.
"""

import hashlib
import io
import itertools
import shutil
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from recorte.frames import create_local_df
from recorte.functions.parquet import (
    FOOTER_COUNTS_TYPE,
    CORRUPT_FILE_ERRORS,
    LEAF_COLUMNS_TYPE,
    ROW_GROUPS_TYPE,
    TRAILER_BYTES,
    make_arrow_udf,
    read_municipality_codes,
    get_footer_counts,
    get_leaf_columns,
    parse_footer,
    get_row_group_stats,
    infer_spark_schema,
)
from recorte.sources.filesystem import resolve_filesystem, whole_file
from recorte.workspace import materialize, spread

DIR_ENTRIES_TYPE = pa.list_(
    pa.struct({"arquivo": pa.string(), "tamanho_bytes": pa.int64()})
)
INSPECTION_TYPE = pa.struct({"sha256": pa.string(), "counts": FOOTER_COUNTS_TYPE})
CONTENTS_TYPE = pa.struct({"schema": pa.string(), "codes": pa.list_(pa.string())})
LINES_SCHEMA = pa.schema({"uri": pa.string(), "byte": pa.int64(), "texto": pa.string()})
LINES_PER_BATCH = 10_000
READ_BYTES = 8 << 20


def _map_paths(
    func: Callable[[fs.FileSystem, str], Any],
    return_type: pa.DataType,
    root: str,
    path: Column,
) -> Column:
    """Apply `func` to each path, relative to the URI `root`, in an Arrow UDF. Null paths yield null."""

    def map_batch(paths: pa.Array) -> pa.Array:
        system, base_path = resolve_filesystem(root)
        root_fs = fs.SubTreeFileSystem(base_path, system)
        return pa.array(
            [
                None if rel_path is None else func(root_fs, rel_path)
                for rel_path in paths.to_pylist()
            ],
            return_type,
        )

    return arrow_udf(map_batch, from_arrow_type(return_type)).asNondeterministic()(path)


def _size(info: fs.FileInfo) -> int | None:
    return info.size if info.is_file else None


def _list_entries(
    system: fs.FileSystem, folder: str, recursive: bool
) -> list[tuple[str, int | None]]:
    file_infos = system.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
    )
    return [(info.path, _size(info)) for info in file_infos]


def _read_footer(file: pa.NativeFile) -> pq.FileMetaData | None:
    # Keep I/O separate from parsing, so disk or network errors fail the task instead of being mistaken for corruption.
    size = file.size()
    footer_length = (
        int.from_bytes(file.read_at(4, max(size - TRAILER_BYTES, 0)), "little")
        + TRAILER_BYTES
    )
    return parse_footer(
        file.read_at(footer_length, size - footer_length)
        if footer_length <= size
        else None
    )


def _read_footer_from_path(system: fs.FileSystem, path: str) -> pq.FileMetaData | None:
    with system.open_input_file(path) as file:
        return _read_footer(file)


def _inspect_file(system: fs.FileSystem, path: str) -> tuple:
    digest = hashlib.sha256()
    with system.open_input_file(path) as file:
        while chunk := file.read_buffer(min(file.size(), READ_BYTES)):
            digest.update(chunk)
        return digest.hexdigest(), get_footer_counts(_read_footer(file))


def _count_records(system: fs.FileSystem, path: str) -> int:
    with system.open_input_file(path) as file:
        return sum(map(len, pq.ParquetFile(file).iter_batches(use_threads=False)))


def _read_schema_and_codes(
    system: fs.FileSystem, path: str
) -> tuple[str, list[str | None]] | None:
    with system.open_input_file(path) as stream:
        if (footer := _read_footer(stream)) is None:
            return None
        try:
            file = pq.ParquetFile(stream, metadata=footer)
            return (schema := infer_spark_schema(file)) and (
                schema,
                sorted(read_municipality_codes(file), key=str),
            )
        except CORRUPT_FILE_ERRORS:
            return None


def read_file_schema_and_codes(root: str, path: Column) -> Column:
    """Return the Spark `schema` (JSON) and municipality `codes` of the file at `path`; null if Spark cannot read it."""
    return _map_paths(_read_schema_and_codes, CONTENTS_TYPE, root, path)


def count_file_records(root: str, path: Column) -> Column:
    """Count the records in the Parquet file at `path` by decoding them, regardless of schema."""
    return _map_paths(_count_records, pa.int64(), root, path)


def get_modification_time(root: str, path: Column) -> Column:
    """Return the modification time of the file at `path`, relative to the URI `root`."""
    return _map_paths(
        lambda system, rel_path: system.get_file_info(rel_path).mtime,
        pa.timestamp("us", "UTC"),
        root,
        path,
    )


def leaves_at(uri: Column) -> Column:
    """Read the leaf columns from the footer of the file at a full URI; null if it is not a Parquet file."""
    return make_arrow_udf(
        lambda file_uri: get_leaf_columns(
            _read_footer_from_path(*resolve_filesystem(file_uri.as_py()))
        ),
        LEAF_COLUMNS_TYPE,
    )(uri)


def read_row_group_metadata(url: Column, size: Column) -> Column:
    """Read row group metadata from a source file's footer, given its `url` (`_metadata.file_path`) and `size`."""

    def read_row_groups(file: pa.Scalar) -> list[tuple]:
        try:
            location = resolve_filesystem(unquote(file["url"].as_py()))
        except (pa.ArrowException, OSError):
            # The source may be on a file system that Spark can access but Arrow cannot.
            location = None
        return get_row_group_stats(
            location and _read_footer_from_path(*location), file["size"].as_py()
        )

    return make_arrow_udf(read_row_groups, ROW_GROUPS_TYPE)(
        struct(url.alias("url"), size.alias("size"))
    )


def get_file_size(root: str, path: Column) -> Column:
    """Return the size of the file at `path`, relative to the URI `root`; null if there is no such file."""
    return _map_paths(
        lambda system, rel_path: _size(system.get_file_info(rel_path)),
        pa.int64(),
        root,
        path,
    )


def list_folder_entries(root: str, folder: Column, recursive: bool = False) -> Column:
    """List a folder as an array of `arquivo` (path relative to `root`) and `tamanho_bytes` (null for subfolders).

    The array is empty if the folder does not exist.
    """
    return _map_paths(
        partial(_list_entries, recursive=recursive), DIR_ENTRIES_TYPE, root, folder
    )


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str], fan_out: int = 0
) -> DataFrame:
    """Recursively list `arquivo` and `tamanho_bytes` for every file under `folders`.

    The listing is repartitioned after each of the first `fan_out` folder levels to parallelize it across the cluster.
    """
    schema = "arquivo string, tamanho_bytes long"
    entries = create_local_df(
        spark, schema, arquivo=folders, tamanho_bytes=[None] * len(folders)
    )
    is_folder = col("tamanho_bytes").isNull()

    def expand_folders(listing: DataFrame, recursive: bool) -> DataFrame:
        with_children = listing.withColumn(
            "inside",
            list_folder_entries(root, when(is_folder, col("arquivo")), recursive),
        )
        return with_children.select(
            inline(coalesce("inside", array(struct(*listing.columns))))
        )

    for _ in range(fan_out):
        entries = spread(expand_folders(entries, recursive=False), "arquivo")
    return expand_folders(entries, recursive=True).where(~is_folder)


def inspect_files(files: DataFrame, root: str, only: Column | None = None) -> DataFrame:
    """Add `sha256` and the footer counts `linhas`, `row_groups` and `colunas`, which are null for non-Parquet files.

    Files are hashed in constant memory without decoding any records. Files that do not match `only` are not opened.
    """
    path = col("arquivo") if only is None else when(only, col("arquivo"))
    inspected_df = spread(files, *files.columns).withColumn(
        "inspection", _map_paths(_inspect_file, INSPECTION_TYPE, root, path)
    )
    return inspected_df.select(
        *files.columns, "inspection.sha256", "inspection.counts.*"
    )


def _read_lines_in_range(
    uri: str, start: int, stop: int
) -> Iterator[tuple[str, int, str]]:
    system, path = resolve_filesystem(uri)
    with io.BufferedReader(system.open_input_file(path), 1 << 20) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        while (offset := file.tell()) < stop and (line := file.readline()):
            text = line.removesuffix(b"\n").removesuffix(b"\r")
            yield uri, offset, text.decode(
                "utf-8" if offset else "utf-8-sig", errors="replace"
            )


def read_lines(files: DataFrame) -> DataFrame:
    """Read each line of `files` as `uri`, `byte` offset and `texto`, using parallel splits based on `tamanho_bytes`."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            lines = _read_lines_in_range(
                split["uri"], split["start"], split["start"] + READ_BYTES
            )
            for line_batch in itertools.batched(lines, LINES_PER_BATCH):
                yield pa.record_batch(list(zip(*line_batch, strict=True)), LINES_SCHEMA)

    splits_df = files.select(
        "uri",
        explode(sequence(lit(0), "tamanho_bytes", lit(READ_BYTES))).alias("start"),
    )
    return spread(splits_df, "uri", "start").mapInArrow(
        read_splits, from_arrow_schema(LINES_SCHEMA)
    )


def read_byte_ranges(
    files: DataFrame, root: str, offsets: Column, size: int
) -> DataFrame:
    """Add `ranges`, holding up to `size` bytes read at each of the `offsets` in `arquivo` (relative to `root`)."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base_path = resolve_filesystem(root)
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            with system.open_input_file(f"{base_path}/{row['arquivo'][0]}") as file:
                chunks = [
                    file.read_at(size, min(offset, file.size()))
                    for offset in row["ranges"][0].as_py()
                ]
            yield row.drop_columns("ranges").append_column(
                "ranges", pa.array([chunks], pa.list_(pa.binary()))
            )

    offsets_df = spread(files.withColumn("ranges", offsets), "arquivo", "ranges")
    return offsets_df.mapInArrow(
        read_partition,
        files.withColumn("ranges", lit(None).cast("array<binary>")).schema,
    )


def copy_files(files: DataFrame, root: str, target: str) -> DataFrame:
    """Eagerly copy each `arquivo` under the URI `root` to its `destino` under the URI `target`, and return `files`.

    Each copy is written to a temporary file and renamed on completion, so task failures and retries are safe.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_base), (target_fs, target_base) = resolve_filesystem(
            root
        ), resolve_filesystem(target)
        for batch in batches:
            for file in batch.select(["arquivo", "destino"]).to_pylist():
                with (
                    source_fs.open_input_file(
                        f"{source_base}/{file['arquivo']}"
                    ) as input_stream,
                    whole_file(
                        target_fs, f"{target_base}/{file['destino']}"
                    ) as output_stream,
                ):
                    shutil.copyfileobj(input_stream, output_stream, READ_BYTES)
            yield batch

    return materialize(
        spread(files, "arquivo").mapInArrow(copy_partition, files.schema)
    )
