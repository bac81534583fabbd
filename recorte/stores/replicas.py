"""Table-backed and folder-backed file collections, read and written in chunks of bounded size."""

import itertools
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
)

from recorte.errors import StoreError
from recorte.functions import merkle
from recorte.sinks.versioned import VersionedTable
from recorte.sources.files import copy_files, list_files, read_byte_ranges
from recorte.sources.filesystem import (
    list_child_names,
    qualify_path,
    resolve_filesystem,
    whole_file,
)
from recorte.workspace import (
    prepare_lookup,
    materialize,
    spread,
    repartition_if_few_splits,
)


@dataclass(frozen=True)
class FileTable:
    """Files stored as `rows` with a unique, non-null `key`. `conteudo` holds the bytes, and null means an empty file."""

    rows: DataFrame
    key: Sequence[str] = ("id_acervo", "arquivo")

    def stretches(self, size: int) -> DataFrame:
        """Split each file into chunks of `size` bytes. An empty file yields one empty chunk.

        Each row has the file's `key` and `length`, the zero-based chunk index `stretch`, and the chunk's `bytes`.
        """
        content = coalesce("conteudo", lit(b""))
        chunk_columns = posexplode_outer(merkle.cut(content, size)).alias(
            "stretch", "bytes"
        )
        chunks = self.rows.select(
            *self.key, F.length(content).cast("long").alias("length"), chunk_columns
        )
        filled_columns = {
            "stretch": coalesce("stretch", lit(0)).cast("long"),
            "bytes": coalesce("bytes", lit(b"")),
        }
        return repartition_if_few_splits(
            chunks.withColumns(filled_columns), *self.key, "stretch"
        )

    def fetch(self, requested: DataFrame, size: int, range_bytes: int) -> DataFrame:
        """Add `patches` to each `requested` chunk: the bytes of the ranges at the zero-based indexes in `places`."""
        chunks = (
            self.stretches(size)
            .drop("length")
            .join(prepare_lookup(requested), [*self.key, "stretch"])
        )
        ranges = chunks.withColumn(
            "ranges", explode(array(merkle.cut(col("bytes"), range_bytes)))
        )
        return ranges.select(
            *requested.columns,
            transform("places", lambda index: get("ranges", index)).alias("patches"),
        )

    def only(self, files: DataFrame) -> "FileTable":
        """Filter to the files whose key is in `files`."""
        return FileTable(
            self.rows.join(prepare_lookup(files), list(self.key), "left_semi"), self.key
        )

    def copy_with(self, chunks: DataFrame, target: str) -> "FileTable":
        """Write these files, plus the files reassembled from `chunks`, to the table `target`."""
        sorted_chunks = sort_array(collect_list(struct("stretch", "bytes")))["bytes"]
        reassembled = chunks.groupBy(*self.key).agg(
            merkle.joined(sorted_chunks).alias("conteudo")
        )
        table = VersionedTable(self.rows.sparkSession, target, rebalance=False)
        table.replace(
            self.rows.select(
                *self.key, coalesce("conteudo", lit(b"")).alias("conteudo")
            ).union(reassembled)
        )
        return FileTable(table.read(), self.key)


@dataclass(frozen=True)
class FileFolder:
    """Files of any size under the URI `root`. `rows` holds each file's relative path (`arquivo`) and `tamanho_bytes`."""

    rows: DataFrame
    root: str
    key = ("arquivo",)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "FileFolder":
        """Create a `FileFolder` by recursively listing all files under `root`."""
        root = qualify_path(spark, root)
        return cls(materialize(list_files(spark, root, [""], fan_out=3)), root)

    def stretches(self, size: int) -> DataFrame:
        """Split files into chunks like `FileTable.stretches`. Multiple tasks read a file's chunks in parallel."""
        length = col("tamanho_bytes")
        chunk_indexes = sequence(
            lit(0), call_function("div", greatest(length - 1, lit(0)), lit(size))
        )
        chunks = self.rows.select(
            "arquivo", length.alias("length"), explode(chunk_indexes).alias("stretch")
        )
        with_bytes = read_byte_ranges(
            chunks, self.root, array(col("stretch") * size), size
        )
        return with_bytes.select(*chunks.columns, col("ranges")[0].alias("bytes"))

    def fetch(self, requested: DataFrame, size: int, range_bytes: int) -> DataFrame:
        """Add `patches` like `FileTable.fetch`, reading only the requested byte ranges."""
        offsets = transform(
            "places", lambda index: col("stretch") * size + index * range_bytes
        )
        return read_byte_ranges(
            requested, self.root, offsets, range_bytes
        ).withColumnRenamed("ranges", "patches")

    def only(self, files: DataFrame) -> "FileFolder":
        """Filter to the files whose path is in `files`."""
        return FileFolder(self.rows.join(files, "arquivo", "left_semi"), self.root)

    def copy_with(self, chunks: DataFrame, target: str) -> "FileFolder":
        """Write these files, plus the files reassembled from `chunks`, to the new or empty folder `target`."""
        spark = self.rows.sparkSession
        target = qualify_path(spark, target)
        if list_child_names(target):
            raise StoreError(f"{target} is not empty; mend into a new folder.")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(
                    batch["arquivo"].to_pylist(), batch["bytes"], strict=True
                )
            )
            for path, file_chunks in itertools.groupby(rows, operator.itemgetter(0)):
                with whole_file(*resolve_filesystem(f"{target}/{path}")) as stream:
                    stream.writelines(chunk.as_buffer() for _, chunk in file_chunks)
                yield pa.record_batch({"arquivo": [path]})

        sorted_chunks = spread(chunks, "arquivo").sortWithinPartitions(
            "arquivo", "stretch"
        )
        materialize(sorted_chunks.mapInArrow(write_files, "arquivo string"))
        copy_files(self.rows.withColumn("destino", col("arquivo")), self.root, target)
        return FileFolder.at(spark, target)


type Files = FileTable | FileFolder
