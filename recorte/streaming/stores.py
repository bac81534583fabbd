"""Streaming jobs that track new files and manifest entries across a fleet of stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from recorte.frames import sum_where
from recorte.operators.inventory import (
    select_candidate_files,
    file_validation_error,
    inspect_contents,
)
from recorte.stores.manifests import FILE_KEY, parse_entries
from recorte.streaming.job import StreamJob

INDEXED, REJECTED = "indexed", "rejected"


class ManifestState(StreamJob):
    """Tracks each file's latest manifest entry (the one with the highest `linha`) and its count of `entries`.

    Lines may arrive out of order. The number of files is unbounded, so state is kept in the table rather than in
    executor memory. Upserts are merge-on-read: each micro-batch is appended as a layer of changes, so the write cost
    depends only on its own size. Once there are `max_layers` layers, the next micro-batch compacts them.
    """

    def __init__(self, lines: DataFrame, folder: str, max_layers: int = 32):
        super().__init__(lines, folder)
        self.max_layers = max_layers

    def transform(self, stream_df: DataFrame) -> DataFrame:
        entries_df = parse_entries(stream_df).select(
            *FILE_KEY, "linha", "linhas", "sha256"
        )
        return entries_df.withColumn("entries", lit(1).cast("long"))

    def store(self, rows: DataFrame, delivery: int) -> None:
        if len(self.table.latest().folders) < self.max_layers:
            self.table.append(_merge_latest_entries(rows), delivery)
        else:
            self.table.replace(
                _merge_latest_entries(rows.unionByName(self.table.read())), delivery
            )

    def result(self) -> DataFrame:
        return _merge_latest_entries(self.table.read())


def _merge_latest_entries(df: DataFrame) -> DataFrame:
    latest = F.max(struct("linha", "linhas", "sha256")).alias("last")
    return (
        df.groupBy(*FILE_KEY)
        .agg(latest, F.sum("entries").alias("entries"))
        .select(*FILE_KEY, "last.*", "entries")
    )


class FileIndex(StreamJob):
    """Indexes candidate files as they arrive, rejecting misnamed, unreadable and empty ones with a `reason`."""

    partition_by = ["outcome"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        validated_df = (
            inspect_contents(select_candidate_files(stream_df))
            .withColumn("reason", file_validation_error())
            .drop("particao")
        )
        return validated_df.withColumn(
            "outcome", when(col("reason").isNull(), INDEXED).otherwise(REJECTED)
        )

    def store(self, rows: DataFrame, delivery: int) -> None:
        self.table.append(rows, delivery)

    def index(self) -> DataFrame:
        """Return the valid files with their size, SHA-256, and row, row group and column counts."""
        return self.result().filter(col("outcome") == INDEXED).drop("outcome", "reason")

    def rejects(self) -> DataFrame:
        """Return the rejected files with their rejection reason."""
        return (
            self.result()
            .filter(col("outcome") == REJECTED)
            .select(*FILE_KEY, "tipo", "reason")
        )

    def totals(self) -> DataFrame:
        """Count indexed and rejected files per store and dataset, and sum the rows and bytes of the indexed ones."""
        is_indexed = col("outcome") == INDEXED
        counts = [
            count_if(is_indexed).alias(INDEXED),
            count_if(~is_indexed).alias(REJECTED),
        ]
        sums = [
            sum_where(is_indexed, name).alias(name)
            for name in ("linhas", "tamanho_bytes")
        ]
        return self.result().groupBy("id_acervo", "tipo").agg(*counts, *sums)
