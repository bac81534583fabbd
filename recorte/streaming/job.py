"""Base classes and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from recorte.errors import StoreError
from recorte.sinks.versioned import VersionedTable


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, using an explicit schema."""
    # By default Spark skips files over a week older than the newest one, which can drop restored or copied files.
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(folder)
    )


class StreamJob(ABC):
    """A streaming job that maintains the table `<folder>/table` and checkpoints to `<folder>/progress`."""

    partition_by: Sequence[str] = ()
    rebalance = True
    output_mode = "append"

    def __init__(self, stream_df: DataFrame, folder: str):
        self.arrivals = stream_df
        self.folder = folder
        self.table = VersionedTable(
            stream_df.sparkSession, f"{folder}/table", self.partition_by, self.rebalance
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, rows: DataFrame, delivery: int) -> None:
        """Commit one micro-batch of the transformed stream to the table, with `delivery` as its micro-batch ID."""

    def result(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.table.read()

    def start(self, **trigger_args) -> StreamingQuery:
        """Start the streaming query, passing `trigger_args` to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(self.arrivals)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger_args)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._store_once)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _store_once(self, rows: DataFrame, delivery: int) -> None:
        last_committed_id = self.table.latest().delivery
        if delivery > last_committed_id:
            self.store(rows, delivery)
        elif delivery == last_committed_id:
            # Spark replays a micro-batch missing from its commit log. It must still run so the state store advances.
            rows.write.format("noop").mode("append").save()
        else:
            raise StoreError(
                f"The progress in {self.folder} is behind its table; start over in a new folder."
            )


class StreamingAggregation(StreamJob):
    """A streaming aggregation that groups by `key` and upserts the updated rows into the table.

    There is no watermark, because a late row may update any period. State is still bounded: there is one row per
    key, and the keys come from calendar periods and low-cardinality code lists.
    """

    key: list[str]
    output_mode = "update"
    state_partitions = 8

    def start(self, **trigger_args) -> StreamingQuery:
        # A query captures this setting at startup and commits that many state files in every micro-batch. The
        # session's value is sized for the raw records and is far too high for their aggregates.
        conf = self.arrivals.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = conf.get(conf_key)
        conf.set(conf_key, self.state_partitions)
        try:
            return super().start(**trigger_args)
        finally:
            conf.set(conf_key, original_partitions)

    def store(self, rows: DataFrame, delivery: int) -> None:
        def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df, self.key, "left_anti")
            )

        self.table.upsert(rows, merge_updates, delivery)
