"""Helpers for fault-tolerant intermediate results and size-checked broadcast joins."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql import types as T
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from recorte.errors import SettingsError
from recorte.frames import column
from recorte.sinks.parquet import write_parquet
from recorte.sources.filesystem import qualify_path

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="recorte-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = _get_local_temp_dir().name
    # Spark only reads this setting at session startup, so later changes must be applied explicitly.
    if checkpoint_dir is None or not checkpoint_dir.startswith(
        qualify_path(spark, folder)
    ):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs that were not given an output path."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so that neither reuse nor executor loss rescans its sources."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` as a Parquet table, which supports pruning and has accurate size statistics.

    A checkpoint (see `materialize`) retains the optimizer's size estimate. In a loop that self-joins its state, the
    number of digits in that estimate grows exponentially until query planning stalls.
    """
    folder = new_scratch_path(df.sparkSession, "stage")
    write_parquet(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fits_broadcast(rows: int) -> bool:
    """Return whether the row count is within the broadcast limit, assuming a few fixed-width columns."""
    return rows <= MAX_BROADCAST_ROWS


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size as an eight-byte slot plus any variable-length or nested data."""
    slot_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_size,
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_size,
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            ),
            slot_size,
        )
    if isinstance(kind, StringType | BinaryType):
        return slot_size + coalesce(octet_length(value), lit(0))
    return slot_size


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's row count and estimated size are within the broadcast limits."""
    row_bytes = sum(
        _estimate_bytes(column(field.name), field.dataType) for field in df.schema
    )
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return fits_broadcast(row_count) and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if `rows`, an upper bound on the row count, is small enough, else a sort-merge join.

    The sort-merge hint overrides Spark's size estimate, which assumes an exploded table is as small as its source.
    """
    return broadcast(df) if fits_broadcast(rows) else df.hint("shuffle_merge")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and hint a broadcast join if it is small, else a sort-merge join."""
    return broadcast(df) if is_broadcastable(df) else df.hint("shuffle_merge")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a narrow, derived lookup table for a join whose other side may have hot keys.

    The table is checkpointed, measured, and broadcast if small. A large table still benefits from the checkpoint,
    because AQE only splits a skewed join when there is no aggregation between the join and its shuffles.
    """
    return with_join_hint(materialize(df))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, so that small but compute-heavy rows don't all end up in one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_few_splits(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer input splits than there are cores. Larger scans are not shuffled."""
    has_few_splits = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return spread(df, *keys) if has_few_splits else df


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
