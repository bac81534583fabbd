"""Mitigate data skew by salting hot keys based on their row counts.

Adaptive query execution splits partitions by compressed size, so millions of near-identical rows can stay in one
task. A job that already has per-key row counts can balance its tasks better.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from recorte.frames import column, hashable_columns
from recorte.workspace import is_broadcastable, materialize

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000


def hot_key_threshold(spark: SparkSession, rows: int) -> int:
    """Return the row count above which a key is hot: half of one core's share of `rows`, at least `MIN_ROWS_PER_TASK`.

    Only a few keys can exceed it.
    """
    return max(rows // (2 * spark.sparkContext.defaultParallelism), MIN_ROWS_PER_TASK)


def rows_per_task(spark: SparkSession, rows: int) -> int:
    """Return the target number of rows per task, given a total of `rows`."""
    return min(hot_key_threshold(spark, rows), MAX_ROWS_PER_TASK)


def partition_salt(num_salts: Column | int) -> Column:
    """Return a salt in [0, `num_salts`) derived from the row's input partition ID.

    Unlike a row hash, this can separate identical rows, and unlike a random salt, it stays the same when a failed
    task is retried.
    """
    return pmod(spark_partition_id(), lit(num_salts))


def key_digest(key: Sequence[str]) -> Column:
    """Return a non-null hash of a row's key columns."""
    return xxhash64(*(xxhash64(column(name).cast("string")) for name in key))


def find_hot_key_digests(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the `key_digest` of each key in `df` that has enough rows to be worth salting.

    At most two keys per core are returned, since no more than that can exceed the hot key threshold.
    """
    counts_df = (
        df.groupBy(key_digest(key).alias("digest"))
        .count()
        .filter(col("count") > MIN_ROWS_PER_TASK)
    )
    top_keys = counts_df.orderBy(desc("count"), "digest").take(
        2 * df.sparkSession.sparkContext.defaultParallelism
    )
    return [row.digest for row in top_keys]


def hot_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys of `df`, which may include null, or None if there are none."""
    digests = find_hot_key_digests(df, key)
    return key_digest(key).isin(digests) if digests else None


def _salt_and_replicate(
    skewed_df: DataFrame, repeated: DataFrame, is_hot: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot rows of `skewed_df`, and replicate the hot rows of `repeated` once per salt value."""
    num_salts = skewed_df.sparkSession.sparkContext.defaultParallelism
    salt = pmod(
        F.hash(spark_partition_id(), *hashable_columns(skewed_df)), lit(num_salts)
    )
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return skewed_df.withColumn(
        name, when(is_hot, salt).otherwise(0)
    ), repeated.withColumn(name, all_salts)


def salt_for_joins(
    rows: DataFrame, tables: Sequence[DataFrame], is_hot: Column, name: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Salt `rows` once, in the column `name`, so that its joins with all `tables` reuse a single shuffle."""
    salted_dfs, replicated_dfs = zip(
        *(_salt_and_replicate(rows, table, is_hot, name) for table in tables),
        strict=True,
    )
    return salted_dfs[0], list(replicated_dfs)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    hot_left: Column | None = None,
    hot_right: Column | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting keys that are hot on either side to spread them across the cluster.

    `hot_right` must match only keys that exist on the right side and contain no nulls. Salting is skipped if the join
    key types differ, because the two sides might disagree on whether equal values are hot.
    """
    if left.select(*key).dtypes != right.select(*key).dtypes:
        hot_left = hot_right = None
    salt_cols = []
    if hot_left is not None:
        left, right = _salt_and_replicate(left, right, hot_left, "_left_piece")
        salt_cols.append("_left_piece")
    if hot_right is None:
        return left.join(right, [*key, *salt_cols], how).drop(*salt_cols)
    right, left = _salt_and_replicate(right, left, hot_right, "_right_piece")
    salt_cols.append("_right_piece")
    joined_df = left.join(
        right.withColumn("_matched", lit(True)), [*key, *salt_cols], how
    )
    # Drop unmatched replicas of a left row, since its matches are under other salt values.
    return joined_df.filter(~hot_right | col("_matched").isNotNull()).drop(
        *salt_cols, "_matched"
    )


def join_materialized(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows`, which may be skewed, to a materialized lookup table with few rows per key.

    The lookup table is broadcast if small enough. Otherwise the keys of `rows` are counted and the hot ones salted.
    """
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(key), how)
    return salted_join(
        rows, lookup_df.hint("shuffle_merge"), key, how, hot_key_condition(rows, key)
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup_df`, then join `rows` to it with `join_materialized`."""
    return join_materialized(rows, materialize(lookup_df), key, how)
