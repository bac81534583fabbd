"""Running totals and row numbers that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value` within each group, and `group_total`.

    A plain window would process each group in a single task. Instead, `bucket` range-partitions each group, so it must
    be non-decreasing in the sort order. Buckets are summed independently and only their subtotals are combined. Group
    keys and buckets must not be null. `df` is read twice, so it should be materialized or the output of a shuffle.
    """
    bucket_keys = [*group_by, "bucket"]
    bucketed_df = df.withColumn("bucket", bucket)
    group_window = Window.partitionBy(*group_by).orderBy("bucket")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("subtotal"))
        .select(
            *bucket_keys,
            (F.sum("subtotal").over(group_window) - col("subtotal")).alias("offset"),
            F.sum("subtotal")
            .over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("group_total"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.withColumn("running_total", F.sum(value).over(bucket_window))
        .join(offsets_df, bucket_keys)
        .withColumn("running_total", col("running_total") + col("offset"))
        .drop("bucket", "offset")
    )


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group. The requirements of `with_running_total` apply."""
    numbered_df = with_running_total(df, group_by, order_by, bucket, lit(1))
    return numbered_df.withColumn("position", col("running_total").cast("int")).drop(
        "running_total", "group_total"
    )
