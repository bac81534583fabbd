"""Range partitioning by key, with each partition limited to one period and a roughly fixed row count."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from recorte.frames import unique_column_name

MIN_RANGE_ROWS, MAX_RANGE_ROWS = 50_000, 1_000_000
SAMPLES_PER_RANGE = 100
# Both sort before any label character, so all sort keys of a period fall between its label and label + PERIOD_END.
BEFORE_KEY, PERIOD_END = "\x01", "\x02"


def repartition_by_key_range(
    df: DataFrame, period: Column, key: Column, row_counts: Mapping[str, int]
) -> DataFrame:
    """Range-partition `df` by `period` and then the string `key`, ascending, nulls first. No partition spans periods.

    `row_counts` maps each period to its row count. Unlike `repartitionByRange`, this reads only the period and key
    columns to compute the bounds, and the partition count grows with the data. A hot key is split across several
    partitions by input partition ID.
    """
    target_rows = sum(row_counts.values()) // (
        2 * df.sparkSession.sparkContext.defaultParallelism
    )
    bounds = _compute_range_bounds(
        df,
        period,
        key,
        row_counts,
        min(max(target_rows, MIN_RANGE_ROWS), MAX_RANGE_ROWS),
    )
    bound_counts = Counter(bounds)
    bounds_array = from_json(lit(json.dumps(bounds)), "array<string>")
    split_counts = from_json(
        lit(json.dumps([bound_counts[bound] for bound in bounds])), "array<int>"
    )

    temp_columns = unique_column_name("_place", df.columns), unique_column_name(
        "_range", df.columns
    )
    sort_key, range_id = map(col, temp_columns)
    keyed_df = df.withColumns(
        dict(zip(temp_columns, (_place(period, key), lit(0)), strict=True))
    )
    for bit in reversed(range(len(bounds).bit_length())):
        candidate_id = range_id + (1 << bit)
        keyed_df = keyed_df.withColumn(
            temp_columns[1],
            when(
                get(bounds_array, candidate_id - 1) < sort_key, candidate_id
            ).otherwise(range_id),
        )
    salt = when(
        get(bounds_array, range_id) == sort_key,
        pmod(spark_partition_id(), get(split_counts, range_id)),
    ).otherwise(0)
    return (
        keyed_df.withColumn(temp_columns[1], range_id + salt)
        .repartitionById(len(bounds), range_id)
        .drop(*temp_columns)
    )


def _place(period: Column, key: Column) -> Column:
    """Build a composite string sort key that orders rows by period and then by key."""
    return concat_ws(BEFORE_KEY, period, key)


def _compute_range_bounds(
    df: DataFrame,
    period: Column,
    key: Column,
    labels: Iterable[str],
    rows_per_range: int,
) -> list[str]:
    """Return each range's inclusive upper bound as a `_place` sort key, ascending. Hot keys appear multiple times."""
    sample_df = df.select(period.alias("period"), key.alias("key"))
    sample_df = sample_df.sample(min(SAMPLES_PER_RANGE / rows_per_range, 1.0), seed=0)
    ranked_df = sample_df.withColumn(
        "position", row_number().over(Window.partitionBy("period").orderBy("key"))
    )
    split_points_df = ranked_df.filter(col("position") % SAMPLES_PER_RANGE == 0).select(
        _place(col("period"), col("key"))
    )
    return sorted(
        [
            *(bound for (bound,) in split_points_df.collect()),
            *(label + PERIOD_END for label in labels),
        ]
    )
