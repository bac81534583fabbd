"""Bitmaps of the periods in which each municipality has records.

A dataset's periods are indexed along its time axis and packed 62 to a `word`. One row covers all of a municipality's
periods in that word, so a query over many municipality lists needs one row per member instead of one per member and
period. Period bounds become a bit mask, gaps are counted by bit count, and a batch's gaps are the OR of its members'.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from recorte.datasets import Dataset, map_by_dataset
from recorte.functions.bits import bit_range_mask, has_bit, bit_mask
from recorte.functions.text import text_array
from recorte.operators.skew import join_materialized
from recorte.workspace import materialize

type Axes = Mapping[Dataset, Sequence[str]]

PERIODS_PER_WORD = 62
BITMAP_KEY = ["tipo", "id_municipio", "word"]


def axis_labels(axes: Axes) -> Column:
    """Return the period labels of the dataset identified by a row's `tipo`."""
    return map_by_dataset(lambda dataset: text_array(axes.get(dataset, ())))


def period_index(label: Column, axes: Axes) -> Column:
    """Return the zero-based index of `label` on the time axis of a row's dataset."""
    return (array_position(axis_labels(axes), label) - 1).cast("int")


def bitmap_position_columns(axes: Axes) -> dict[str, Column]:
    """Return the `word` and `bit` columns that locate a row's `tipo` and `periodo` in the bitmaps."""
    index = period_index(col("periodo"), axes)
    return {"word": _word_index(index), "bit": index % PERIODS_PER_WORD}


def build_presence_bitmaps(census_df: DataFrame, axes: Axes) -> DataFrame:
    """Build a materialized table from a census, with one row for each `word` in which a municipality has records.

    `present` has a bit set for each period with records, and `totals` holds the cumulative record counts.
    """
    indexed_df = census_df.filter(
        col("id_municipio").isNotNull() & (col("linhas") > 0)
    ).withColumns(bitmap_position_columns(axes))
    cumulative_df = indexed_df.withColumn(
        "total", F.sum("linhas").over(Window.partitionBy(*BITMAP_KEY).orderBy("bit"))
    )
    present = bit_or(bit_mask(col("bit")))
    totals = sort_array(collect_set("total"))
    return materialize(
        cumulative_df.groupBy(*BITMAP_KEY).agg(
            present.alias("present"), totals.alias("totals")
        )
    )


def explode_bitmap_words(
    df: DataFrame, first_index: Column, num_periods: Column
) -> DataFrame:
    """Repeat each row per `word` spanned by `num_periods` from `first_index`, adding the bit range [`start`, `stop`)."""
    last_index = first_index + num_periods - 1
    offset = col("word") * PERIODS_PER_WORD
    words_df = df.withColumn(
        "word",
        explode(
            when(
                num_periods > 0,
                sequence(_word_index(first_index), _word_index(last_index)),
            )
        ),
    )
    stop = least(last_index + 1 - offset, lit(PERIODS_PER_WORD))
    return words_df.withColumns(
        {"start": greatest(first_index - offset, lit(0)), "stop": stop}
    )


def with_presence(members_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Join `explode_bitmap_words` output to each municipality's bitmap and add `absent`, its missing-period bitmap."""
    joined_df = join_materialized(members_df, bitmaps_df, BITMAP_KEY, "left").fillna(
        0, "present"
    )
    requested_mask = bit_range_mask(col("start"), col("stop"))
    return joined_df.withColumn(
        "absent", requested_mask.bitwiseAND(bitwise_not("present"))
    )


def row_count_between(start: str | int, stop: str | int) -> Column:
    """Return a member's row count over the bit range [`start`, `stop`). Each bound is a number or a column name."""
    prefix_sum_sql = (
        "coalesce(get(totals, bit_count(present & (shiftleft(1L, {}) - 1)) - 1), 0)"
    )
    return expr(f"{prefix_sum_sql.format(stop)} - {prefix_sum_sql.format(start)}")


def sum_rows_by_bit(axes: Axes) -> Column:
    """Aggregate the members of one word into an array of row counts, one per period."""
    num_bits = min(max(1, *map(len, axes.values())), PERIODS_PER_WORD)
    return array(*(F.sum(row_count_between(bit, bit + 1)) for bit in range(num_bits)))


def bitmap_to_period_indices(bitmap_col: str) -> Column:
    """Return the period indices of the bits set in a bitmap for the row's `word`, or null if none are set."""
    set_bits = F.filter(
        sequence(lit(0), lit(PERIODS_PER_WORD - 1)),
        lambda bit: has_bit(bitmap_col, bit),
    )
    return when(
        col(bitmap_col) != 0,
        transform(set_bits, lambda bit: col("word") * PERIODS_PER_WORD + bit),
    )


def _word_index(index: Column) -> Column:
    return floor(index / PERIODS_PER_WORD).cast("int")
