"""Zone maps: min/max key statistics per block of stored rows, used to find the blocks that a read must scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from recorte.frames import join_by_hash
from recorte.operators.ranking import with_running_total
from recorte.operators.skew import join_lookup, join_materialized
from recorte.workspace import prepare_lookup, materialize

BLOCK_ROWS = 500
BLOCKS_PER_ARRAY = 1 << 14
# A prefix of this length is enough to distinguish municipality codes and company keys.
KEY_PREFIX_LENGTH = 8


def build_zone_map(
    counts: DataFrame, group: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute statistics for each group's blocks of `block_rows` rows, with rows sorted by key, nulls first.

    `counts` holds the row count (`linhas`) per `key`, so individual rows are never numbered and the cost of a hot key
    is bounded by its block count. Each 1-based `block` has `linhas`, `null_keys`, and its non-null `min_key` and `max_key`.
    """
    ranges = counts.repartitionByRange(*group, "key").select(
        struct(*group).alias("group"), "key", "linhas"
    )
    ranges = materialize(ranges.withColumn("range", spark_partition_id()))
    running_totals = with_running_total(
        ranges, ["group"], ["key"], col("range"), col("linhas")
    )
    stop = col("running_total")
    block = col("block")
    start = stop - col("linhas")
    first_block, last_block = (
        call_function("div", row, lit(block_rows)) + 1 for row in (start, stop - 1)
    )
    overlap_rows = least(stop, block * block_rows) - greatest(
        start, (block - 1) * block_rows
    )
    blocks = (
        running_totals.withColumn(
            "block", explode(sequence(first_block, last_block, lit(BLOCKS_PER_ARRAY)))
        )
        .withColumn(
            "block",
            explode(sequence(block, least(block + BLOCKS_PER_ARRAY - 1, last_block))),
        )
        .groupBy(*(col("group")[name].alias(name) for name in group), "block")
    )
    return blocks.agg(
        F.sum(overlap_rows).alias("linhas"),
        F.sum(when(col("key").isNull(), overlap_rows).otherwise(0)).alias("null_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )


def compute_boundary_counts(
    rows: DataFrame,
    group: Sequence[str],
    file_order: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute counts for `build_zone_map`, about two per block, from rows that are stored sorted by `key`.

    `rows` must have a `file`, a 0-based `row` index within it, and non-null group columns. `file_order` sorts the files
    of a group. Only boundary rows are kept: the first and last of each block and file, and the first after the null
    keys. `linhas` is the distance to the next boundary row. This preserves the sizes and key ranges of blocks and
    files without shuffling any keys.
    """
    file_key = [*group, "file"]
    row = col("row")
    size = col("size")
    null_count = col("nulls")
    file_stats = rows.groupBy(*file_key).agg(
        count("*").alias("size"), count_if(col("key").isNull()).alias("nulls")
    )
    file_stats = file_stats.withColumn(
        "offset",
        F.sum(size).over(Window.partitionBy(*group).orderBy(file_order)) - size,
    )
    block_start = row - (col("offset") + row) % block_rows
    boundaries = [
        lit(0),
        block_start,
        block_start + block_rows - 1,
        block_start + block_rows,
        null_count,
        size - 1,
        size,
    ]
    next_boundary = least(*(when(boundary > row, boundary) for boundary in boundaries))
    boundary_rows = join_by_hash(rows, prepare_lookup(file_stats), file_key).filter(
        row.isin(*boundaries)
    )
    return boundary_rows.select(*file_key, "key", (next_boundary - row).alias("linhas"))


def range_join_zones(zones: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each zone to every `key` between its `min_key` and `max_key`, compared as strings. `keys` must be materialized.

    The range join is rewritten as an equi-join. Any string between two bounds starts with their common prefix, so each
    zone uses that prefix as its join key and each key is exploded into all of its prefixes. Zones are not replicated,
    and when they are sorted, few zones with different min and max keys can share a prefix.
    """

    def prefixes(name: str) -> list[Column]:
        return [
            substring(name, 1, length) for length in range(KEY_PREFIX_LENGTH, -1, -1)
        ]

    common_prefixes = (
        when(low == high, low)
        for low, high in zip(prefixes("min_key"), prefixes("max_key"), strict=True)
    )
    prefixed_zones = zones.filter(col("min_key").isNotNull()).withColumn(
        "stem", coalesce(*common_prefixes)
    )
    key_prefixes = keys.select(
        "key", explode(array_distinct(array(*prefixes("key")))).alias("stem")
    )
    joined = join_materialized(prefixed_zones, key_prefixes, ["stem"]).drop("stem")
    return joined.filter(col("key").between(col("min_key"), col("max_key")))


def find_scanned_zones(
    reads: DataFrame,
    zones: DataFrame,
    sum_columns: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each read to the zones whose range contains any of its distinct `keys`, matching each zone once.

    Zones that differ only in `sum_columns`, such as those of a hot key, are aggregated into one row, with their count
    in `blocks` and those columns summed. A zone matches only the read's smallest key within its range, so no
    deduplication is needed. `on` lists additional join keys.
    """
    ranges = zones.groupBy(*zones.drop(*sum_columns).columns).agg(
        count("*").alias("blocks"), *(F.sum(name).alias(name) for name in sum_columns)
    )
    zones_by_key = range_join_zones(
        ranges, materialize(reads.select(explode("keys").alias("key")).distinct())
    )
    sorted_keys = sort_array("keys")
    key_pairs = arrays_zip(
        sorted_keys.alias("key"), array_prepend(sorted_keys, None).alias("previous")
    )
    read_keys = reads.select(*reads.drop("keys").columns, inline(key_pairs)).filter(
        col("key").isNotNull()
    )
    is_first_match = col("previous").isNull() | (col("previous") < col("min_key"))
    return (
        join_lookup(read_keys, zones_by_key, [*on, "key"])
        .filter(is_first_match)
        .drop("key", "previous")
    )
