"""Equi-join on hash buckets that avoids materialising candidate pairs, shared by the near-duplicate searches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from recorte.llm.batches import iter_size_bounded_ranges
from recorte.operators.skew import join_materialized
from recorte.workspace import materialize, stage

ROWS_PER_SIDE = 512
ROWS_PER_GROUP = 20_000
ROWS_PER_CHUNK = 128


def join_in_buckets(
    entries: DataFrame,
    verify: Callable[[pa.Table], pa.Table],
    schema: str,
    details: DataFrame | None = None,
) -> DataFrame:
    """Pair each `probing` entry once with each `indexed` entry in its `bucket`, and return the output of `verify`.

    Each entry references a `node` and may be both probing and indexed. Buckets are counted first, and those with no
    candidate pair are dropped. To handle skew, large buckets are split into a grid of tiles with a bounded number of
    entries per side, which spreads them over many tasks. `verify` receives complete tiles, joined to `details` on
    `node`, and iterates over them with `iter_tile_chunks`.
    """
    # Co-locate buckets with the same minimum node, but salt them if they would make a group too large.
    num_salts = ceil(least(count("*"), lit(2 * ROWS_PER_SIDE)) / ROWS_PER_CHUNK)
    anchor_cols = (
        []
        if details is None
        else [F.hash(F.min("node"), pmod("bucket", num_salts)).alias("anchor")]
    )
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("entries"),
        ceil(count_if("indexed") / ROWS_PER_SIDE).alias("across"),
        ceil(count_if("probing") / ROWS_PER_SIDE).alias("down"),
        *anchor_cols,
    )
    num_cols = F.col("across")
    num_rows = F.col("down")
    grids = materialize(
        bucket_stats.filter((F.col("entries") > 1) & (num_cols > 0) & (num_rows > 0))
    )
    replicated_count = (
        grids.agg(F.sum(F.col("entries") * (num_cols + num_rows - 1))).first()[0] or 0
    )
    num_groups = max(
        replicated_count // ROWS_PER_GROUP,
        4 * entries.sparkSession.sparkContext.defaultParallelism,
    )

    col = pmod(xxhash64("node"), num_cols)
    row = pmod(xxhash64("node"), num_rows)
    col_tiles = when(
        F.col("indexed"), sequence(col, num_cols * num_rows - 1, num_cols)
    ).otherwise(array())
    row_tiles = when(
        F.col("probing"), sequence(row * num_cols, (row + 1) * num_cols - 1)
    ).otherwise(array())
    tiled = (
        join_materialized(entries, grids.drop("entries"), ["bucket"])
        .withColumn("tile", explode(array_union(col_tiles, row_tiles)))
        .withColumn("indexed", F.col("indexed") & (F.col("tile") % num_cols == col))
        .withColumn("probing", F.col("probing") & (expr("tile div across") == row))
        .drop("across", "down")
    )
    if details is None:
        assigned = tiled.withColumn(
            "group", pmod(xxhash64("bucket", "tile"), lit(num_groups))
        )
    else:
        assigned = _assign_groups_with_details(tiled, details, num_groups)
    return assigned.groupBy("group").applyInArrow(lambda tiles: verify(tiles), schema)


def _assign_groups_with_details(
    tiled: DataFrame, details: DataFrame, num_groups: int
) -> DataFrame:
    """Assign each entry a `group` and join `details`, shuffling a node's details once per group, not once per entry.

    Near-duplicates share many buckets. Those buckets have the same `anchor`, so their tiles land in the same group.
    """
    group = pmod(xxhash64("anchor", "tile"), lit(num_groups)).alias("group")
    entry = struct(*tiled.drop("node", "anchor").columns)
    node_groups = stage(
        tiled.groupBy("node", group).agg(collect_list(entry).alias("entries"))
    )
    joined = join_materialized(details, node_groups, ["node"]).repartition("group")
    return joined.select("group", *details.columns, inline("entries"))


def iter_tile_chunks(
    tiles: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of tiles, yield the probing row indices, the indexed row indices and a mask of same-tile pairs."""
    bucket, tile, probing, indexed = (
        tiles[name].to_numpy() for name in ("bucket", "tile", "probing", "indexed")
    )
    order = np.lexsort([tile, bucket])
    is_tile_start = np.r_[
        True, (np.diff(bucket[order]) != 0) | (np.diff(tile[order]) != 0)
    ]
    tile_ids = np.empty(len(order), np.int64)
    tile_ids[order] = np.cumsum(is_tile_start)
    tile_offsets = np.r_[np.flatnonzero(is_tile_start), len(order)]
    for start, stop in iter_size_bounded_ranges(np.diff(tile_offsets), ROWS_PER_CHUNK):
        rows = order[tile_offsets[start] : tile_offsets[stop]]
        left = rows[probing[rows]]
        right = rows[indexed[rows]]
        yield left, right, tile_ids[left, None] == tile_ids[right]
