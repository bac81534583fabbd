"""Graph algorithms over an edge list with `src` and `dst`. Every iteration is materialized to the shared folder."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    stack,
    struct,
    xxhash64,
)

from recorte.operators.skew import join_lookup, join_materialized
from recorte.workspace import prepare_lookup, materialize, stage

EDGES_PER_COMBINE = 500_000
STEPS_PER_JOB = 8


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the lowest node index in its connected component."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return edges with the same connectivity, linking every node to the lowest-ranked node in its component."""
    endpoints = (
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[endpoints.indices], 2)
    nodes = pc.take(endpoints.dictionary, rank_order)
    return pa.record_batch(
        [nodes, pc.take(nodes, label_components(src, dst, len(nodes)))], ["src", "dst"]
    )


def _combine_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_COMBINE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Return every `node` of the undirected `edges` with a `leader` that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its lowest-hash neighbour, and
    the resulting graph is contracted again. The graph shrinks geometrically, so a chain of n nodes takes O(log n)
    iterations, and a high-degree node's neighbours are only aggregated to a minimum, never collected. Each task first
    contracts its own edges in a map-side combine. The contracted graph is coalesced to match its size, so the last
    few edges end up in one partition, where the combiner resolves them.
    """
    edges = edges.select("src", "dst").dropna()
    levels, edge_count = [], math.inf
    while edge_count:
        ranks = {
            f"{endpoint}_rank": xxhash64(lit(len(levels)), endpoint)
            for endpoint in ("src", "dst")
        }
        star_edges = materialize(
            edges.withColumns(ranks).mapInArrow(_combine_edges, edges.schema)
        )
        if edge_count < EDGES_PER_COMBINE:
            levels.append(star_edges.toDF("node", "leader"))
            break
        leaders_df = materialize(
            star_edges.select(
                stack(lit(3), "src", "dst", "dst", "src", "src", "src").alias(
                    "node", "dst"
                )
            )
            .groupBy("node")
            .agg(min_by("dst", struct(ranks["dst_rank"], "dst")).alias("leader"))
        )
        levels.append(leaders_df)
        for endpoint in ("src", "dst"):
            star_edges = join_materialized(
                star_edges, leaders_df.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
            )
        merged_df = star_edges.filter(col("src_leader") != col("dst_leader")).select(
            least("src_leader", "dst_leader").alias("src"),
            greatest("src_leader", "dst_leader").alias("dst"),
        )
        edges = stage(merged_df.distinct())
        edge_count = edges.count()
        edges = edges.coalesce(edge_count // EDGES_PER_COMBINE + 1)

    labelled_df = levels.pop()
    for leaders_df in reversed(levels):
        merged_df = join_materialized(
            leaders_df, labelled_df.toDF("leader", "label"), ["leader"], "left"
        )
        labelled_df = materialize(
            merged_df.select("node", coalesce("label", "leader").alias("leader"))
        )
    return labelled_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every `node` of the undirected `edges` with its `component`, identified by the smallest node in it."""
    labelled_df = find_component_leaders(edges)
    components_df = labelled_df.groupBy("leader").agg(F.min("node").alias("component"))
    return join_lookup(labelled_df, components_df, ["leader"]).select(
        "node", "component"
    )


def find_min_reachable_rank(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `lowest`, the minimum `rank` among the nodes reachable from each `node` via `edges`, including itself."""
    labelled_df = materialize(
        join_materialized(
            nodes.select("node", "rank"), find_component_leaders(edges), ["node"]
        )
    )
    min_rank_df = join_lookup(
        labelled_df,
        labelled_df.groupBy("leader").agg(F.min("rank").alias("lowest")),
        ["leader"],
    )
    joined_df = nodes.join(min_rank_df.select("node", "lowest"), "node", "left")
    return joined_df.withColumn("lowest", coalesce("lowest", "rank"))


def with_component_size(nodes: DataFrame) -> DataFrame:
    """Add `size`, the row count per `component`. Uses a join, as a window would put a giant component in one task."""
    return join_lookup(
        nodes, nodes.groupBy("component").agg(count("*").alias("size")), ["component"]
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of every `node`, within a relative `tolerance`, over edges with a `weight`.

    A dangling node distributes its score evenly across all nodes. That only rescales the solution of
    `score = 1 + damping * inflow`, so this equation is solved instead and the result is normalized to sum to 1. Each
    job propagates the residual several steps along the edges, then combines the steps to minimize the residual
    (reduced rank extrapolation; Sidi, 2008), which needs far fewer shuffles than plain iteration.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = edges.join(out_weights, "src").select(
        "src", "dst", damping * col("weight") / col("total"), lit(0.0)
    )
    # Self-loops carry the earlier steps through the shuffle, so the query plan stays linear.
    self_loops = nodes.select("node", "node", lit(0.0), lit(1.0))
    links = prepare_lookup(
        transitions.union(self_loops).toDF("node", "dst", "passes", "keeps")
    )

    step_cols = [f"step_{index}" for index in range(STEPS_PER_JOB + 1)]
    state = nodes.select("node", lit(0.0).alias("score"), lit(1.0).alias(step_cols[0]))
    extrapolate, residual_bound = True, math.inf
    while (
        residual := state.agg(F.sum(F.abs(step_cols[0]))).first()[0] or 0
    ) > tolerance * (1 - damping):
        # Plain iteration is guaranteed to shrink the residual at this rate. Stop extrapolating if that ever does worse.
        extrapolate = extrapolate and residual <= residual_bound
        residual_bound = residual * damping**STEPS_PER_JOB
        for current_col, next_col in itertools.pairwise(step_cols):
            carried_cols = [
                F.sum(col("keeps") * col(name)).alias(name)
                for name in state.columns[1:]
            ]
            inflow = F.sum(col("passes") * col(current_col)).alias(next_col)
            state = (
                state.join(links, "node")
                .groupBy(col("dst").alias("node"))
                .agg(*carried_cols, inflow)
            )
        state = materialize(state)
        state = _apply_steps(
            state,
            step_cols,
            (
                _solve_extrapolation_weights(state, step_cols)
                if extrapolate
                else [0.0] * STEPS_PER_JOB
            ),
        )
    return state.select(
        "node", (col("score") / state.agg(F.sum("score")).scalar()).alias("score")
    )


def _solve_extrapolation_weights(state: DataFrame, step_cols: list[str]) -> list[float]:
    """Solve for the extra weight on each step, on top of a base weight of 1, that minimizes the squared residual."""
    terms = [
        *(
            col(current_col) - col(next_col)
            for current_col, next_col in itertools.pairwise(step_cols)
        ),
        col(step_cols[-1]),
    ]
    terms_df = state.select(array(*terms).alias("terms")).select(
        "terms", posexplode("terms").alias("row", "term")
    )
    gram_df = terms_df.groupBy("row").agg(
        *(F.sum(col("term") * col("terms")[index]) for index in range(len(terms)))
    )
    gram = np.array(sorted(gram_df.collect()))[:, 1:]
    scale = np.sqrt(np.diag(gram)[:-1]).clip(min=1e-100)
    solution = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(scale, scale), gram[:-1, -1] / scale, rcond=1e-13
    )[0]
    return (solution / scale).tolist()


def _apply_steps(
    state: DataFrame, step_cols: list[str], extra_weights: list[float]
) -> DataFrame:
    """Apply each step with weight `1 + extra_weight`, and return the updated scores and their exact residual."""
    score = col("score")
    residual = col(step_cols[-1])
    for (current_col, next_col), extra_weight in zip(
        itertools.pairwise(step_cols), extra_weights, strict=True
    ):
        score += (1 + extra_weight) * col(current_col)
        residual -= extra_weight * (col(current_col) - col(next_col))
    return state.select("node", score.alias("score"), residual.alias(step_cols[0]))
