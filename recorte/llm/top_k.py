"""Exact top-k inner product search by columnar branch-and-bound (de Vries, Mamoulis, Nes and Kersten, 2002).

Candidates are stored in a columnar layout, one row per dimension, and scores accumulate one dimension block at a time.
The contribution of the remaining dimensions is bounded by the product of the two residual norms. Candidates whose upper
bound is below the k-th best score are pruned and the rest are compacted, so later blocks are read only for those.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from recorte.errors import SettingsError
from recorte.llm.vectors import to_padded_matrix, is_finite
from recorte.workspace import stage

VALUES_PER_TILE = 1 << 20
MAX_PAIRS_PER_BATCH = 1 << 17
DIMENSION_BLOCKS = 8
# Compaction costs more than it saves until half of the pairs have been pruned.
COMPACTION_THRESHOLD = 1 / 2
ROUNDING_TOLERANCE = 1e-9
# Scores that overflow a long are clamped to +/- this value, deferring the error until the final top k is known.
OVERFLOW_SENTINEL = 2**63 + 1
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.decimal128(20, 0)}
)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer-valued `vector`, stored as integers or, if the values are too large, as
    doubles. Other columns are ignored. Ties are broken by the smaller id, a query with fewer than `k` candidates gets
    them all, and candidates with the query's own id are excluded. Duplicate candidates are ranked separately, and
    queries with the same id share one ranking. Shorter vectors are zero-padded. Rows with a null id, a null vector, or
    a null or non-finite component are skipped. An empty input gives an empty result. Scores are exact at any magnitude,
    and the job fails only if a returned score overflows a long.

    Each query block is cogrouped with each candidate tile, so group sizes are bounded and nothing is broadcast.
    """
    if k < 1:
        raise SettingsError("k must be at least 1.")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    sizes = [
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    width = max(max_length or 1 for _, max_length in sizes)
    num_blocks, num_tiles = (
        math.ceil(num_rows * width / VALUES_PER_TILE) or 1 for num_rows, _ in sizes
    )
    num_tiles = max(
        num_tiles, queries.sparkSession.sparkContext.defaultParallelism // num_blocks
    )

    def split_and_replicate(
        df: DataFrame,
        split_col: str,
        num_splits: int,
        replica_col: str,
        num_replicas: int,
    ):
        split_id = pmod(xxhash64("number"), lit(num_splits)).cast("int")
        replica = explode(sequence(lit(0), lit(num_replicas - 1)))
        return df.select(
            "vec_id", "vector", split_id.alias(split_col), replica.alias(replica_col)
        ).groupBy("block", "tile")

    search = partial(_search_tile, k=k, width=width)
    matches = (
        split_and_replicate(queries, "block", num_blocks, "tile", num_tiles)
        .cogroup(
            split_and_replicate(candidates, "tile", num_tiles, "block", num_blocks)
        )
        .applyInArrow(
            lambda left, right: search(left, right), from_arrow_schema(MATCH_SCHEMA)
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_matches = matches.withColumn("rank", rank).where(col("rank") <= k)
    error_message = format_string(
        "The score of %d for query %d does not fit a long.", "vec_id", "query_id"
    )
    score = coalesce(col("score").try_cast("long"), raise_error(error_message))
    return top_matches.select("query_id", "rank", "vec_id", score.alias("score"))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    element_type = (
        "long"
        if isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    rows = rows.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    flagged = rows.withColumns(
        {"is_finite": is_finite(col("vector")), "number": monotonically_increasing_id()}
    )
    return stage(flagged).where(col("vec_id").isNotNull() & col("is_finite"))


class ColumnarVectors:
    """Vectors split into `blocks` of shape (dimensions, vectors). `left[i]` holds their norms over blocks i onward."""

    def __init__(self, matrix: np.ndarray, dimension_blocks: list[np.ndarray]):
        self.blocks = [
            np.ascontiguousarray(matrix[:, dimensions].T)
            for dimensions in dimension_blocks
        ]
        squared_norms = [
            np.square(block, dtype=np.float64).sum(axis=0) for block in self.blocks
        ]
        self.left = np.sqrt(
            np.cumsum([np.zeros(len(matrix)), *reversed(squared_norms)], axis=0)
        )[::-1]


def _kth_best_bound(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    partial_scores: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score by fully scoring some candidates with top partial scores."""
    num_chunks = min(4 * k, partial_scores.shape[1])
    if num_chunks < k:
        return np.full(len(partial_scores), -np.inf)
    chunk_size = partial_scores.shape[1] // num_chunks
    chunked_scores = partial_scores[:, : num_chunks * chunk_size].reshape(
        -1, num_chunks, chunk_size
    )
    best_idx = chunked_scores.argmax(axis=2) + np.arange(num_chunks) * chunk_size
    block_pairs = zip(queries.blocks, candidates.blocks, strict=True)
    scores = sum(
        np.einsum("dq,dqs->qs", q_block, c_block[:, best_idx])
        for q_block, c_block in block_pairs
    )
    scores -= (
        ROUNDING_TOLERANCE * queries.left[0][:, None] * candidates.left[0][best_idx]
    )
    return np.sort(
        np.where(np.take_along_axis(allowed, best_idx, axis=1), scores, -np.inf)
    )[:, -k]


def branch_and_bound(
    queries: ColumnarVectors, candidates: ColumnarVectors, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of the `allowed` pairs that remain after pruning.

    These include each query's top `k` and any ties. Sums use doubles, and the bounds allow for their rounding error.
    """
    block_pairs = iter(
        enumerate(zip(queries.blocks, candidates.blocks, strict=True), 1)
    )
    scores = np.zeros(allowed.shape)
    cutoff = np.full(len(allowed), -np.inf)
    margin = np.outer(ROUNDING_TOLERANCE * queries.left[0], candidates.left[0])
    for step, (q_block, c_block) in block_pairs:
        scores += q_block.T @ c_block
        cutoff = np.maximum(
            cutoff, _kth_best_bound(queries, candidates, scores, allowed, k)
        )
        active = allowed & (
            scores + margin + np.outer(queries.left[step], candidates.left[step])
            >= cutoff[:, None]
        )
        if np.count_nonzero(active) < COMPACTION_THRESHOLD * active.size:
            break

    (q_idx, c_idx), scores, cutoff = (
        np.nonzero(active),
        scores[active],
        (cutoff[:, None] - margin)[active],
    )
    for step, (q_block, c_block) in block_pairs:
        scores += np.einsum(
            "dp,dp->p", q_block.take(q_idx, axis=1), c_block.take(c_idx, axis=1)
        )
        active = np.flatnonzero(
            scores + queries.left[step][q_idx] * candidates.left[step][c_idx] >= cutoff
        )
        q_idx = q_idx[active]
        c_idx = c_idx[active]
        scores = scores[active]
        cutoff = cutoff[active]
    return q_idx, c_idx, scores


def _exact_score(query: np.ndarray, candidate: np.ndarray) -> int:
    score = math.sumprod(map(int, query.tolist()), map(int, candidate.tolist()))
    return max(-OVERFLOW_SENTINEL, min(score, OVERFLOW_SENTINEL))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    result_batches = []
    if len(queries) and len(candidates):
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        vectors = queries["vector"], candidates["vector"]
        originals = [
            to_padded_matrix(column, width, column.type.value_type.to_pandas_dtype())
            for column in vectors
        ]
        q_matrix, c_matrix = (
            matrix.astype(np.float64, copy=False) for matrix in originals
        )
        may_lose_precision = (
            np.abs(q_matrix).max() * np.abs(c_matrix).max() * width >= 2**53
        )
        dimensions_by_weight = np.argsort(
            -np.abs(q_matrix).mean(axis=0) * np.abs(c_matrix).mean(axis=0)
        )
        dimension_blocks = np.array_split(
            dimensions_by_weight, min(DIMENSION_BLOCKS, width)
        )
        tile = ColumnarVectors(c_matrix, dimension_blocks)

        step = max(MAX_PAIRS_PER_BATCH // len(candidates), 1)
        for start in range(0, len(queries), step):
            ids = query_ids[start : start + step]
            batch = ColumnarVectors(q_matrix[start : start + step], dimension_blocks)
            q_idx, c_idx, scores = branch_and_bound(
                batch, tile, ids[:, None] != candidate_ids, k
            )
            if may_lose_precision:
                pairs = zip(start + q_idx, c_idx, strict=True)
                scores = np.array(
                    [_exact_score(originals[0][i], originals[1][j]) for i, j in pairs],
                    object,
                )
            order = np.lexsort(
                [
                    candidate_ids[c_idx],
                    -np.unique(scores, return_inverse=True)[1],
                    q_idx,
                ]
            )
            top_idx = order[np.arange(len(order)) - np.searchsorted(q_idx, q_idx) < k]
            columns = [
                ids[q_idx[top_idx]],
                candidate_ids[c_idx[top_idx]],
                list(map(int, scores[top_idx])),
            ]
            result_batches.append(pa.record_batch(columns, MATCH_SCHEMA))
    return pa.Table.from_batches(result_batches, MATCH_SCHEMA)
