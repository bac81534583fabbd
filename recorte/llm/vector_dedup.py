"""Near-duplicate embedding detection: cross-polytope LSH generates candidate pairs, verified by cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from recorte.errors import SettingsError
from recorte.llm.batches import list_array
from recorte.llm.buckets import join_in_buckets, iter_tile_chunks
from recorte.llm.cross_polytope import CrossPolytopeHash, probes_bucket
from recorte.llm.vectors import to_padded_matrix, is_finite
from recorte.operators.bloom import BloomFilter
from recorte.operators.graph import label_components, find_min_reachable_rank
from recorte.operators.skew import join_lookup
from recorte.workspace import stage

CONTENT_HASH_COLUMNS = ["content_low", "content_high"]


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 0.001,
    probes: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Link rows of `vec_id`, `embedding` and `label` with equal labels and cosine similarity of at least `threshold`.

    Returns each row's `vec_id`, `n_links` (its number of links to other rows), `component_id` (the smallest id in its
    connected component) and `kept` (whether it has that id). Similarities are verified in double precision, so there
    are no false positives. At any input size, a pair exactly at the threshold is missed with a probability of about
    `miss_rate`, and more similar pairs are missed less often.

    A row has no links if its label is null, or its vector is null, zero, or has a null or non-finite component. Vectors
    of different lengths never link. Identical vectors with the same label, including duplicate rows, always link and
    are hashed only once. A row with a null id links normally but is never kept. Other columns are ignored. An empty
    input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and probes >= 1):
        raise SettingsError(
            "The threshold and the miss rate must lie between 0 and 1, and probes be at least 1."
        )
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite(vector)
        & exists(vector, lambda value: value != 0)
    )
    blocking_key = concat_ws(":", size(vector), col("label").cast("string"))
    hash_cols = {
        name: xxhash64(lit(name), blocking_key, vector) for name in CONTENT_HASH_COLUMNS
    }
    nodes = stage(
        embeddings.filter(is_valid)
        .select("vec_id", "label", "embedding")
        .withColumns({**hash_cols, "family": blocking_key})
        .groupBy(*CONTENT_HASH_COLUMNS, "family", "embedding")
        .agg(F.min("vec_id").alias("rank"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    group_sizes = nodes.groupBy("family", size(vector).alias("width")).count()
    width, max_group_size, num_nodes = group_sizes.agg(
        F.max("width"), F.max("count"), F.sum("count")
    ).first()
    hasher = CrossPolytopeHash.tuned(
        width or 1, max_group_size or 0, threshold, miss_rate, probes, seed
    )

    # Most probes target a bucket with no indexed node. A Bloom filter of indexed buckets drops them before any shuffle.
    all_entries = _build_bucket_entries(nodes, hasher)
    indexed_buckets = BloomFilter(
        all_entries.filter("indexed"), ["bucket"], (num_nodes or 0) * hasher.tables
    )
    entries = stage(indexed_buckets.reduce(all_entries))
    node_attributes = nodes.select("node", "family", "embedding", "copies")
    verify = partial(_verify_candidate_pairs, hasher=hasher, threshold=threshold)
    edges = stage(
        join_in_buckets(
            entries, verify, "src long, dst long, links long", node_attributes
        )
    )

    degrees = edges.groupBy(col("src").alias("node")).agg(F.sum("links").alias("links"))
    linked = (
        find_min_reachable_rank(
            nodes.select(*CONTENT_HASH_COLUMNS, "node", "rank", "copies"), edges
        )
        .join(degrees, "node", "left")
        .select(
            *CONTENT_HASH_COLUMNS,
            "lowest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        )
        .filter(col("n_links") > 0)
    )
    keyed = embeddings.select(
        "vec_id",
        *(when(is_valid, value).alias(name) for name, value in hash_cols.items())
    )
    component_id = coalesce("lowest", "vec_id")
    return join_lookup(keyed, linked, CONTENT_HASH_COLUMNS, "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _build_bucket_entries(nodes: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Return one row per `bucket` that a `node` probes in each hash `table`. Each table's first probe is `indexed`."""
    schema = "node long, family string, signature array<long>"
    hashed = nodes.select("node", "family", "embedding").mapInArrow(
        partial(_compute_signatures, hasher=hasher), schema
    )
    table = floor(col("place") / hasher.probes)
    return hashed.select(
        "node", "family", posexplode("signature").alias("place", "code")
    ).select(
        "node",
        table.alias("table"),
        xxhash64("family", table, "code").alias("bucket"),
        (col("place") % hasher.probes == 0).alias("indexed"),
        lit(True).alias("probing"),
    )


def _scale_embeddings(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity and prevents overflow when squaring."""
    vectors = to_padded_matrix(embeddings, width, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], hasher: CrossPolytopeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = hasher.signatures(
            _scale_embeddings(batch["embedding"], hasher.dimensions)
        )
        signatures = list_array(
            codes.ravel(), np.arange(len(batch) + 1) * codes[0].size
        )
        yield batch.drop_columns("embedding").append_column("signature", signatures)


def _deduplicate_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    table_ids: np.ndarray,
    node_ids: np.ndarray,
    signatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair of rows only in the first hash table where it collides, and in one direction only.

    The two signatures identify every table where a pair collides, so deduplication needs no shuffle.
    """
    for earlier_table in range(table_ids[left].max(initial=0)):
        left_sig = signatures[left, earlier_table]
        right_sig = signatures[right, earlier_table]
        is_new = (table_ids[left] <= earlier_table) | ~(
            probes_bucket(left_sig, right_sig) | probes_bucket(right_sig, left_sig)
        )
        left, right = left[is_new], right[is_new]
    is_mutual = probes_bucket(
        signatures[right, table_ids[left]], signatures[left, table_ids[left]]
    )
    is_canonical = ~is_mutual | (node_ids[left] < node_ids[right])
    return left[is_canonical], right[is_canonical]


def _verify_candidate_pairs(
    tiles: pa.Table, hasher: CrossPolytopeHash, threshold: float
) -> pa.Table:
    """Return a spanning forest edge and a link count, weighted by `copies`, for each row with links in its tile.

    Signatures are larger than their vectors and only linked rows need them, so they are recomputed instead of shuffled.
    """
    vectors = _scale_embeddings(tiles["embedding"], hasher.dimensions)
    squared_norms = np.vecdot(vectors, vectors)
    signatures = np.empty((len(tiles), hasher.tables, hasher.probes), np.int64)
    node_ids, table_ids, copies = (
        tiles[name].to_numpy() for name in ("node", "table", "copies")
    )
    group_ids = tiles["family"].combine_chunks().dictionary_encode().indices.to_numpy()
    roots = node_ids.copy()
    link_counts = np.zeros(len(tiles), np.int64)
    for left, right, is_candidate in iter_tile_chunks(tiles):
        cosines = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        )
        i, j = np.nonzero(
            is_candidate
            & (cosines >= threshold)
            & (group_ids[left, None] == group_ids[right])
        )
        if not len(i):
            continue
        linked_rows = np.union1d(
            left[np.flatnonzero(np.bincount(i))], right[np.flatnonzero(np.bincount(j))]
        )
        signatures[linked_rows] = hasher.signatures(vectors[linked_rows])
        i, j = _deduplicate_candidate_pairs(
            left[i], right[j], table_ids, node_ids, signatures
        )
        np.add.at(link_counts, i, copies[j])
        np.add.at(link_counts, j, copies[i])
        rows = np.union1d(left, right)
        roots[rows] = node_ids[
            rows[
                label_components(
                    np.searchsorted(rows, i), np.searchsorted(rows, j), len(rows)
                )
            ]
        ]
    return pa.table({"src": node_ids, "dst": roots, "links": link_counts}).filter(
        link_counts > 0
    )
