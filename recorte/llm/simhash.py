"""Near-duplicate document detection using SimHash fingerprints and deletion variants.

If two fingerprints differ in at most k bits, at least one of their k // 2 + 1 segments differs in at most one bit.
Each segment is therefore indexed once per bit, with that bit as a wildcard. An equi-join on these variants generates
candidate pairs, which are verified against the full fingerprint. No pair within the Hamming distance is missed.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    getbit,
    inline,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from recorte.errors import SettingsError
from recorte.frames import hashable_columns
from recorte.llm.batches import (
    join_words,
    lengths_to_offsets,
    ranges,
    slice_batches,
    split_words,
    xxh64,
)
from recorte.llm.buckets import join_in_buckets, iter_tile_chunks
from recorte.operators.graph import label_components, find_min_reachable_rank
from recorte.operators.skew import join_lookup
from recorte.workspace import spread, stage

SHINGLE_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _count_set_bits(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Count, per owner, the hashes that have each of the 64 bits set. `owners` must be ascending and start at 0."""
    # Building a histogram of byte values first takes one eighth of the work of counting bits directly.
    bin_offsets = owners * 256
    byte_planes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + plane, minlength=bin_offsets[-1] + 256).reshape(
            -1, 256
        )
        for plane in byte_planes
    )
    return np.hstack([counts @ BYTE_TO_BITS for counts in histograms])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_offsets = lengths_to_offsets(shingle_counts)
    bit_counts = np.zeros((len(texts), 64))

    # Shingles use many times the memory of their text, so materialize them in fixed-size batches, even within one text.
    for start in range(0, shingle_offsets[-1], SHINGLES_AT_ONCE):
        shingle_indices = np.arange(
            start, min(start + SHINGLES_AT_ONCE, shingle_offsets[-1])
        )
        doc_indices = np.searchsorted(shingle_offsets, shingle_indices, "right") - 1
        lengths = np.minimum(word_counts[doc_indices], shingle_words)
        batch_words = words.take(
            ranges(
                word_offsets[doc_indices]
                + shingle_indices
                - shingle_offsets[doc_indices],
                lengths,
            )
        )
        hashes = xxh64(
            join_words(batch_words, lengths_to_offsets(lengths)), SHINGLE_SEED
        )
        bit_counts[doc_indices[0] : doc_indices[-1] + 1] += _count_set_bits(
            hashes, doc_indices - doc_indices[0]
        )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a whole text as a long, by a strict bitwise majority of its shingles' XXH64 hashes.

    Only A to Z are lowercased, words are split on ASCII whitespace, and repeated shingles count every time. A text with
    fewer than `shingle_words` words forms a single shingle. A null text or one with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [
                pa.array(_compute_fingerprints(batch["text"], shingle_words))
                for batch in batches
            ]
        )

    return arrow_udf(fingerprint_batch, "long")(text.cast("string"))


def _wildcard_masks(max_distance: int) -> Iterator[Column]:
    """Yield a struct for each `bit`, with the `lowest` bit of its segment and a `mask` of the segment's other bits."""
    num_segments = max_distance // 2 + 1
    for low, high in itertools.pairwise(
        64 * index // num_segments for index in range(num_segments + 1)
    ):
        for bit in range(low, high):
            mask = int(
                np.uint64((1 << high) - (1 << low) - (1 << bit)).astype(np.int64)
            )
            yield expr(f"named_struct('bit', {bit}, 'lowest', {low}, 'mask', {mask}L)")


def _explode_variants(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into its 64 deletion variants.

    If two segments differ at the wildcard bit, one has a 0 and the other a 1, so only those pairs need to be joined.
    Identical segments would match under every wildcard, so they are joined only on the segment's first bit.
    """
    is_set = getbit("node", col("bit")) == 1
    is_first = col("bit") == col("lowest")
    return nodes.select("node", inline(array(*_wildcard_masks(max_distance)))).select(
        "node",
        expr("shiftleft(shiftrightunsigned(node & mask, lowest), 6) | bit").alias(
            "bucket"
        ),
        (is_first | ~is_set).alias("indexed"),
        (is_first | is_set).alias("probing"),
    )


def _verify_candidates(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Verify the candidate pairs in `tiles` by Hamming distance and return a spanning forest of the matches."""
    fingerprints = tiles["node"].to_numpy()
    roots = fingerprints.copy()
    for left, right, candidate_mask in iter_tile_chunks(tiles):
        distances = np.bitwise_count(
            (fingerprints[left, None] ^ fingerprints[right]).view(np.uint64)
        )
        left_matches, right_matches = np.nonzero(
            candidate_mask & (distances <= max_distance)
        )
        rows, local_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
        roots[rows] = fingerprints[
            rows[
                label_components(
                    local_ids[left_matches],
                    local_ids[len(left) + right_matches],
                    len(rows),
                )
            ]
        ]
    return pa.table({"src": fingerprints, "dst": roots}).filter(fingerprints != roots)


def _with_component_min_rank(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add `lowest`, the minimum `rank` in each row's connected component. The `node` column holds the fingerprint."""
    if not 0 <= max_distance < 64:
        raise SettingsError(
            "The distance between fingerprints must be from 0 to 63 bits."
        )
    nodes = stage(
        fingerprinted.groupBy("node").agg(
            F.min("rank").alias("rank"), count("*").alias("copies")
        )
    )
    variants = _explode_variants(spread(nodes.select("node")), max_distance)
    edges = join_in_buckets(
        variants,
        partial(_verify_candidates, max_distance=max_distance),
        "src long, dst long",
    )
    duplicate_nodes = find_min_reachable_rank(nodes, edges).filter(
        (col("copies") > 1) | ~col("lowest").eqNullSafe(col("rank"))
    )
    joined = join_lookup(
        fingerprinted, duplicate_nodes.select("node", "lowest"), ["node"], "left"
    )
    return joined.withColumn("lowest", coalesce("lowest", "rank"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in its connected component.

    Rows are connected if their fingerprints differ in at most `max_distance` bits, including rows with null or empty
    text. Matching uses only the text, so rows with the same id may be in different components, and duplicate rows are
    all returned. `component_id` is null only if every id in the component is null. Empty input gives empty output.
    """
    fingerprinted = docs.select(
        fingerprint(col("text"), shingle_words).alias("node"),
        col("doc_id").alias("rank"),
    )
    components = _with_component_min_rank(stage(fingerprinted), max_distance)
    return components.select("rank", "node", "lowest").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns regardless of their names.

    The row with the smallest `doc_id` is kept. Null ids sort last, and ties are broken by a row hash. Null and empty
    texts belong to the same component. Empty input gives empty output.
    """
    rank = struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64(*hashable_columns(docs)).alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    node = fingerprint(col("text"), shingle_words)
    fingerprinted = stage(
        docs.select(struct("*").alias("row"), node.alias("node"), rank.alias("rank"))
    )
    return (
        _with_component_min_rank(fingerprinted, max_distance)
        .filter(col("rank.number") == col("lowest.number"))
        .select("row.*")
    )
