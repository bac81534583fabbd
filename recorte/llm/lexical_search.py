"""Exact BM25 search over an index of K2-treaps.

Each corpus partition is split locally into segments of a few megabytes. A segment is a term-document matrix of impacts,
stored as one row of the index. A query traverses the matrix rows of all its terms together, expanding document ranges
best-first and pruning any range whose upper bound is below the k-th best score. Postings are never shuffled, so neither
frequent terms nor heavily duplicated texts create hot keys.

Scores are integers, so they do not depend on how the corpus is partitioned. Given N documents with at least one term,
total corpus length L, document length n, document frequency df and term frequency tf:

    weight = floor(1000 * ln((2N + 2) / (2df + 1)))
    m      = 100 - b_percent + (b_percent * n * N) div L
    impact = (10^9 * tf) div (1000 * tf + k1_tenths * m)
    score  = the sum of weight * impact over the query's terms, including duplicates
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recorte.errors import SettingsError
from recorte.llm import k2_treap
from recorte.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    iter_size_bounded_ranges,
    slice_batches,
    split_words,
)
from recorte.operators.skew import join_materialized, partition_salt, salted_join
from recorte.workspace import (
    is_broadcastable,
    materialize,
    repartition_if_few_splits,
    stage,
)

SEGMENT_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "terms": pa.list_(pa.binary()),
        "frequencies": pa.list_(pa.int32()),
        "treap": pa.binary(),
    }
)
SEGMENT_BYTES = 4 << 20
TERMS_PER_BLOCK = 1 << 15
# Limits the number of query terms in one batched traversal times the number of documents in the segment.
PATHS_PER_BATCH = 1 << 21
MAX_CACHED_BLOCKS = 64
MERGE_LANES = 64
# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters. Only A-Z are lowercased.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class _Bm25Scorer:
    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def impacts(
        self, counts: np.ndarray, lengths: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        length_norms = np.array(
            [
                self.b_percent * length * self.documents // self.terms
                for length in lengths.tolist()
            ]
        )
        return (
            10**9
            * counts
            // (
                1000 * counts
                + self.k1_tenths * (100 - self.b_percent + length_norms)[doc_idx]
            )
        )


def build_index(docs: DataFrame, k1_tenths: int = 12, b_percent: int = 25) -> DataFrame:
    """Build a BM25 index of all terms in `text`, one row per segment. It can be stored and reused across searches.

    Documents without terms, including null and empty texts, are neither counted nor indexed; if no document has terms,
    the index is empty. Duplicate rows and rows with a null `doc_id` are indexed normally. A text larger than a segment
    is indexed whole by a single task. Other columns are ignored. `docs` is scanned twice, the first time to compute the
    average document length.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise SettingsError(
            "k1_tenths must not be negative, and b_percent must be from 0 to 100."
        )
    texts = repartition_if_few_splits(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    totals = (
        texts.select("text")
        .mapInArrow(_count_terms, "documents long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    scoring = _Bm25Scorer(*totals, k1_tenths, b_percent)
    return texts.mapInArrow(
        partial(_build_segments, scoring=scoring, size=SEGMENT_BYTES),
        from_arrow_schema(SEGMENT_SCHEMA),
    )


def search(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the top `k` documents with a positive score for each item's `text`: `item_id`, `rank`, `doc_id`, `score`.

    Ties are broken by ascending `doc_id`, nulls last. Each row of `items` is ranked independently, even if its id is
    null or duplicated. An item without terms returns no results, and neither does an empty index. Other columns are
    ignored. Items are joined to segments in blocks of bounded size, except that a very long item is never split.
    """
    if k < 1:
        raise SettingsError("k must be at least 1.")
    items = stage(
        items.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            col("text").cast("string"),
        )
    )
    hits = _join_query_blocks(index, _weighted_terms(index, items)).mapInArrow(
        partial(_search_segments, k=k), "item long, doc_id long, score long"
    )
    # Merge the per-task top k in two stages, salted first, so that no single task receives all of an item's candidates.
    hits = hits.withColumn("lane", partition_salt(MERGE_LANES))
    for partition_cols in ["item", "lane"], ["item"]:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        hits = hits.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )
    return hits.join(items, "item").select("item_id", "rank", "doc_id", "score")


def split_terms(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize `texts` into a flat array of normalized terms, and return it with each text's offset into it."""
    data, offsets = flatten_bytes(texts)
    return split_words(
        binary_array(data.tobytes().translate(NORMALIZATION_TABLE), offsets).view(
            pa.string()
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts that have terms and the total terms, using term boundaries to avoid materializing the terms."""
    for batch in slice_batches(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        in_term = np.frombuffer(
            data.tobytes().translate(NORMALIZATION_TABLE), np.uint8
        ) != ord(" ")
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        is_term_start = in_term & ~np.roll(in_term, 1)
        is_term_start[text_starts] = in_term[text_starts]
        num_docs = np.count_nonzero(np.logical_or.reduceat(in_term, text_starts))
        yield pa.record_batch(
            {"documents": [num_docs], "terms": [np.count_nonzero(is_term_start)]}
        )


def _build_segments(
    batches: Iterator[pa.RecordBatch], scoring: _Bm25Scorer, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", size):
        terms, offsets = split_terms(batch["text"])
        if not len(terms):
            continue
        lengths = np.diff(offsets)
        encoded_terms = terms.dictionary_encode()
        occurrences = (
            np.repeat(np.arange(len(batch)) << 32, lengths)
            | encoded_terms.indices.to_numpy()
        )
        postings, counts = np.unique(occurrences, return_counts=True)
        doc_idx = postings >> 32
        term_idx = postings & 0xFFFFFFFF
        doc_freqs = np.bincount(term_idx).astype(np.int32)
        # Sort frequent terms and long documents first. This keeps most of the matrix sparse and its upper bounds tight.
        term_order = np.argsort(-doc_freqs, kind="stable")
        doc_order = np.argsort(-lengths, kind="stable")
        points = (
            np.argsort(term_order)[term_idx],
            np.argsort(doc_order)[doc_idx],
            scoring.impacts(counts, lengths, doc_idx),
        )
        doc_ids = batch["doc_id"].take(doc_order[: np.count_nonzero(lengths)])
        metadata = (
            doc_ids,
            encoded_terms.dictionary.take(term_order),
            doc_freqs[term_order],
        )
        list_columns = [
            list_array(values, np.array([0, len(values)])) for values in metadata
        ]
        yield pa.record_batch(
            [*list_columns, [k2_treap.pack_treap(*points)]], SEGMENT_SCHEMA
        )


def _extract_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        terms, offsets = split_terms(batch["text"])
        yield pa.record_batch(
            {
                "item": np.repeat(batch["item"].to_numpy(), np.diff(offsets)),
                "term": terms,
            }
        )


def _weighted_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per `item` and indexed `term`, with `weight` as the term's IDF weight times its query count."""
    terms = items.select("item", "text").mapInArrow(
        _extract_item_terms, "item long, term binary"
    )
    query_terms = materialize(terms.groupBy("item", "term").count())
    index_terms = index.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    matched_terms = join_materialized(
        index_terms, query_terms.select("term").distinct(), ["term"]
    )
    num_docs = index.agg(F.sum(F.size("doc_ids"))).scalar()
    weights = matched_terms.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    weights = weights.select(
        "term", floor(1000 * log((2 * num_docs + 2) / (2 * col("frequency") + 1)))
    )
    weighted = join_materialized(
        query_terms, materialize(weights.toDF("term", "weight")), ["term"]
    )
    return weighted.select(
        "item", "term", (col("weight") * col("count")).alias("weight")
    )


def _join_query_blocks(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair every segment with every `block` of items. The `asked` column holds the block's terms, sorted by item."""
    num_blocks = math.ceil(terms.count() / TERMS_PER_BLOCK) or 1
    by_block = terms.groupBy(pmod(F.hash("item"), lit(num_blocks)).alias("block"))
    blocks = materialize(
        by_block.agg(
            sort_array(collect_list(struct("item", "term", "weight"))).alias("asked")
        )
    )
    segments = index.drop("frequencies").withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    if is_broadcastable(blocks):
        return segments.join(broadcast(blocks), "block")
    return salted_join(
        segments, blocks.hint("shuffle_merge"), ["block"], "inner", hot_left=lit(True)
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top-k candidates per segment. Scores from earlier segments raise the pruning threshold."""
    top_scores_by_block: dict[int, np.ndarray] = {}
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        item, term, weight = segment["asked"].values.flatten()
        items, item = np.unique(item, return_inverse=True)
        if len(top_scores_by_block) > MAX_CACHED_BLOCKS:
            top_scores_by_block.popitem()
        top_scores = top_scores_by_block.setdefault(
            segment["block"].as_py(), np.zeros((len(items), k), np.int64)
        )

        rows = (
            pc.index_in(term, value_set=segment["terms"].values)
            .fill_null(-1)
            .to_numpy()
        )
        lengths = np.bincount(item[rows >= 0], minlength=len(items))
        rows, weights, offsets = (
            rows[rows >= 0],
            weight.to_numpy()[rows >= 0],
            lengths_to_offsets(lengths),
        )
        treap = k2_treap.Treap(segment["treap"].as_py())
        doc_ids = segment["doc_ids"].values
        doc_id_ranks = pc.rank(doc_ids).to_numpy()
        for start, stop in iter_size_bounded_ranges(
            (lengths + 1) * len(doc_ids), PATHS_PER_BATCH
        ):
            term_slice = slice(offsets[start], offsets[stop])
            scores = treap.best_columns(
                lengths[start:stop],
                rows[term_slice],
                weights[term_slice],
                top_scores[start:stop],
            )
            top_scores[start:stop] = np.partition(
                np.hstack([scores, top_scores[start:stop]]), -k
            )[:, -k:]
            query_idx, doc_idx = np.nonzero(
                scores >= np.maximum(top_scores[start:stop, :1], 1)
            )
            order = np.lexsort(
                [doc_id_ranks[doc_idx], -scores[query_idx, doc_idx], query_idx]
            )
            top_k_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            query_idx = query_idx[top_k_idx]
            doc_idx = doc_idx[top_k_idx]
            hits = [
                items[start + query_idx],
                doc_ids.take(doc_idx),
                scores[query_idx, doc_idx],
            ]
            yield pa.record_batch(hits, ["item", "doc_id", "score"])
