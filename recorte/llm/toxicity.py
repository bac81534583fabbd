"""Toxicity scoring with a bag-of-subwords classifier trained on labelled documents.

Spark draws the training sample, counts its subwords by class to select the vocabulary, and vectorizes it. Only the
sparse features are collected, to fit the model in NumPy. Scoring is a single pass over full texts, without a shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    log,
    log1p,
    make_valid_utf8,
    min_by,
    when,
    xxhash64,
)

from recorte.frames import rename_conflicting_columns
from recorte.llm import subwords
from recorte.llm.batches import list_array, slice_batches
from recorte.llm.subwords import SubwordVectorizer, SubwordModel
from recorte.workspace import broadcast_if_small, materialize, stage

# G-statistic above which a subword's frequency is considered class-dependent (p-value of about 1/600).
MIN_EVIDENCE = 10.0
# Cap on a subword's count per document during vocabulary selection, so repetitive documents do not dominate.
MAX_EVIDENCE_PER_DOCUMENT = 3
# Prior scale: a subword occurring once in this many words is expected to shift the log odds by about its log ratio.
PRIOR_WORDS = 50
# A text has about three subwords per byte.
COUNTING_SLICE_BYTES = 1 << 19


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 16,
    seed: int = 0,
) -> SubwordModel:
    """Fit a model on at most `max_examples` distinct, untruncated texts whose id has `toxic` 0 or 1 in `labels`.

    Duplicate texts become one example with the majority label, and ties count as toxic. Deduplication happens before
    sampling, so duplicates can neither fill the sample nor outweigh other texts. Sampling uses a seeded hash of each
    text's smallest id, so it does not depend on partitioning. Every subword significantly associated with toxicity gets
    an embedding, and the hash space bounds their number. All others are treated as zero vectors, which dilute a text's
    toxic signal but never cancel it.

    Null ids and other label values are ignored. An id with both labels is toxic, and an id with several texts uses the
    one with the smallest hash. A null text has no words, but is not a duplicate of the empty string. With only one
    class, every score is the smoothed class prior; with no examples, it is 0.5.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    digest = xxhash64(col("text").cast("string"))
    texts = docs.select(
        "doc_id", digest.alias("digest"), _sanitize_text(col("text")).alias("text")
    )
    sampled_ids = materialize(
        texts.select("doc_id", "digest")
        .join(valid_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("digest").alias("digest"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
        .select("doc_id", "toxic", xxhash64(lit(seed), "doc_id").alias("turn"))
        .orderBy("turn")
        .limit(max_examples)
    )
    sample = stage(
        texts.join(broadcast_if_small(sampled_ids, max_examples), "doc_id")
        .groupBy("turn", "toxic")
        .agg(min_by("text", "digest").alias("text"))
    )
    vocabulary, prior_scales = _select_toxic_subwords(sample)
    schema = "turn long, toxic int, subwords array<int>, shares array<double>"
    examples = (
        sample.mapInArrow(partial(_vectorize_batches, vocabulary=vocabulary), schema)
        .toArrow()
        .sort_by("turn")
    )
    subword_idx, weights = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("subwords", "shares")
    )
    features = (
        pc.list_parent_indices(examples["subwords"]).to_numpy(),
        subword_idx.astype(np.intp),
        weights,
    )
    return subwords.fit(
        vocabulary,
        prior_scales,
        features,
        examples["toxic"].to_numpy(),
        dimensions,
        seed,
    )


def _sanitize_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each subword's occurrences in a partition's clean and toxic documents, capped per document."""
    counts = np.zeros((1 << subwords.HASH_BITS, 2), np.int32)
    cache = []
    for batch in slice_batches(batches, "text", COUNTING_SLICE_BYTES):
        doc_idx, hashes, occurrences = subwords.count_subword_hashes(
            batch["text"], cache
        )
        flat_idx = 2 * hashes + batch["toxic"].to_numpy()[doc_idx]
        np.add.at(
            counts.ravel(),
            flat_idx,
            np.minimum(occurrences, MAX_EVIDENCE_PER_DOCUMENT).astype(np.int32),
        )
    seen = np.flatnonzero(counts.view(np.int64))
    yield pa.record_batch(
        {"subword": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
    )


def _select_toxic_subwords(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the subwords associated with toxicity, and the prior scale of each embedding."""
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = sample.mapInArrow(_count_subwords, "subword long, clean int, toxic int")
    counts = materialize(counts.groupBy("subword").agg(*sum_exprs))
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not (total_clean and total_toxic):
        return np.empty(0, np.int64), np.empty(0)

    clean = col("clean")
    toxic = col("toxic")
    toxic_rate = total_toxic / (total_clean + total_toxic)
    cells = (clean, 1 - toxic_rate), (toxic, toxic_rate)
    g_statistic = sum(
        when(n > 0, 2 * n * log(n / (rate * (clean + toxic)))).otherwise(0)
        for n, rate in cells
    )
    log_ratio = log1p(toxic / toxic_rate) - log1p(clean / (1 - toxic_rate))
    significant = (
        counts.filter((g_statistic > MIN_EVIDENCE) & (log_ratio > 0))
        .select(
            "subword",
            (PRIOR_WORDS * log_ratio * (1 - MIN_EVIDENCE / g_statistic)).alias(
                "spread"
            ),
        )
        .toArrow()
        .sort_by("subword")
    )
    return significant["subword"].to_numpy(), significant["spread"].to_numpy()


def _vectorize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    vectorizer = SubwordVectorizer(vocabulary)
    for batch in slice_batches(batches, "text"):
        doc_idx, subword_idx, weights = vectorizer(batch["text"])
        offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
        bags = {
            "subwords": list_array(subword_idx.astype(np.int32), offsets),
            "shares": list_array(weights, offsets),
        }
        yield pa.record_batch({"turn": batch["turn"], "toxic": batch["toxic"], **bags})


def toxicity(text: Column, model: SubwordModel) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts are scored as blank text."""

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectorizer = SubwordVectorizer(model.vocabulary)
        for texts in arrays:
            parts = slice_batches([pa.record_batch({"text": texts})], "text")
            yield pa.array(
                np.concatenate(
                    [
                        model.probabilities(vectorizer(part[0]), len(part))[:, 1]
                        for part in parts
                    ]
                )
            )

    return arrow_udf(score, "double")(_sanitize_text(text))


def with_scores(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a `score` column with the `toxicity` of each row's `text`. Rows are scored independently, even duplicates.

    An existing `score` column is renamed with the suffix `_origem`. An empty input gives an empty result.
    """
    return rename_conflicting_columns(docs, ["score"]).withColumn(
        "score", toxicity(col("text"), model)
    )


def drop_toxic(docs: DataFrame, model: SubwordModel, threshold: float) -> DataFrame:
    """Keep rows scoring below `threshold`, preserving columns and duplicates. An empty input gives an empty result."""
    return docs.filter(toxicity(col("text"), model) < threshold)
