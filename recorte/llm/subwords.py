"""A fastText-style bag-of-subwords text classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

A word vector is the sum of the embeddings of the word and its character n-grams, so an unseen misspelling shares most
of its features with the correct word. A text vector is the average of its word vectors and feeds a softmax layer.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recorte.llm.batches import (
    encode_once,
    flatten_bytes,
    concat_lists,
    list_array,
    lengths_to_offsets,
    split_words,
    xxh64,
)

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
HASH_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing term added to each text's word count when averaging, so that a single word cannot dominate a short text.
BLANK_WORDS = 30
TRAINING_STEPS = 200
LEARNING_RATE = 0.03
# Words per chunk when expanding to all subwords (about 20 per word) or only to the few that are in a vocabulary.
WORDS_PER_FULL_COUNT = 1 << 17
WORDS_PER_KNOWN_COUNT = 1 << 20

SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def subword_hashes(
    words: pa.BinaryArray, hash_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source word index of each subword, optionally filtered by `hash_mask`.

    Words are lowercased, stripped of leading and trailing punctuation, and wrapped in boundary markers.
    """
    normalized = pc.utf8_lower(
        pc.ascii_trim(words.cast(pa.string()), string.punctuation)
    )
    wrapped = pc.binary_join_element_wise("<", normalized, ">", "")
    code_points = np.frombuffer(
        flatten_bytes(wrapped)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_to_word = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(wrapped)
    )
    hashes, word_indices = [], []

    def collect_hashes(
        candidates: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> None:
        idx = (
            np.arange(len(candidates))
            if hash_mask is None
            else np.flatnonzero(hash_mask.take(candidates))
        )
        idx = idx[start_word[idx] == end_word[idx]]
        hashes.append(candidates[idx].astype(np.int32))
        word_indices.append(start_word[idx])

    word_idx = np.arange(len(words), dtype=np.int32)
    collect_hashes(
        (xxh64(normalized.cast(pa.binary()), 0) >> 64 - HASH_BITS).astype(np.int32),
        word_idx,
        word_idx,
    )
    ngram_hashes = code_points * HASH_MULTIPLIER
    for size in range(2, LONGEST_GRAM + 1):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[size - 1 :]) * HASH_MULTIPLIER
        if size >= SHORTEST_GRAM:
            collect_hashes(
                ngram_hashes >> 32 - HASH_BITS, char_to_word, char_to_word[size - 1 :]
            )
    return np.concatenate(hashes), np.concatenate(word_indices)


def _by_word(values: np.ndarray, owners: np.ndarray, n_words: int) -> pa.ListArray:
    return list_array(
        values[np.argsort(owners, kind="stable")],
        lengths_to_offsets(np.bincount(owners, minlength=n_words)),
    )


def _count_expanded_values(
    words: pa.BinaryArray,
    offsets: np.ndarray,
    expand: Callable[[pa.BinaryArray], pa.ListArray],
    chunk_size: int,
) -> SparseMatrix:
    """Expand `chunk_size` words at a time and return (text index, value, count) for each text's distinct values."""
    keys = counts = np.empty(0, np.int64)
    for start in range(0, len(words), chunk_size):
        chunk = words.slice(start, chunk_size)
        bags = concat_lists(expand(chunk), np.clip(offsets - start, 0, len(chunk)))
        text_idx = pc.list_parent_indices(bags).to_numpy()
        new_keys, new_counts = np.unique(
            text_idx << HASH_BITS | bags.flatten().to_numpy(), return_counts=True
        )
        if len(keys):
            new_keys, inverse = np.unique(np.r_[keys, new_keys], return_inverse=True)
            new_counts = np.bincount(inverse, np.r_[counts, new_counts]).astype(
                np.int64
            )
        keys, counts = new_keys, new_counts
    return keys >> HASH_BITS, keys & (1 << HASH_BITS) - 1, counts


def count_subword_hashes(texts: pa.Array, memo: list[pa.RecordBatch]) -> SparseMatrix:
    """Return (text index, hash, count) for each text's distinct subwords. `memo` is the `encode_once` cache."""

    def expand(words: pa.BinaryArray) -> pa.ListArray:
        return encode_once(
            words,
            lambda uncached: _by_word(*subword_hashes(uncached), len(uncached)),
            memo,
        )

    return _count_expanded_values(*split_words(texts), expand, WORDS_PER_FULL_COUNT)


class SubwordVectorizer:
    """Converts texts to bags of subwords, represented as indices into `vocabulary`, a sorted array of hashes."""

    def __init__(self, vocabulary: np.ndarray):
        self._vocabulary, self._memo = vocabulary, []
        self._is_known = np.zeros(1 << HASH_BITS, bool)
        self._is_known[vocabulary] = True

    def __call__(self, texts: pa.Array) -> SparseMatrix:
        """Return a sparse matrix of (text index, subword index, count divided by the smoothed word count)."""
        words, offsets = split_words(texts)
        expand = partial(encode_once, encode=self._of_words, memo=self._memo)
        text_idx, subword_idx, counts = _count_expanded_values(
            words, offsets, expand, WORDS_PER_KNOWN_COUNT
        )
        return (
            text_idx,
            subword_idx,
            counts / (np.diff(offsets) + BLANK_WORDS)[text_idx],
        )

    def _of_words(self, words: pa.BinaryArray) -> pa.ListArray:
        hashes, word_indices = subword_hashes(words, self._is_known)
        return _by_word(
            np.searchsorted(self._vocabulary, hashes).astype(np.int32),
            word_indices,
            len(words),
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    size: int,
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(rows, values * vector.take(columns), size)
            for vector in dense.T.copy()
        ],
        axis=1,
    )


@dataclass(frozen=True)
class SubwordModel:
    """The `embeddings` of the subwords in `vocabulary`, and the `weights` and `bias` of a two-class softmax layer."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: SparseMatrix, n_texts: int) -> np.ndarray:
        """Return the class probabilities of each text.

        Averaging is linear, so the embeddings can be multiplied by the weights first.
        """
        return _softmax(
            _sparse_dense_matmul(*features, self.embeddings @ self.weights, n_texts)
            + self.bias
        )

    def save(self, path: str) -> None:
        """Write the model to a `.npz` file."""
        np.savez(path, **vars(self))

    @classmethod
    def load(cls, path: str) -> "SubwordModel":
        """Load a model written by `save`."""
        with np.load(path) as arrays:
            return cls(**arrays)


def fit(
    vocabulary: np.ndarray,
    prior_stds: np.ndarray,
    features: SparseMatrix,
    labels: np.ndarray,
    dimensions: int,
    seed: int,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with full-batch Adam on the cross-entropy loss.

    The embeddings and weights have normal priors, and `prior_stds` are the standard deviations for the embeddings. A
    pseudocount of one empty text per class keeps the bias finite when a class is absent.
    """
    rng = np.random.default_rng(seed)
    raw_embeddings = rng.normal(0, 0.01, (len(vocabulary), dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2))
    targets = np.eye(2)[labels]
    bias = np.log(targets.sum(axis=0) + 1)
    parameters = [raw_embeddings, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    text_idx, subword_idx, frequencies = features

    for step in range(1, TRAINING_STEPS + 1):
        model = SubwordModel(
            vocabulary, prior_stds[:, None] * raw_embeddings, weights, bias
        )
        errors = model.probabilities(features, len(labels)) - targets
        subword_grad = prior_stds[:, None] * _sparse_dense_matmul(
            subword_idx, text_idx, frequencies, errors, len(vocabulary)
        )
        bias_grad = errors.sum(axis=0) + 2 * _softmax(bias[None])[0] - 1
        grads = [
            subword_grad @ weights.T + raw_embeddings,
            raw_embeddings.T @ subword_grad + weights,
            bias_grad,
        ]
        for param, grad, m, v in zip(
            parameters, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.05 * (grad**2 - v)
            learning_rate = LEARNING_RATE * min(1, 4 * (1 - step / TRAINING_STEPS))
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.95**step)) + 1e-8)
            )
    return SubwordModel(vocabulary, prior_stds[:, None] * raw_embeddings, weights, bias)
