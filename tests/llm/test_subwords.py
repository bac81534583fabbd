from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recorte.llm import subwords
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, split_words

TEXTS = [*EDGE_CASE_TEXTS, prose(3, 300), "again " * 40, None]


def reference_counts() -> Counter:
    return Counter(
        (row, int(subword))
        for row, text in enumerate(TEXTS)
        for word in split_words(text)
        for subword in subwords.subword_hashes(pa.array([word.encode()]))[0]
    )


def sparse_to_dict(matrix) -> dict:
    return {
        (row, column): value
        for row, column, value in zip(
            *(array.tolist() for array in matrix), strict=True
        )
    }


@pytest.mark.parametrize("at_once", [3, 64, 10_000])
def test_counts_are_independent_of_chunk_size(monkeypatch, at_once):
    monkeypatch.setattr(subwords, "WORDS_PER_FULL_COUNT", at_once)
    monkeypatch.setattr(subwords, "WORDS_PER_KNOWN_COUNT", at_once)
    expected = reference_counts()
    assert (
        sparse_to_dict(subwords.count_subword_hashes(pa.array(TEXTS), [])) == expected
    )

    vocabulary = sorted({subword for _, subword in expected})[::40]
    frequencies = {
        (row, vocabulary.index(subword)): count
        / (len(split_words(TEXTS[row])) + subwords.BLANK_WORDS)
        for (row, subword), count in expected.items()
        if subword in vocabulary
    }
    assert (
        sparse_to_dict(
            subwords.SubwordVectorizer(np.array(vocabulary))(pa.array(TEXTS))
        )
        == frequencies
    )


def test_texts_without_words_have_no_subwords():
    assert (
        sparse_to_dict(subwords.count_subword_hashes(pa.array([None, "", " "]), []))
        == {}
    )


def test_training_converges_to_stationary_point():
    rng = np.random.default_rng(0)
    frequencies = rng.dirichlet(np.ones(6), 40)
    scales = np.linspace(2, 5, 6)
    labels = (frequencies[:, 0] + frequencies[:, 1] > 0.4).astype(int)
    rows, columns = np.nonzero(frequencies)
    model = subwords.fit(
        np.arange(6),
        scales,
        (rows, columns, frequencies[rows, columns]),
        labels,
        dimensions=3,
        seed=0,
    )

    def loss(params: np.ndarray) -> float:
        unscaled_embeddings = params[:18].reshape(6, 3)
        weights = params[18:24].reshape(3, 2)
        bias = params[24:]
        logits = np.vstack(
            [
                frequencies @ (scales[:, None] * unscaled_embeddings) @ weights + bias,
                bias,
                bias,
            ]
        )
        cross_entropy = (
            np.logaddexp(*logits.T) - logits[np.arange(len(logits)), [*labels, 0, 1]]
        )
        return cross_entropy.sum() + np.square(params[:24]).sum() / 2

    def max_abs_gradient(params: np.ndarray) -> float:
        return max(
            abs(loss(params + step) - loss(params - step)) / 2e-5
            for step in 1e-5 * np.eye(len(params))
        )

    fitted = np.r_[
        (model.embeddings / scales[:, None]).ravel(), model.weights.ravel(), model.bias
    ]
    assert max_abs_gradient(fitted) < 0.02 * max_abs_gradient(fitted / 2)
    assert loss(fitted) < 0.6 * loss(np.zeros_like(fitted))
