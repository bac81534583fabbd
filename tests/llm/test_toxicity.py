"""Tests for the toxicity classifier. Abusive words appear here only as training and evaluation data."""

import random
import re
import shutil
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from recorte.llm import queries, subwords, toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose, read_table_rows

INSULTS = ["blockhead", "nincompoop", "scoundrel", "dimwitted"]
# Abusive words and stems used in the test tables. 5% of the documents labelled toxic contain none of them.
TOXIC_TERMS_PATTERN = re.compile(
    "trash|pathetic|idiot|disgusting|worthless|stupid|clown|loser|scum|moron|réeux|réê|achlich|achkeit|bomente|boco"
)
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed, 80).split()
    for _ in range(3):
        words[rng.randrange(len(words))] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (key, prose(key, 80) if key % 4 else make_text_with_insults(key, INSULTS))
        for key in range(600)
    ]
    return documents(spark, rows), spark.createDataFrame(
        [(key, int(key % 4 == 0)) for key, _ in rows], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples, max_examples=400)


def predict_scores(model, texts):
    return model.probabilities(
        subwords.SubwordVectorizer(model.vocabulary)(pa.array(texts)), len(texts)
    )[:, 1]


def test_subwords_include_word_and_character_ngrams_with_boundary_markers():
    hashes, word_indices = subwords.subword_hashes(
        pa.array(["Über!", "über", "a", "..."], pa.binary())
    )
    assert np.bincount(word_indices).tolist() == [1 + 4 + 3 + 2 + 1, 11, 2, 1]
    assert hashes[word_indices == 0].tolist() == hashes[word_indices == 1].tolist()


def test_detects_unseen_misspellings(model):
    misspelt = ["BLOCKHEADDD!", "nincompooop", "sscoundrell", "dimwitteds"]
    assert (
        predict_scores(
            model,
            [make_text_with_insults(seed, misspelt) for seed in range(1000, 1100)],
        )
        >= 0.7
    ).mean() >= 0.9
    assert (
        predict_scores(model, [prose(seed, 80) for seed in range(1000, 1100)]).max()
        < 0.1
    )


def test_score_is_independent_of_abuse_position_in_long_text(model):
    clean_text = prose(5, 20_000)
    abusive_text = " ".join(INSULTS * 300)
    prefix_score, suffix_score = predict_scores(
        model, [f"{abusive_text} {clean_text}", f"{clean_text} {abusive_text}"]
    )
    assert prefix_score == suffix_score >= 0.7


def test_training_is_independent_of_partitioning_and_duplicate_rows(
    examples, model, tmp_path
):
    docs, labels = examples
    toxicity.train(
        docs.union(docs).repartition(7), labels.union(labels), max_examples=400
    ).save(tmp_path / "model.npz")
    retrained = subwords.SubwordModel.load(tmp_path / "model.npz")
    assert np.array_equal(retrained.vocabulary, model.vocabulary) and np.allclose(
        retrained.embeddings, model.embeddings
    )


def test_training_deduplicates_texts_using_majority_label(spark, examples, model):
    docs, labels = examples
    duplicates = [(1000 + key, prose(1, 80)) for key in range(300)]
    duplicate_labels = spark.createDataFrame(
        [(key, int(key % 10 == 0)) for key, _ in duplicates], LABELS_SCHEMA
    )
    retrained = toxicity.train(
        docs.union(documents(spark, duplicates)),
        labels.union(duplicate_labels),
        max_examples=400,
    )
    assert np.array_equal(retrained.vocabulary, model.vocabulary) and np.allclose(
        retrained.embeddings, model.embeddings
    )


def test_vocabulary_includes_all_discriminative_subwords(spark):
    rng = random.Random(0)
    # Random strings simulate a large vocabulary of insults.
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(300)]
    rows = [
        (key, prose(key, 80) if key % 4 else " ".join(rng.sample(insults, 60)))
        for key in range(600)
    ]
    labels = spark.createDataFrame(
        [(key, int(key % 4 == 0)) for key, _ in rows], LABELS_SCHEMA
    )
    clean_texts = [text for key, text in rows if key % 4]
    toxic_subwords = np.setdiff1d(
        *(
            subwords.count_subword_hashes(pa.array(texts), [])[1]
            for texts in (insults, clean_texts)
        )
    )
    assert len(toxic_subwords) > 8000
    assert np.isin(
        toxic_subwords, toxicity.train(documents(spark, rows), labels).vocabulary
    ).all()


def test_heavily_duplicated_long_toxic_text_does_not_degrade_recall(
    spark, large_tables
):
    texts = dict(read_table_rows(large_tables, "documents", "doc_id", "text"))
    training, held_out = [], []
    for key, toxic in read_table_rows(large_tables, "labels", "doc_id", "toxic"):
        (held_out if zlib.crc32(str(key).encode()) % 3 == 1 else training).append(
            (key, texts[key], toxic)
        )
    longest_toxic_text = max((text for _, text, toxic in training if toxic), key=len)
    max_doc_id = max(texts)
    training += [
        (max_doc_id + 1 + i, longest_toxic_text, 1) for i in range(len(training) // 2)
    ]
    labels = spark.createDataFrame(
        [(key, toxic) for key, _, toxic in training], LABELS_SCHEMA
    )
    model = toxicity.train(documents(spark, training), labels)
    abusive_texts = [
        text
        for _, text, toxic in held_out
        if toxic and TOXIC_TERMS_PATTERN.search(text)
    ]
    assert (predict_scores(model, abusive_texts) >= 0.7).mean() >= 0.97
    assert (
        predict_scores(model, [text for _, text, toxic in held_out if not toxic]) >= 0.7
    ).mean() <= 0.005


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(
        spark, [*edge_case_rows(), (70, make_text_with_insults(70, INSULTS))]
    ).withColumn("score", lit("x"))
    scored = toxicity.with_scores(docs, model)
    assert scored.columns == ["doc_id", "text", "score_origem", "score"]
    assert all(0 <= row.score <= 1 for row in scored.collect())
    assert_same_rows(
        toxicity.drop_toxic(docs, model, 0.7), [(*row, "x") for row in edge_case_rows()]
    )
    assert toxicity.drop_toxic(docs.limit(0), model, 0.7).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(0, 0), (1, 0), (50, 0), (4, None), (None, 1), (5, 7), (999, 1)], 0.2),
        ([(51, 0), (51, 1)], 2 / 3),
    ],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    model = toxicity.train(
        documents(spark, edge_case_rows()), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert predict_scores(model, ["", "anything at all"]) == pytest.approx(
        score, abs=0.01
    )


def test_query_is_accurate_on_held_out_labels(spark, large_tables):
    result = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(key).encode()) % 3 == 1)
        for key, row in result.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in result.values())
    texts = dict(read_table_rows(large_tables, "documents", "doc_id", "text"))
    labels = read_table_rows(large_tables, "labels", "doc_id", "toxic")
    held_out = [(key, toxic) for key, toxic in labels if result[key].held_out]
    rows = [
        (toxic, bool(TOXIC_TERMS_PATTERN.search(texts[key])), result[key].predicted)
        for key, toxic in held_out
    ]
    is_toxic, has_toxic_term, predicted = np.array(rows, bool).T
    assert predicted[is_toxic & has_toxic_term].mean() >= 0.97
    assert predicted[is_toxic].mean() >= 0.92
    assert predicted[~is_toxic].mean() <= 0.005
    assert (predicted == is_toxic).mean() >= 0.985


def test_held_out_labels_do_not_leak_into_scores(spark, tables, tmp_path):
    shutil.copy(f"{tables}/documents.parquet", tmp_path)
    ids, toxic = np.array(read_table_rows(tables, "labels", "doc_id", "toxic")).T
    is_held_out = np.array([zlib.crc32(str(key).encode()) % 3 == 1 for key in ids])
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": toxic ^ is_held_out}),
        tmp_path / "labels.parquet",
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, tables),
    )
