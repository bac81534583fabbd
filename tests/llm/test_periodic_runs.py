import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from recorte.errors import SettingsError
from recorte.llm.periodic_runs import (
    collapse_runs,
    find_earlier_occurrences,
    find_periodic_runs,
    most_repetitive_run,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    read_table_rows,
    split_words,
)
from tests.llm.runs_by_hand import reference_collapse_runs, reference_runs

REPETITIVE_TEXTS = st.recursive(
    st.text("abc", max_size=4),
    lambda inner: st.builds(
        lambda parts, n: "".join(parts) * n,
        st.lists(inner, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=8,
)


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def encode_symbols(letters: str) -> np.ndarray:
    return np.array(list(letters.encode()), np.int64)


def assert_matches_reference(spark, rows, **thresholds):
    expected = []
    for doc_id, text in rows:
        runs = reference_runs(words := split_words(text), **thresholds)
        collapsed = reference_collapse_runs(words, runs)
        expected.append(
            (doc_id, len(words), len(words) - len(collapsed), runs, " ".join(collapsed))
        )
    actual = collapse_runs(documents(spark, rows), **thresholds).collect()
    actual = [(*row[:3], list(map(tuple, row.runs)), row.text) for row in actual]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return actual


@settings(max_examples=400, deadline=None)
@given(
    st.lists(REPETITIVE_TEXTS, max_size=4).map("".join),
    st.integers(1, 24),
    st.integers(3, 4),
)
def test_find_periodic_runs_matches_reference(letters, min_length, min_repeats):
    actual = find_periodic_runs(
        find_earlier_occurrences(encode_symbols(letters)), min_length, min_repeats
    )
    assert sorted(actual, key=lambda run: run[::2]) == reference_runs(
        list(letters), min_length, min_repeats
    )


def test_runs_are_yielded_lazily():
    occurrences = find_earlier_occurrences(encode_symbols("ab" * 20 + "c" * 1000))
    assert next(find_periodic_runs(occurrences, 24, 3)) == (0, 40, 2)
    assert len(list(occurrences)) > 990


@pytest.mark.parametrize(
    "letters",
    [
        "a" * 200_000,
        ("a" * 999 + "b") * 200,
        fibonacci_word(200_000),
        "".join(random.Random(1).choices("ab", k=200_000)),
    ],
    ids=["one word", "loops in a loop", "fibonacci", "two words"],
)
def test_occurrences_per_word_are_bounded_for_highly_repetitive_texts(letters):
    assert sum(1 for _ in find_earlier_occurrences(encode_symbols(letters))) < 18 * len(
        letters
    )


def test_detects_borderline_nested_and_overlapping_runs(spark):
    def build_periodic_text(period, length):
        return " ".join(f"w{i % period}" for i in range(length))

    cases = [
        (1, 23),
        (1, 24),
        (8, 23),
        (8, 24),
        (9, 26),
        (9, 27),
        (700, 2099),
        (700, 2100),
    ]
    texts = [build_periodic_text(*case) for case in cases]
    texts += [
        ("x " * 30 + "y\n") * 4,
        "a b " * 15 + "a b c " * 10,
        " ".join(fibonacci_word(3000)),
        "Go go " * 12,
    ]
    rows_by_id = {
        row[0]: row for row in assert_matches_reference(spark, list(enumerate(texts)))
    }
    assert [len(rows_by_id[doc_id][3]) for doc_id in range(10)] == [
        0,
        1,
        0,
        1,
        0,
        1,
        0,
        1,
        5,
        2,
    ]
    assert rows_by_id[8][4] == "x y"


def test_runs_do_not_cross_document_boundaries(spark):
    assert_matches_reference(spark, [(doc_id, "la " * 20) for doc_id in range(12)])


def test_handles_edge_case_rows_and_custom_thresholds(spark):
    rows = [*edge_case_rows(), (60, f"{prose(2, 9_000)} " * 3), (61, "é 漢 " * 4)]
    assert_matches_reference(spark, rows)
    assert_matches_reference(spark, rows[:13] + rows[-1:], min_length=4, min_repeats=4)


def test_documents_table_matches_reference(spark, tables):
    assert_matches_reference(
        spark, read_table_rows(tables, "documents", "doc_id", "text"), min_length=6
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
    docs = documents(spark, [(1, "ha " * 30)]).withColumns(
        {"runs": lit("x"), "n_words": lit(None)}
    )
    assert collapse_runs(docs).select("n_words", "text").first() == (30, "ha")


def test_most_repetitive_run_compares_exactly_and_returns_first_on_tie(spark):
    near_tie = [(0, 3 * 10**8 + 4, 10**8 + 1), (1, 3 * 10**8 + 1, 10**8)]
    rows = [([],), ([(0, 30, 10), (5, 24, 2), (9, 48, 4)],), (near_tie,)]
    runs_df = spark.createDataFrame(
        rows, "runs array<struct<start: long, length: long, period: long>>"
    )
    assert [
        row[0]
        for row in runs_df.select(most_repetitive_run(col("runs"))["start"]).collect()
    ] == [None, 5, 1]


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(SettingsError):
        collapse_runs(documents(spark, []), min_repeats=2)
