import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from recorte.errors import SettingsError
from recorte.llm import lexical_search, queries
from recorte.llm.k2_treap import Treap, pack_treap
from recorte.llm.lexical_search import build_index, search
from recorte.workspace import stage
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose, read_table_rows

GRIDS = st.dictionaries(
    st.tuples(st.integers(0, 40), st.integers(0, 70)),
    st.integers(0, 6),
    min_size=1,
    max_size=300,
)
QUERIES = st.lists(
    st.dictionaries(st.integers(0, 40), st.integers(0, 3)), min_size=1, max_size=4
)


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_ranking(docs, items, k, k1=12, b=25):
    docs = [
        (doc_id, terms, terms.total())
        for doc_id, text in docs
        if (terms := count_terms(text))
    ]
    total_terms = sum(length for *_, length in docs)
    doc_freqs = Counter(term for _, terms, _ in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id, text in items:
        query, doc_scores = count_terms(text), []
        for doc_id, terms, length in docs:
            norm = 100 - b + b * length * len(docs) // total_terms
            impacts = {
                term: 10**9 * terms[term] // (1000 * terms[term] + k1 * norm)
                for term in query
                if term in terms
            }
            if score := sum(
                query[term] * idf[term] * impact for term, impact in impacts.items()
            ):
                doc_scores.append((doc_id, score))
        doc_scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        yield from (
            (item_id, rank, *pair) for rank, pair in enumerate(doc_scores[:k], 1)
        )


def run_search(spark, docs, items, k, **scoring):
    index = stage(build_index(documents(spark, docs), **scoring))
    return search(index, documents(spark, items).toDF("item_id", "text"), k)


def build_treap(grid: dict) -> Treap:
    return Treap(
        pack_treap(*np.array([(*cell, impact) for cell, impact in grid.items()]).T)
    )


@given(GRIDS)
def test_treap_stores_each_point_once_with_max_impact_at_root(grid):
    treap = build_treap(grid)
    points = np.column_stack([treap.rows, treap.columns, treap.impacts])[1:].tolist()
    assert sorted(points) == sorted([*cell, impact] for cell, impact in grid.items())
    assert points[0][2] == max(grid.values())


@settings(max_examples=300, deadline=None)
@given(GRIDS, QUERIES, st.lists(st.integers(0, 9), min_size=1, max_size=4))
def test_traversal_returns_exact_scores_for_top_k_columns_and_ties(
    grid, query_batch, top_k_scores
):
    query_batch = [
        {row: weight for row, weight in query.items() if row <= max(grid)[0]}
        for query in query_batch
    ]
    rows, weights = (
        np.array([pair for query in query_batch for pair in query.items()], np.int64)
        .reshape(-1, 2)
        .T
    )
    lengths = np.array(list(map(len, query_batch)))
    result = build_treap(grid).best_columns(
        lengths, rows, weights, np.array([top_k_scores] * len(query_batch))
    )
    for query, scores in zip(query_batch, result.tolist(), strict=True):
        expected = [
            sum(weight * grid.get((row, col), 0) for row, weight in query.items())
            for col in range(len(scores))
        ]
        threshold = sorted(expected + top_k_scores)[-len(top_k_scores)]
        assert all(
            score == exact or score <= exact < threshold
            for score, exact in zip(scores, expected, strict=True)
        )


def test_treap_prunes_low_scoring_ranges_and_compresses_grid():
    rows, columns = np.divmod(
        np.random.default_rng(1).choice(1 << 22, 400_000, replace=False), 1 << 11
    )
    impacts = np.where(columns < 40, 900, 1 + columns % 5)
    packed = pack_treap(rows, columns, impacts)
    assert len(packed) < 4.5 * len(rows)
    visit_counts = []
    for k in (5, 2048):
        treap = Treap(packed)
        treap.best_columns(
            np.array([20]),
            np.arange(20) * 100,
            np.ones(20, np.int64),
            np.zeros((1, k), np.int64),
        )
        visit_counts.append(treap.cells_visited)
    assert visit_counts[0] < visit_counts[1] / 5


def test_skips_reranking_when_no_score_exceeds_top_k_threshold(monkeypatch):
    ranked_row_counts = []
    original_partition = np.partition

    def partition_spy(array, *args, **kwargs):
        ranked_row_counts.append(len(array))
        return original_partition(array, *args, **kwargs)

    monkeypatch.setattr(np, "partition", partition_spy)
    treap = build_treap({(column % 2, column): 5 for column in range(64)})
    scores = treap.best_columns(
        np.array([2]), np.arange(2), np.ones(2, np.int64), np.full((1, 3), 5)
    )
    assert scores.tolist() == [[5] * 64]
    assert sum(ranked_row_counts) == 0


@given(st.lists(st.none() | st.text("aZ9é _\t\0", max_size=6), min_size=1))
def test_term_counts_handle_null_empty_and_duplicate_texts(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    (totals,) = next(lexical_search._count_terms([batch])).to_pylist()
    lengths = [count_terms(text).total() for text in texts]
    assert totals == {"documents": sum(map(bool, lengths)), "terms": sum(lengths)}


def test_benchmark_search_matches_brute_force_ranking(spark, tables):
    docs = read_table_rows(tables, "documents", "doc_id", "text")
    items = read_table_rows(tables, "benchmark", "item_id", "text")
    assert_same_rows(
        queries.benchmark_search(spark, tables), reference_ranking(docs, items, 20)
    )
    assert_matches_sql(spark, queries.benchmark_search, tables)


def test_handles_edge_case_documents_and_queries(spark):
    docs = [
        *edge_case_rows(),
        (None, "twin"),
        (70, "ÉCOLE École_x2 a-b"),
        (71, "école"),
        (72, "?!"),
    ]
    items = [*edge_case_rows(), (70, "twin TWIN one"), (71, "École"), (72, "unheard")]
    assert_same_rows(
        run_search(spark, docs, items, 3), reference_ranking(docs, items, 3)
    )


def test_ranks_tied_documents_across_many_segments_and_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 2_000)
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", 50)
    docs = [(i * 7 % 900, "all " + prose(i if i % 3 else 0, 12)) for i in range(900)]
    items = [(i, "all " + prose(i, 9)) for i in range(20)]
    result_df = run_search(spark, docs, items, 7, k1_tenths=9, b_percent=75)
    assert_same_rows(result_df, reference_ranking(docs, items, 7, k1=9, b=75))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, "a")])]
)
def test_empty_input_returns_no_results(spark, docs, items):
    assert run_search(spark, docs, items, 2).collect() == []


def test_handles_column_name_collisions_and_rejects_invalid_settings(spark):
    colliding_columns = dict.fromkeys(
        ["item", "term", "score", "rank", "treap", "lane"], lit("x")
    )
    df = documents(spark, [(1, "a b"), (2, "b")]).withColumns(colliding_columns)
    result_df = search(build_index(df), df.withColumn("item_id", F.col("doc_id")), 1)
    assert_same_rows(result_df.select("item_id", "doc_id"), [(1, 1), (2, 2)])
    with pytest.raises(SettingsError):
        build_index(df, b_percent=101)
    with pytest.raises(SettingsError):
        search(df, df, 0)
