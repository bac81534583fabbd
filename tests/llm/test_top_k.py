import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from recorte.llm import queries, top_k
from recorte.llm.vectors import quantise
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import read_table_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_rows, rows, k):
    for key in {key for key, _ in query_rows}:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), candidate_id)
            for query_id, query in query_rows
            for candidate_id, vector in rows
            if query_id == key != candidate_id
        ]
        yield from (
            (key, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "largest, width",
    [(1, 5), (100, 37), (2**28, 20)],
    ids=["ties", "plain", "beyond doubles"],
)
def test_matches_brute_force_across_blocks_and_tiles(
    spark, monkeypatch, largest, width
):
    monkeypatch.setattr(top_k, "VALUES_PER_TILE", 150 * width)
    vectors = np.random.default_rng(width).integers(
        -largest, largest + 1, (1200, width)
    )
    vectors[::3] = vectors[0] - np.eye(400, width, dtype=np.int64)
    rows = list(enumerate(vectors.tolist(), -600))
    actual = top_k.top_k(
        spark.createDataFrame(rows[::7], SCHEMA), spark.createDataFrame(rows, SCHEMA), 3
    )
    assert_same_rows(actual, brute_force(rows[::7], rows, 3))


def test_candidates_are_pruned_before_all_dimensions_are_read(monkeypatch):
    vectors = np.round(
        np.random.default_rng(0).normal(0, 1000 * 0.9 ** np.arange(64), (4000, 64))
    )
    blocks = np.array_split(np.arange(64), 8)
    query_vectors = top_k.ColumnarVectors(vectors[:10], blocks)
    tile = top_k.ColumnarVectors(vectors[10:], blocks)
    full_passes = []
    original_bound = top_k._kth_best_bound
    monkeypatch.setattr(
        top_k,
        "_kth_best_bound",
        lambda *args: full_passes.append(1) or original_bound(*args),
    )
    query_indices, _, scores = top_k.branch_and_bound(
        query_vectors, tile, np.ones((10, 3990), bool), 5
    )
    assert len(full_passes) <= 2
    for i, exact_scores in enumerate(vectors[:10] @ vectors[10:].T):
        assert sorted(scores[query_indices == i])[-5:] == sorted(exact_scores)[-5:]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [5, -1]),
        (2, [3, 3]),
        (2, [3, 3]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, 0, 9]),
    ]
    valid_rows.append((8, [2**60 + 1, 1]))
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9])]
    colliding_columns = dict.fromkeys(["tile", "score", "rank"], lit(0))
    df = spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).withColumns(
        colliding_columns
    )
    assert_same_rows(top_k.top_k(df, df, 7), brute_force(valid_rows, valid_rows, 7))
    assert (
        top_k.top_k(df, df.limit(0), 5).collect()
        == top_k.top_k(df.limit(0), df.limit(0), 5).collect()
        == []
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), "key int, vector array<float>")
    actual = df.orderBy("key").select(quantise(col("vector"), 256)).collect()
    assert [row[0] for row in actual] == [[128, -1, 0], [], None, None, None, None]


def test_query_matches_reference_sql(spark, large_tables):
    assert_matches_sql(spark, queries.nearest_embeddings, large_tables)


def test_vectors_with_huge_components_are_included_and_scored_exactly(
    spark, tables, tmp_path
):
    embeddings = dict(read_table_rows(tables, "embeddings", "vec_id", "embedding"))
    embeddings[50][0], embeddings[7][3] = 1e7, -3e13
    # These two components cancel for every query, so only exact summation preserves the remaining terms.
    embeddings[9][:2] = 2.0**100, -(2.0**100)
    for key in range(0, len(embeddings), 50):
        embeddings[key][1] = embeddings[key][0]
    embeddings[9][2:] = embeddings[100][2:]
    table = pa.table(
        {
            "vec_id": list(embeddings),
            "embedding": pa.array(embeddings.values(), pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    stored = read_table_rows(str(tmp_path), "embeddings", "vec_id", "embedding")
    quantised = [
        (key, [math.floor(256 * value) for value in vector]) for key, vector in stored
    ]
    expected = list(
        brute_force([row for row in quantised if row[0] % 50 == 0], quantised, 5)
    )
    assert {7, 9, 50} <= {row[2] for row in expected}
    assert_same_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


def test_long_overflow_raises_only_for_returned_scores(spark):
    df = spark.createDataFrame([(1, [4]), (2, [3]), (3, [-(2**62)])], SCHEMA)
    assert_same_rows(top_k.top_k(df.filter("vec_id = 1"), df, 1), [(1, 1, 2, 12)])
    with pytest.raises(Exception, match="score of 3 for query 1 does not fit a long"):
        top_k.top_k(df.filter("vec_id = 1"), df, 2).collect()


def test_fixture_embeddings_are_compacted_before_last_dimension_block(
    large_tables, monkeypatch
):
    vectors = np.floor(
        256
        * np.array(
            [row[0] for row in read_table_rows(large_tables, "embeddings", "embedding")]
        )
    )
    blocks = np.array_split(np.arange(vectors.shape[1]), top_k.DIMENSION_BLOCKS)
    query_vectors, tile = vectors[::50], vectors[1::4]
    full_passes = []
    original_bound = top_k._kth_best_bound
    monkeypatch.setattr(
        top_k,
        "_kth_best_bound",
        lambda *args: full_passes.append(1) or original_bound(*args),
    )
    columnar_inputs = (
        top_k.ColumnarVectors(matrix, blocks) for matrix in (query_vectors, tile)
    )
    top_k.branch_and_bound(
        *columnar_inputs, np.ones((len(query_vectors), len(tile)), bool), 5
    )
    assert len(full_passes) < top_k.DIMENSION_BLOCKS
