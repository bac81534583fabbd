import numpy as np
import pytest
from pyspark.sql.functions import lit

from recorte.llm import buckets, queries, vector_dedup
from recorte.llm.cross_polytope import (
    CrossPolytopeHash,
    probes_bucket,
    hadamard_transform,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import find_components, read_table_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def perturb_to_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * unit(
        noise - vectors * np.vecdot(vectors, noise)[:, None]
    )


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (key, int(adjacency[i].sum()), roots[key], key == roots[key])
        for i, key in enumerate(ids.tolist())
    ]


def test_fast_transform_matches_hadamard_matrix():
    values = np.eye(16)
    hadamard_transform(values)
    assert values.tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]


@pytest.mark.parametrize(
    "dimensions, rows", [(5, 100), (64, 500), (64, 10**9), (300, 10**6)]
)
def test_pairs_at_similarity_threshold_collide_at_any_scale(dimensions, rows):
    rng = np.random.default_rng(1)
    hasher = CrossPolytopeHash.tuned(dimensions, rows, 0.93, 0.001, 5, seed=0)
    vectors = unit(rng.standard_normal((1000, dimensions)))
    signatures = hasher.signatures(vectors)
    perturbed_signatures = hasher.signatures(perturb_to_cosine(vectors, 0.93, rng))

    def collision_rate(left, right):
        collisions = [
            probes_bucket(left[:, i], right[:, i])
            | probes_bucket(right[:, i], left[:, i])
            for i in range(hasher.tables)
        ]
        return np.any(collisions, axis=0).mean()

    assert collision_rate(signatures, perturbed_signatures) >= 0.99
    assert collision_rate(signatures, perturbed_signatures[::-1]) < (
        0.25 if dimensions < 64 else 0.02
    )


def test_edges_are_counted_once_in_dense_clusters_duplicates_and_chains(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(buckets, "ROWS_PER_SIDE", 40)
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((200, 48)))
    cluster = perturb_to_cosine(np.repeat(base[:1], 250, axis=0), 0.965, rng)
    chain = [base[1:2]]
    for _ in range(30):
        chain.append(perturb_to_cosine(chain[-1], 0.94, rng))
    above_threshold = perturb_to_cosine(base[10:60], 0.9301, rng)
    below_threshold = perturb_to_cosine(base[60:110], 0.9299, rng)
    vectors = np.vstack(
        [
            base,
            cluster,
            *chain,
            above_threshold,
            below_threshold,
            np.repeat(cluster[:2], 60, axis=0),
            7 * base[:20],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (key, vector, int(key % 9 == 0))
        for key, vector in zip(ids, vectors.tolist(), strict=True)
    ]
    actual = vector_dedup.near_duplicates(
        spark.createDataFrame(rows, SCHEMA), miss_rate=1e-8
    )
    assert_same_rows(actual, brute_force(rows))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(key, 0, key, True) for key, _, _ in rows]
    rows += [
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (None, [1e-200, 2e-200], 1),
        (2, [1e200, 2.1e200], 1),
    ]
    expected += [
        (3, 3, 2, False),
        (3, 3, 2, False),
        (None, 3, 2, False),
        (2, 3, 2, True),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["node", "family", "kept"], lit("x"))
    )
    assert_same_rows(vector_dedup.near_duplicates(df), expected)
    assert vector_dedup.near_duplicates(df.limit(0)).collect() == []


def test_query_matches_brute_force(spark, tables):
    rows = read_table_rows(tables, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(queries.embedding_duplicates(spark, tables), brute_force(rows))


def test_query_finds_injected_near_duplicates(spark, tables, tmp_path):
    rows = read_table_rows(tables, "embeddings", "vec_id", "embedding", "label")
    rng = np.random.default_rng(3)
    for key, vector, label in rows[:60]:
        duplicates = perturb_to_cosine(unit(np.array([vector] * 3)), 0.97, rng)
        rows += [
            (10_000 * i + key, duplicate, label)
            for i, duplicate in enumerate(duplicates.tolist(), 1)
        ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = brute_force(rows)
    assert sum(row[1] for row in expected) > 500
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)
