import itertools
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from recorte.llm import buckets, queries, simhash
from recorte.llm.buckets import iter_tile_chunks
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    edge_case_rows,
    prose,
    read_table_rows,
    split_words,
)


def reference_fingerprint(text, size=3) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    starts = range(max(len(words) - size + 1, 1)) if words else []
    shingles = [" ".join(words[start : start + size]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_groups(fingerprints, distance=3):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i][1] ^ fingerprints[j][1]).bit_count() <= distance
    ]
    roots = find_components(range(len(fingerprints)), edges)
    ids_by_root = {}
    for i, (key, _) in enumerate(fingerprints):
        ids_by_root.setdefault(roots[i], set()).update({key} - {None})
    return [
        (key, value, min(ids_by_root[roots[i]], default=None))
        for i, (key, value) in enumerate(fingerprints)
    ]


def to_unsigned(rows):
    return [(key, fingerprint % 2**64, group) for key, fingerprint, group in rows]


def make_near_duplicates() -> list[tuple[int, str]]:
    base = prose(7, 900).split()
    return [
        (100 + i, " ".join([*base[: 20 * i], "Edited", *base[20 * i + 1 :]]))
        for i in range(40)
    ]


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = edge_case_rows() + make_near_duplicates()
    expected = reference_groups(
        [(key, reference_fingerprint(text)) for key, text in rows]
    )
    assert len({fingerprint for _, fingerprint, group in expected if group == 100}) > 5
    assert_same_rows(
        to_unsigned(simhash.find_near_duplicates(documents(spark, rows)).collect()),
        expected,
    )


@pytest.mark.parametrize("at_once", [1, 7, 500])
@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_is_independent_of_shingle_batch_size(monkeypatch, at_once, size):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", at_once)
    for texts in [*EDGE_CASE_TEXTS, prose(2, 700), None], [None, ""]:
        actual = simhash._compute_fingerprints(pa.array(texts, pa.string()), size).view(
            np.uint64
        )
        assert actual.tolist() == [reference_fingerprint(text, size) for text in texts]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_finds_all_edges_in_skewed_buckets_and_chains(
    spark, monkeypatch, as_if_large, distance
):
    monkeypatch.setattr(buckets, "ROWS_PER_SIDE", 16)
    rng, values = random.Random(distance), []
    for bit_flips in [*range(1, 7)] * 40:
        values.append(rng.getrandbits(64))
        values.append(
            values[-1] ^ sum(1 << bit for bit in rng.sample(range(64), bit_flips))
        )
    for _ in range(60):
        values.append(
            values[-1] ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        )
    values += [0xFFFFFFFF << 32 | rng.getrandbits(16) for _ in range(150)] + [
        values[0]
    ] * 300
    fingerprints = list(zip(rng.sample(range(10**6), len(values)), values, strict=True))

    table = pa.table(
        {
            "rank": [key for key, _ in fingerprints],
            "node": np.array(values, np.uint64).view(np.int64),
        }
    )
    grouped = simhash._with_component_min_rank(
        spark.createDataFrame(table), distance
    ).select("rank", "node", "lowest")
    assert_same_rows(
        to_unsigned(grouped.collect()), reference_groups(fingerprints, distance)
    )


def test_skewed_bucket_is_tiled_and_each_pair_is_compared_once(spark, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_SIDE", 50)
    entries = spark.range(1500).selectExpr(
        "id AS node",
        "if(id < 500, -1, id) AS bucket",
        "id % 5 > 0 AS indexed",
        "id % 5 < 3 AS probing",
    )

    def count_pairs(tiles):
        sizes = [
            (int(pair_mask.sum()), max(pair_mask.shape))
            for _, _, pair_mask in iter_tile_chunks(tiles)
        ]
        return pa.table(
            {
                "pairs": [sum(pairs for pairs, _ in sizes)],
                "side": [max(side for _, side in sizes)],
            }
        )

    groups = buckets.join_in_buckets(
        entries, count_pairs, "pairs long, side long"
    ).collect()
    assert sum(group.pairs for group in groups) == 400 * 300
    assert len(groups) > 3
    assert max(group.side for group in groups) < 200


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = edge_case_rows() + make_near_duplicates()
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["row", "node", "rank", "lowest"], lit("x"))
    )
    deduplicated = simhash.drop_near_duplicates(
        docs.withColumn("a.map", create_map(lit(1), lit(2)))
    )
    groups = reference_groups(
        list(enumerate(reference_fingerprint(text) for _, text in rows))
    )
    assert deduplicated.columns == [*docs.columns, "a.map"]
    expected = Counter(
        rows[index] for index, _, min_index in groups if index == min_index
    )
    assert Counter(tuple(row[:2]) for row in deduplicated.collect()) == expected


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tables):
    fingerprints = [
        (key, reference_fingerprint(text))
        for key, text in read_table_rows(tables, "documents", "doc_id", "text")
    ]
    expected = [
        (key, f"{fingerprint:016x}", group)
        for key, fingerprint, group in reference_groups(fingerprints)
    ]
    assert_same_rows(queries.simhash_duplicates(spark, tables), expected)
