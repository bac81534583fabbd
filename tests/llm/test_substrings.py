import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from recorte.llm import queries, substrings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose, split_words


def brute_force(rows, window):
    def iter_windows(words):
        return enumerate(
            zip(*(words[offset:] for offset in range(window)), strict=False)
        )

    min_doc_ids = {}
    for key, text in rows:
        for _, passage in iter_windows(split_words(text) if key is not None else []):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, key), key)
    for key, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, passage in iter_windows(words)
            if key is not None and min_doc_ids[passage] < key
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in itertools.groupby(
                range(len(words)), removed.__contains__
            )
            if is_removed
        ]
        remaining_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield key, len(words), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_text


def assert_matches_brute_force(docs, rows, window=13, **options):
    actual = substrings.remove_duplicate_substrings(docs, window, **options).collect()
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.removed)), row.text) for row in actual],
        brute_force(rows, window),
    )
    return actual


@pytest.mark.parametrize(
    "batch_rows", [10_000, 3], ids=["whole anchors", "anchors across batches"]
)
def test_detects_passages_of_at_least_one_window_at_every_alignment(
    spark, session_option, batch_rows
):
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = []
    for case, (length, original_offset, duplicate_offset) in enumerate(
        itertools.product([12, 13, 14, 60], range(8), [0, 3])
    ):
        passage = prose(case, length)
        rows.append((2 * case, f"{'x ' * original_offset}{passage} y"))
        rows.append(
            (
                2 * case + 1,
                f"{'z ' * duplicate_offset}{passage}".replace(" ", "\n\t", 5),
            )
        )
    actual = assert_matches_brute_force(documents(spark, rows), rows, shard_bytes=2000)
    assert {row.n_removed for row in actual} == {0, 13, 14, 60}


@pytest.mark.parametrize(
    "window, common_anchor", [(13, 1024), (13, 150), (8, 2), (1, 1024)]
)
def test_handles_small_vocabulary_with_many_partial_matches(
    spark, monkeypatch, window, common_anchor
):
    monkeypatch.setattr(substrings, "COMMON_ANCHOR", common_anchor)
    rng = random.Random(window)
    # The long words collide: they differ only in the middle, which the rolling hash ignores.
    words = ["a", "prefixed-1-suffixed", "prefixed-2-suffixed"]
    rows = [
        (
            rng.randint(-99, 300),
            " ".join(rng.choices(words, [10, 8, 1], k=rng.randint(0, 110))),
        )
        for _ in range(400)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, window, shard_bytes=20_000)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *edge_case_rows(),
        (60, prose(1, 30_000)[5000:9000]),
        (None, prose(1, 99)),
        (61, "a " * 900),
        (62, "a " * 13),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["address", "copies", "removed"], lit("x"))
    )
    assert_matches_brute_force(docs, rows)
    assert_matches_brute_force(documents(spark, []), [])


def test_common_anchor_is_balanced_across_buckets_and_excerpts_are_deduplicated(spark):
    search = substrings._AnchorSearch(13, buckets=16)
    texts = [
        f"{prose(key, 7)} the same seven words in every text {prose(-key, 9)} ".encode()
        for key in range(1, 301)
    ]

    def count_excerpts_per_bucket(copies: int) -> list[int]:
        num_rows = len(texts) * copies
        shard = substrings._Shard(
            pa.table(
                {
                    "doc_id": range(num_rows),
                    "text": texts * copies,
                    "address": [0] * num_rows,
                }
            )
        )
        excerpts = search.excerpt(
            shard, search.probe(spark.createDataFrame(search.announce(shard))).toArrow()
        )
        return [len(excerpts["hash"][bucket]) for bucket in range(16)]

    assert max(count_excerpts_per_bucket(1)) < 1.5 * np.mean(
        count_excerpts_per_bucket(1)
    )
    assert count_excerpts_per_bucket(2) == count_excerpts_per_bucket(9)


def test_passage_in_every_shard_resolves_to_first_document_with_small_batches(
    spark, session_option
):
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    keys = random.Random(0).sample(range(-500, 500), 150)
    rows = [
        (
            key,
            f"{prose(key + 1000, key % 9)} {prose(0, 20 + key % 11)} {prose(key + 3000, 5)}",
        )
        for key in keys
    ]
    assert_matches_brute_force(documents(spark, rows), rows, shard_bytes=2000)


def test_shuffle_bytes_per_shard_stay_bounded_as_shard_count_grows():
    shard_bytes, row_overhead = 4 << 20, 100
    texts = [
        f"{prose(key, 1000)} ".encode()
        for key in range(shard_bytes // len(prose(0, 1000)))
    ]
    shard = substrings._Shard(
        pa.table(
            {"doc_id": range(len(texts)), "text": texts, "address": [0] * len(texts)}
        )
    )

    def estimate_shuffle_bytes(num_shards: int) -> int:
        search = substrings._AnchorSearch(
            13,
            *substrings.plan_partitions(num_shards * shard_bytes, shard_bytes, cores=8)[
                1:
            ],
        )
        _, keys, is_block = search._anchors(shard)
        hits = pa.table(
            {"key": keys[is_block], "common": np.zeros(is_block.sum(), bool)}
        )
        outputs = search.announce(shard), search.excerpt(shard, hits)
        return sum(table.nbytes + row_overhead * len(table) for table in outputs)

    small, medium, large, largest = map(
        estimate_shuffle_bytes, [200, 1100, 10_000, 25_000_000]
    )
    assert medium < 1.1 * small and large < 1.2 * small and largest < 1.001 * large


def test_anchor_keys_round_trip_through_spark_at_largest_corpus_size(spark):
    search = substrings._AnchorSearch(
        13, buckets=5, sections=substrings.plan_partitions(10**14, 4 << 20, cores=8)[2]
    )
    texts = [f"{prose(0, 3000)} ".encode()] * 2
    shard = substrings._Shard(
        pa.table({"doc_id": [1, 2], "text": texts, "address": [0, 0]})
    )
    _, keys, is_block = search._anchors(shard)
    hits = search.probe(spark.createDataFrame(search.announce(shard))).collect()
    assert sorted(hit.key for hit in hits) == np.unique(keys[is_block]).tolist()


def test_texts_are_shuffled_once(spark, tables):
    result = queries.repeated_passages(spark, tables)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1
    assert "hashpartitioning" not in plan


def test_anchors_are_matched_natively_without_python_udf(spark):
    result = substrings.remove_duplicate_substrings(
        documents(spark, [(key, prose(0, 40)) for key in range(2)])
    )
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    # The only grouped-map UDF in the plan is the one that processes shards.
    assert plan.count("FlatMapGroupsInArrow") == 1 and "Window" in plan


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(spark, queries.repeated_passages, tables)
