import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from recorte.errors import SettingsError, StoreError
from recorte.llm import queries
from recorte.llm.sharding import ShardedCorpus
from recorte.llm.slot_map import rebalance_slots
from recorte.sinks.editions import EditionStore
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose, read_table_rows

SLOT_SIZES = st.integers(0, 50) | st.integers(0, 10**6)


def record_size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def get_shard_sizes(records) -> list[int]:
    """Return the size of each shard in bytes, asserting that its positions are contiguous and unique."""
    positions_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, position, size in records:
        positions_by_shard[shard].append(position)
        shard_sizes[shard] += size
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


def get_stored_shard_sizes(corpus: ShardedCorpus) -> list[int]:
    return get_shard_sizes(
        (row.shard, row.position, record_size(row.text))
        for row in corpus.read().collect()
    )


@given(
    st.lists(st.tuples(st.integers(0, 9), SLOT_SIZES), min_size=8), st.integers(1, 8)
)
def test_rebalance_bounds_shard_skew_by_smallest_slot_size(slots, num_shards):
    initial_owners, sizes = zip(*slots, strict=True)
    owners = rebalance_slots(initial_owners, sizes, num_shards, 0)
    sizes_by_shard = [
        [size for size, owner in zip(sizes, owners, strict=True) if owner == shard]
        for shard in range(num_shards)
    ]
    assert sum(map(len, sizes_by_shard)) == len(sizes)
    assert all(
        sum(slot_sizes) - min(map(sum, sizes_by_shard))
        <= min(filter(None, slot_sizes), default=0)
        for slot_sizes in sizes_by_shard
    )
    assert rebalance_slots(owners, sizes, num_shards, 0) == owners


def test_documents_round_trip_through_size_balanced_shards(spark, tables):
    actual = queries.document_shards(spark, tables).collect()
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, record_size(text), zlib.crc32((text or "").encode()), "bytes")
        for doc_id, text in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    shard_sizes = get_shard_sizes((row.shard, row.slot, row.size) for row in actual)
    assert len(shard_sizes) == 16
    assert max(shard_sizes) < 1.005 * min(shard_sizes)


def test_resharding_moves_few_records_and_keeps_old_versions_readable(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id if doc_id % 3 else 0, 5 + doc_id % 3 * 9))
        for doc_id in range(6_000)
    ]
    ShardedCorpus(spark, str(tmp_path)).write(documents(spark, rows), 4, slots=2048)
    corpus = ShardedCorpus(spark, str(tmp_path))
    v1_rows = corpus.read().collect()

    new_layout = corpus.rebalance(5)
    assert new_layout.version == 2
    moved_rows = spark.read.parquet(
        str(max((tmp_path / "records").iterdir()))
    ).collect()
    assert sum(record_size(row.text) for row in moved_rows) < 0.21 * sum(
        new_layout.sizes
    )
    for num_shards in (5, 3, 4):
        corpus.rebalance(num_shards)
        assert_same_rows(corpus.read().select("doc_id", "text"), rows)
        assert len(shard_sizes := get_stored_shard_sizes(corpus)) == num_shards
        assert max(shard_sizes) < 1.005 * min(shard_sizes)
    assert_same_rows(corpus.read(version=1), v1_rows)
    assert_same_rows(corpus.read(2), corpus.read().filter("shard = 2"))
    assert all("/shard=2/" in path for path in corpus.read(2).inputFiles())


def test_edge_case_rows_are_sharded_identically_regardless_of_partitioning(
    spark, tmp_path
):
    corpus_a, corpus_b = (
        ShardedCorpus(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    corpus_a.write(documents(spark, edge_case_rows(), 1), 4)
    corpus_b.write(documents(spark, edge_case_rows()[::-1], 7), 4)
    assert_same_rows(corpus_a.read().select("doc_id", "text"), edge_case_rows())
    assert_same_rows(corpus_a.read(), corpus_b.read())
    assert len(get_stored_shard_sizes(corpus_a)) == 4


def test_handles_empty_input_and_column_name_collisions(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, []), 3)
    corpus.rebalance(2)
    assert corpus.read().collect() == []
    corpus.write(
        documents(spark, [(1, "a")]).withColumns(
            {"Shard": lit("x"), "task": lit(7), "a.b": lit(1)}
        ),
        1,
    )
    expected = {
        "doc_id": 1,
        "text": "a",
        "Shard_origem": "x",
        "task_origem": 7,
        "a.b": 1,
        "shard": 0,
        "position": 0,
    }
    assert corpus.read().drop("virtual_slot").first().asDict() == expected


def test_failed_rebalance_preserves_previous_layout(spark, tmp_path, monkeypatch):
    rows = [(doc_id, "text") for doc_id in range(60)]
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, rows), 2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(EditionStore, "publish", lambda *_: 1 / 0)
        corpus.rebalance(3)
    assert get_stored_shard_sizes(corpus) == [150, 150]
    corpus.rebalance(3)
    assert get_stored_shard_sizes(corpus) == [100, 100, 100]


def test_raises_on_invalid_settings_and_missing_corpus(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path))
    with pytest.raises(SettingsError):
        corpus.write(documents(spark, []), 9, slots=8)
    with pytest.raises(StoreError):
        corpus.read()
