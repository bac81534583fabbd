import pytest

from recorte.errors import StoreError
from recorte.sinks import versioned
from recorte.sinks.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.tables import make_df

SCHEMA = "part string, key int"


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["part"])
    table.append(make_df(spark, SCHEMA, [("007", 1), ("a/b [c]", 2), (None, 3)]))
    return table


def test_reading_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(StoreError):
        VersionedTable(spark, str(tmp_path)).read()


def test_reads_are_snapshot_isolated(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, []))
    assert table.read().columns == ["part", "key"]
    assert table.read().isEmpty()
    assert_same_rows(snapshot_df, [("007", 1), ("a/b [c]", 2), (None, 3)])
    assert len(table.obsolete_folders()) == 2


def test_upsert_rewrites_only_affected_partitions(spark, table):
    original_folders = set(table.latest().folders)
    table.upsert(
        make_df(spark, SCHEMA, [("007", 4), (None, 5), ("new", 6)]),
        lambda existing, updates: existing.union(updates),
    )
    assert_same_rows(
        table.read(),
        [("007", 1), ("007", 4), ("a/b [c]", 2), (None, 3), (None, 5), ("new", 6)],
    )
    assert len(original_folders & set(table.latest().folders)) == 1


def test_compaction_preserves_rows_and_last_micro_batch_id(spark, table):
    table.append(make_df(spark, SCHEMA, [("007", 4)]), delivery=5)
    original_df = table.read()
    table.compact()
    assert_same_rows(table.read(), original_df)
    assert (len(table.latest().folders), table.latest().delivery) == (3, 5)


def test_write_interrupted_before_commit_is_not_visible(spark, table, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versioned, "publish_text", raise_interrupt)
        table.replace(make_df(spark, SCHEMA, [("lost", 9)]))
    table.append(make_df(spark, SCHEMA, [("007", 4)]))
    assert_same_rows(table.read().select("key"), [(1,), (2,), (3,), (4,)])


def test_concurrent_write_from_stale_version_fails(spark, table, monkeypatch):
    stale_version = table.latest()
    table.append(make_df(spark, SCHEMA, [("first", 4)]))
    with monkeypatch.context() as patch, pytest.raises(StoreError, match="Another job"):
        patch.setattr(table, "latest", lambda: stale_version)
        table.append(make_df(spark, SCHEMA, [("second", 5)]))
    assert table.read().count() == 4


def test_append_merges_schemas_and_rejects_type_mismatch(spark, table):
    table.append(make_df(spark, "note string, part string", [("new", "007")]))
    table.append(make_df(spark, "part string", [("bare",)]))
    with pytest.raises(StoreError, match="key as int, not as string"):
        table.append(make_df(spark, "part string, key string", [("007", "x")]))
    expected = [
        ("007", 1, None),
        ("a/b [c]", 2, None),
        (None, 3, None),
        ("007", None, "new"),
        ("bare", None, None),
    ]
    assert_same_rows(table.read(), expected)
