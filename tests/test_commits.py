"""Tests for a store's pre-commit validation and commit cost. All failures are simulated."""

import csv
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from recorte.datasets import EMPLOYMENT_LINKS
from recorte.errors import StoreError
from recorte.operators.cohort import Cohort
from recorte.operators.slices import assign_cells
from recorte.sinks import parquet, plain_manifest
from recorte.sinks import store as store_module
from recorte.sinks.plain_manifest import MANIFEST_FILE
from recorte.sinks.store import Store
from tests.plans import recorded_jobs
from tests.tables import A, B, make_df


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


@pytest.fixture
def deliver(spark, store):
    cohort = Cohort.from_codes(spark, [A, B], 1)

    def append(*rows: tuple) -> None:
        store.append(
            EMPLOYMENT_LINKS,
            assign_cells(
                make_df(spark, "ano int, id_municipio string", rows),
                EMPLOYMENT_LINKS,
                cohort,
            ),
            cohort,
        )

    return append


def read_logged_periods(root: Path) -> list[str]:
    return [
        line["periodo"]
        for line in csv.DictReader(
            (root / MANIFEST_FILE).read_text().splitlines(), strict=True
        )
    ]


@pytest.mark.parametrize("fate", ["lost", "moved"])
def test_run_fails_if_part_file_is_lost_or_moved_before_commit(
    deliver, store, tmp_path, monkeypatch, fate
):
    def faulty_write(*args):
        parquet.write_parquet(*args)
        part_file = max(tmp_path.glob("**/lote=1/*.parquet"))
        part_file.rename(
            part_file.with_suffix(".lost")
            if fate == "lost"
            else part_file.parents[1] / "lote=2" / part_file.name
        )

    monkeypatch.setitem(parquet.WRITE_OPTIONS, "maxRecordsPerFile", 4)
    monkeypatch.setattr(store_module, "write_parquet", faulty_write)
    with pytest.raises(
        StoreError,
        match=f"11 records were written .* hold {9 if fate == 'lost' else 11}",
    ):
        deliver(*[(2020, A)] * 10, (2020, B))
    assert store.manifest().isEmpty()


def test_session_can_fit_ml_model_after_write_with_row_count_check(spark, deliver):
    deliver((2020, A))
    training_df = spark.createDataFrame(
        [(label, Vectors.dense(label)) for label in (0.0, 1.0)], ["label", "features"]
    )
    predictions_df = (
        LogisticRegression(maxIter=1).fit(training_df).transform(training_df)
    )
    assert [row.prediction for row in predictions_df.collect()] == [0.0, 1.0]


def test_commit_does_not_read_earlier_entries_or_rewrite_plain_manifest(
    spark, deliver, store, tmp_path
):
    deliver((2000, A))
    with recorded_jobs(spark) as baseline_task_counts:
        deliver((2001, A))
    manifest_inode = (tmp_path / MANIFEST_FILE).stat().st_ino
    for year in range(2002, 2006):
        for log_file in tmp_path.glob("dados/controle/manifesto/versao=*/*/*.parquet"):
            log_file.write_bytes(b"not to be read")
        with recorded_jobs(spark) as task_counts:
            deliver((year, A))
        assert task_counts == baseline_task_counts
    assert (tmp_path / MANIFEST_FILE).stat().st_ino == manifest_inode
    assert read_logged_periods(tmp_path) == [str(year) for year in range(2000, 2006)]


@pytest.mark.parametrize("can_append", [True, False], ids=["disk", "object store"])
def test_interrupted_append_recovers_without_partial_or_duplicate_lines(
    deliver, store, tmp_path, monkeypatch, can_append
):
    def truncate_and_interrupt(
        folder: str, original_written_bytes=plain_manifest.written_bytes
    ):
        yield b"".join(original_written_bytes(folder))[:50]
        raise KeyboardInterrupt

    monkeypatch.setattr(
        plain_manifest, "APPENDING_FILE_SYSTEMS", {"local"} if can_append else set()
    )
    deliver((2020, A))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(plain_manifest, "written_bytes", truncate_and_interrupt)
        deliver((2021, A))
    store.log.compact()
    deliver((2022, A))
    assert read_logged_periods(tmp_path) == ["2020", "2021", "2022"]
