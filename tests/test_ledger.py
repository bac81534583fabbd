"""Tests for source file ledgers, which let a rerun list periods and read records without opening unrelated files."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recorte.datasets import MOVEMENTS
from recorte.jobs.project import Project
from recorte.sources.ledger import LedgerBackedSources
from recorte.sources.tables import Sources
from tests.comparison import assert_same_rows

SCHEMA = pa.schema(
    {
        "id_municipio": pa.string(),
        "ano": pa.int32(),
        "mes": pa.int32(),
        "file": pa.string(),
    }
)
NORTH, SOUTH = "1302603", "4314902"


def write_source_file(source, name: str, *rows: tuple[str | None, int | None]) -> None:
    records = [
        {"id_municipio": code, "ano": 2023, "mes": month, "file": name}
        for code, month in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, SCHEMA), source / f"{name}.parquet")


def corrupt_files(source, *names: str) -> None:
    """Overwrite files with invalid bytes so that reading them fails, preserving their size and timestamps."""
    for path in (source / f"{name}.parquet" for name in names):
        original_stat = path.stat()
        path.write_bytes(b"\xff" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def source(tmp_path):
    """Create a source table directory. The first file has no rows and is used for Spark's schema inference."""
    table_dir = tmp_path / "the lake" / f"{MOVEMENTS.table}.parquet"
    table_dir.mkdir(parents=True)
    write_source_file(table_dir, "0")
    write_source_file(
        table_dir, "north", (NORTH, 1), (NORTH, 1), (NORTH, 2), (NORTH, None)
    )
    write_source_file(table_dir, "south", (SOUTH, 1), (None, 3))
    return table_dir


@pytest.fixture
def reopen(spark, source, tmp_path):
    return lambda: LedgerBackedSources(
        spark, str(tmp_path / "ledger"), str(source.parent)
    )


def months(sources: Sources) -> list[int]:
    return sorted(int(label[5:]) for label in sources.listed_periods(MOVEMENTS))


def test_rerun_scans_only_new_or_changed_files_and_drops_deleted_files(
    source, reopen, tmp_path
):
    assert months(reopen()) == [1, 2, 3]
    corrupt_files(source, "north", "south")
    assert months(reopen()) == [1, 2, 3]
    assert len(list(tmp_path.glob("ledger/*/_ledger/*"))) == 1

    write_source_file(source, "april", (SOUTH, 4))
    write_source_file(source, "south", (SOUTH, 5))
    assert months(reopen()) == [1, 2, 4, 5]
    (source / "april.parquet").unlink()
    assert months(reopen()) == [1, 2, 5]


def test_read_prunes_files_by_period_and_municipality(source, reopen):
    sources = reopen()
    sources.ledger(MOVEMENTS)
    corrupt_files(source, "north")
    south_rows = [(SOUTH, 2023, 1, "south"), (None, 2023, 3, "south")]
    assert_same_rows(sources.covering(MOVEMENTS.table, ["2023-03"]), south_rows)
    assert_same_rows(
        sources.covering(MOVEMENTS.table, ["2023-01"], [SOUTH]), south_rows
    )
    assert sources.covering(MOVEMENTS.table, ["2023-02"], [SOUTH]).isEmpty()


def test_listed_periods_exclude_files_added_after_source_was_loaded(source, reopen):
    earlier_sources = reopen()
    earlier_sources.records(MOVEMENTS)
    write_source_file(source, "april", (SOUTH, 4))
    assert months(reopen()) == [1, 2, 3, 4]
    assert months(earlier_sources) == [1, 2, 3]


def test_corrupt_ledger_is_rebuilt_and_dataframe_source_has_no_ledger(reopen, tmp_path):
    reopen().ledger(MOVEMENTS)
    next(tmp_path.glob("ledger/*/*/part-*")).write_bytes(b"made up for the test")
    sources = reopen()
    assert months(sources) == [1, 2, 3]
    assert (
        sources.replacing(
            MOVEMENTS.table, sources.movements.filter("mes = 1")
        ).listed_periods(MOVEMENTS)
        is None
    )


def test_incremental_extract_reads_only_the_new_file(spark, source, tmp_path):
    def run_extract():
        project = Project.load(
            spark, str(tmp_path / "store"), str(source.parent), [NORTH, SOUTH]
        )
        project.run("caged")
        return project.store.read(MOVEMENTS).select("file", "mes")

    (tmp_path / "store").mkdir()
    settings = {
        "pasta_inventario": str(tmp_path / "ledger"),
        "estimar_custo": False,
        "validacao_municipios": "off",
    }
    (tmp_path / "store" / "config.json").write_text(json.dumps(settings))
    run_extract()
    corrupt_files(source, "north", "south")
    write_source_file(source, "april", (SOUTH, 4))
    assert_same_rows(
        run_extract(),
        [("north", 1), ("north", 1), ("north", 2), ("south", 1), ("april", 4)],
    )
