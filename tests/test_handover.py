"""Tests for adopting, exporting, verifying and scanning stores. All file corruption is simulated."""

import os
import shutil
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recorte.datasets import EMPLOYMENT_LINKS
from recorte.errors import StoreError
from recorte.functions.periods import Bounds
from recorte.jobs.export import export_store, verify_export
from recorte.jobs.extract import extract_dataset
from recorte.jobs.project import Project
from recorte.jobs.validate import validate_store, verify_cells
from recorte.operators.cohort import Cohort
from recorte.settings import DEFAULT_LIST_FILE, SETTINGS_FILE, Settings
from recorte.sinks import parquet
from recorte.sinks.plain_manifest import MANIFEST_FILE
from recorte.sinks.store import Store
from recorte.sources.tables import Sources
from recorte.stores import gathering
from recorte.stores.consolidation import Consolidation
from recorte.stores.contents import misplaced_records, detect_schema_drift
from recorte.stores.disk_use import compute_disk_usage
from recorte.stores.manifests import audit_files, parse_entries
from recorte.stores.validation import compute_store_verdicts
from tests.comparison import assert_same_rows
from tests.tables import A, B, make_df, parquet_bytes

CODES = [f"35{number:05d}" for number in range(1, 101)]
ROWS = [(2020, CODES[0], number) for number in range(10)] + [
    (2020, CODES[1], 20),
    (2020, CODES[99], 30),
]
SETTINGS = Settings(years=Bounds(2000, None), coverage="off", overwrite=True)


def links(spark, rows) -> Sources:
    return Sources(
        spark,
        locations={
            EMPLOYMENT_LINKS.table: make_df(
                spark, "ano int, id_municipio string, x int", rows
            )
        },
    )


def cell(batch: int, year: int = 2020) -> str:
    return f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote{batch:02d}_{year}.parquet"


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """Write a 100-batch store twice, with one cell split across three files, then export it."""
    root = tmp_path_factory.mktemp("fleet")
    cohort = Cohort.from_codes(spark, CODES, 1)
    store = Store(spark, f"{root}/1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(parquet.WRITE_OPTIONS, "maxRecordsPerFile", 4)
        for _ in range(2):
            run_id = extract_dataset(
                links(spark, ROWS), cohort, store, SETTINGS, EMPLOYMENT_LINKS
            )
    export_store(store, cohort, SETTINGS, f"{root}/2")
    for name in (SETTINGS_FILE, DEFAULT_LIST_FILE):
        shutil.copy(root / "2" / name, root / "1")
    return SimpleNamespace(root=root, store=store, cohort=cohort, run=run_id)


@pytest.fixture
def fleet(exported, tmp_path):
    return shutil.copytree(exported.root, tmp_path / "fleet")


def test_extract_keeps_valid_legacy_files_and_backfills_missing_cells(spark, tmp_path):
    legacy_files = {
        cell(1): parquet_bytes(
            ano=[2020], id_municipio=[int(A)], untyped=pa.nulls(1), old=["kept"]
        ),
        cell(1, 2021): b"PAR1 cut off",
        f"{cell(2)}.tmp": b"PAR1",
        MANIFEST_FILE: b"timestamp_utc,base\na torn li",
    }
    for path, content in legacy_files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    store = Store(spark, str(tmp_path))
    cohort = Cohort.from_codes(spark, [A, B], 1)
    sources = links(
        spark, [(year, code, 7) for year in (2020, 2021) for code in (A, A, B)]
    )

    extract_dataset(sources, cohort, store, Settings(), EMPLOYMENT_LINKS)
    assert extract_dataset(sources, cohort, store, Settings(), EMPLOYMENT_LINKS) is None
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS).select("periodo", "lote", "id_municipio", "old"),
        [
            ("2020", 1, A, "kept"),
            ("2020", 2, B, None),
            *[("2021", 1, A, None)] * 2,
            ("2021", 2, B, None),
        ],
    )
    verified_df = verify_cells(store, validate_store(store, cohort)).select(
        "periodo", "lote", "linhas", "verified"
    )
    assert_same_rows(
        verified_df,
        [
            ("2020", 1, 1, True),
            ("2020", 2, 1, True),
            ("2021", 1, 2, True),
            ("2021", 2, 1, True),
        ],
    )
    assert len((tmp_path / MANIFEST_FILE).read_text().splitlines()) == 2 + 3

    extract_dataset(sources, cohort, store, Settings(overwrite=True), EMPLOYMENT_LINKS)
    assert sum(file.linhas for file in validate_store(store, cohort).collect()) == 6
    assert all(
        (tmp_path / path).read_bytes().startswith(content)
        for path, content in legacy_files.items()
    )


def test_export_is_readable_by_cell_name_without_manifest(exported):
    values_by_batch = {
        batch: sorted(pq.read_table(exported.root / "2" / cell(batch))["x"].to_pylist())
        for batch in (1, 2, 100)
    }
    assert values_by_batch == {1: list(range(10)), 2: [20], 100: [30]}
    with pytest.raises(StoreError, match="not empty"):
        export_store(exported.store, exported.cohort, SETTINGS, f"{exported.root}/2")


def test_export_with_multi_file_cell_and_batch_100_loads_as_complete_store(
    spark, fleet
):
    project = Project.load(spark, f"{fleet}/2")
    assert (
        project.settings,
        project.cohort.pushed_codes,
        project.cohort.batch_size,
    ) == (SETTINGS, tuple(CODES), 1)
    assert_same_rows(
        project.validate().groupBy("lote").sum("linhas"), [(1, 10), (2, 1), (100, 1)]
    )
    project.store.adopt(EMPLOYMENT_LINKS, project.cohort)
    assert_same_rows(
        project.store.read(EMPLOYMENT_LINKS).select("ano", "id_municipio", "x"), ROWS
    )


def test_verify_export_detects_changed_lost_and_unlogged_files(spark, fleet):
    export_dir = fleet / "2"
    assert_same_rows(
        verify_export(spark, str(export_dir)).select(
            "arquivo", "status", "linhas", "received"
        ),
        [(cell(1), "ok", 10, 10), (cell(2), "ok", 1, 1), (cell(100), "ok", 1, 1)],
    )
    shutil.copytree(export_dir / cell(1), export_dir / cell(200))
    next((export_dir / cell(1)).iterdir()).unlink()
    (export_dir / cell(2)).unlink()
    (export_dir / cell(100)).write_bytes(b"other bytes")
    assert_same_rows(
        verify_export(spark, str(export_dir)).select(
            "lote", "status", "linhas", "received"
        ),
        [
            (1, "changed", 10, None),
            (2, "lost", 1, None),
            (100, "changed", 1, None),
            (200, "unlogged", None, None),
        ],
    )


def test_fleet_audits_cover_native_and_exported_stores(spark, fleet, exported):
    (tampered_path,) = fleet.glob(
        f"1/{EMPLOYMENT_LINKS.folder}/execucao={exported.run}/*/lote=100/*.parquet"
    )
    tampered_path.write_bytes(parquet_bytes(ano=[2020], id_municipio=[A]))
    files_df = gathering.gather_files(spark, str(fleet))
    stores_df = gathering.read_store_settings(files_df).checkpoint()

    assert_same_rows(
        compute_store_verdicts(stores_df, files_df),
        [(1, "ok", "5", True), (2, "ok", "5", True)],
    )
    audit_df = audit_files(parse_entries(gathering.manifest_lines(files_df)), files_df)
    assert_same_rows(
        audit_df.groupBy("id_acervo", "status").count(),
        [(1, "ok", 9), (1, "changed", 1), (2, "ok", 5)],
    )
    assert_same_rows(
        misplaced_records(stores_df, files_df),
        [(1, str(tampered_path.relative_to(fleet / "1")), 1, 1, 0)],
    )
    assert_same_rows(
        detect_schema_drift(files_df)
        .filter("column_name = 'x'")
        .select("files", "files_without"),
        [(9, 1)],
    )


@pytest.mark.parametrize("store", [1, 2])
def test_consolidation_merges_all_part_files_of_a_cell(
    spark, exported, tmp_path, store
):
    consolidation = Consolidation(spark, str(tmp_path))
    consolidation.merge(
        gathering.gather_files(spark, str(exported.root)).filter(f"id_acervo = {store}")
    )
    assert_same_rows(
        consolidation.tables[EMPLOYMENT_LINKS]
        .read()
        .select("ano", "id_municipio", "x"),
        ROWS,
    )


def test_gather_files_handles_file_over_two_gigabytes(spark, tmp_path):
    path = tmp_path / "1" / cell(1)
    content = parquet_bytes(ano=[2020, 2020])
    path.parent.mkdir(parents=True)
    # Write a sparse file: the gap between the records and a second copy of the footer uses no disk space.
    with path.open("wb") as file:
        file.write(content)
        file.seek(2**31, os.SEEK_CUR)
        file.write(content)
    files_df = gathering.gather_files(spark, str(tmp_path))
    assert_same_rows(files_df.select("linhas", "cell.lote"), [(2, 1)])
    assert compute_disk_usage(files_df).first().total_bytes == 2**31 + 2 * len(content)
