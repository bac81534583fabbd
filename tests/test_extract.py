"""Tests for the store lifecycle: initial load, rerun, file loss, crash recovery, overwrite and cohort changes."""

import csv
import hashlib
import warnings
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from recorte.datasets import EMPLOYMENT_LINKS, MOVEMENTS, REGISTRY
from recorte.errors import (
    CoverageError,
    CoverageWarning,
    EmptySelectionError,
    EmptySnapshotError,
    SettingsError,
    SourceError,
    StoreError,
)
from recorte.functions.periods import Bounds
from recorte.jobs.extract import extract_dataset
from recorte.operators.cohort import Cohort
from recorte.settings import Settings
from recorte.sinks import parquet
from recorte.sinks import store as store_module
from recorte.sinks.plain_manifest import MANIFEST_FILE
from recorte.sinks.store import Store
from recorte.sinks.versioned import VersionedTable
from recorte.sources.tables import Sources
from tests.comparison import assert_same_rows
from tests.tables import DEC, JAN, JUN, A, B, C, D, make_df, make_sources

SOURCE_ROWS = [
    (2020, A, 1),
    (2020, A, 1),
    (2020, B, 2),
    (2021, A, 3),
    (2021, C, 4),
    (None, A, 5),
    (2020, None, 6),
]
EXPECTED_STORED_ROWS = [
    (2020, A, 1, 1, "2020"),
    (2020, A, 1, 1, "2020"),
    (2020, B, 2, 2, "2020"),
    (2021, A, 3, 1, "2021"),
]


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "meu acervo"


@pytest.fixture
def store(spark, root) -> Store:
    return Store(spark, str(root))


@pytest.fixture
def run(spark, store):
    def extract_links(
        rows=SOURCE_ROWS,
        codes=(A, B),
        schema="ano int, id_municipio string, x int",
        **settings,
    ):
        sources = Sources(
            spark, locations={EMPLOYMENT_LINKS.table: make_df(spark, schema, rows)}
        )
        return extract_dataset(
            sources,
            Cohort.from_codes(spark, codes, 1),
            store,
            Settings(**settings),
            EMPLOYMENT_LINKS,
        )

    return extract_links


def get_data_file_mtimes(root: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in (root / "dados/processado").rglob("*.parquet")
    }


def test_run_writes_and_logs_every_cell_and_rerun_is_noop(run, store, root):
    with pytest.warns(CoverageWarning, match=f"2021 lote 02: {B}"):
        assert run() is not None
    assert_same_rows(store.read(EMPLOYMENT_LINKS), EXPECTED_STORED_ROWS)
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS, Bounds(2021, None)), EXPECTED_STORED_ROWS[3:]
    )
    assert_same_rows(store.read(EMPLOYMENT_LINKS, Bounds(1990, 1991)), [])
    manifest_df = store.manifest().select(
        "periodo", "lote", "linhas", "municipios_faltantes"
    )
    assert_same_rows(
        manifest_df,
        [("2020", 1, 2, ""), ("2020", 2, 1, ""), ("2021", 1, 1, ""), ("2021", 2, 0, B)],
    )
    entries = store.logged_files().collect()
    assert {root / entry.arquivo for entry in entries} == set(
        get_data_file_mtimes(root)
    )
    for entry in entries:
        assert (
            entry.sha256
            == hashlib.sha256((root / entry.arquivo).read_bytes()).hexdigest()
        )
        assert (
            pq.read_metadata(root / entry.arquivo).row_group(0).column(0).compression
            == "SNAPPY"
        )

    paths_before = sorted(root.rglob("*"))
    assert run([*SOURCE_ROWS, (2021, B, 7)]) is None
    assert sorted(root.rglob("*")) == paths_before


def test_rerun_writes_only_missing_or_truncated_files_and_new_periods(run, store, root):
    run()
    missing_file, truncated_file, intact_file = sorted(get_data_file_mtimes(root))
    original_mtime = get_data_file_mtimes(root)[intact_file]
    missing_file.unlink()
    truncated_file.write_bytes(truncated_file.read_bytes()[:20])
    run([*SOURCE_ROWS, (2022, A, 8)])
    assert get_data_file_mtimes(root)[intact_file] == original_mtime
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS), [*EXPECTED_STORED_ROWS, (2022, A, 8, 1, "2022")]
    )
    rewritten_df = store.cells().filter("logged_writes = 2").select("periodo", "lote")
    assert_same_rows(rewritten_df, [("2020", 1), ("2020", 2)])


def test_read_fails_if_data_file_is_missing(run, store, root):
    run()
    min(get_data_file_mtimes(root)).unlink()
    with pytest.raises(StoreError, match="lost"):
        store.read(EMPLOYMENT_LINKS)
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS, Bounds(2021, 2021)), EXPECTED_STORED_ROWS[3:]
    )


def test_crash_before_commit_leaves_committed_data_unchanged(run, store, monkeypatch):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    run()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "append", simulate_crash)
        run([(2020, A, 9), (2022, A, 9)], overwrite=True)
    assert_same_rows(store.read(EMPLOYMENT_LINKS), EXPECTED_STORED_ROWS)
    assert store.obsolete_files().count() == 2
    run([(2022, A, 9)])
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS), [*EXPECTED_STORED_ROWS, (2022, A, 9, 1, "2022")]
    )


def test_write_that_cannot_be_read_back_is_not_logged(run, store, monkeypatch):
    monkeypatch.setattr(store_module, "write_parquet", lambda *_: None)
    with pytest.raises(Exception, match="cannot be read back"):
        run()
    assert store.manifest().isEmpty()


def test_overwrite_replaces_selected_cells_even_with_empty_data(run, store, root):
    run()
    mtimes_before = get_data_file_mtimes(root)
    run([(2020, A, 9), (2021, A, 9)], years=Bounds(2020, 2020), overwrite=True)
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS), [(2020, A, 9, 1, "2020"), EXPECTED_STORED_ROWS[3]]
    )
    assert mtimes_before.items() <= get_data_file_mtimes(root).items()
    assert store.manifest().count() == 6


def test_refresh_rewrites_only_cells_with_inserted_or_deleted_rows(run, store):
    run()
    revised_rows = [*SOURCE_ROWS[1:], (2021, B, 7)]
    second_run_id = run(revised_rows, refresh=True)
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS),
        [*EXPECTED_STORED_ROWS[1:], (2021, B, 7, 2, "2021")],
    )
    rewritten_df = (
        store.cells().filter(f"execucao = '{second_run_id}'").select("periodo", "lote")
    )
    assert_same_rows(rewritten_df, [("2020", 1), ("2021", 2)])
    assert run(revised_rows, refresh=True) is None


def test_refresh_detects_updates_with_same_row_count_and_restores_missing_file(
    run, store, root
):
    schema = "ano int, id_municipio string, x int, tags map<string, int>"
    run(
        [
            *[(2020, A, 1, {})] * 2,
            (2020, B, 2, {"a": 1}),
            (2021, A, 3, None),
            (2021, B, 4, {}),
        ],
        schema=schema,
    )
    max(get_data_file_mtimes(root)).unlink()
    revised_rows = [
        (2020, A, 5, {}),
        (2020, A, 5, {}),
        (2020, B, 2, {"a": 2}),
        (2021, A, 3, None),
        (2021, B, 4, {}),
    ]
    second_run_id = run(revised_rows, schema=schema, refresh=True)
    rewritten_df = (
        store.cells().filter(f"execucao = '{second_run_id}'").select("periodo", "lote")
    )
    assert_same_rows(rewritten_df, [("2020", 1), ("2020", 2), ("2021", 2)])


def test_refresh_detects_changes_in_company_table(spark, store):
    def refresh(june_company_size: str) -> None:
        sources = make_sources(
            spark,
            cnpj_estabelecimentos=[
                {"data": day, "id_municipio": A, "cnpj_basico": "1"}
                for day in (JAN, JUN)
            ],
            cnpj_empresas=[
                {"data": JUN, "cnpj_basico": "1", "porte": june_company_size}
            ],
        )
        extract_dataset(
            sources,
            Cohort.from_codes(spark, [A]),
            store,
            Settings(refresh=True),
            REGISTRY,
        )

    refresh("1")
    refresh("3")
    assert_same_rows(
        store.read(REGISTRY).select("data", "porte"), [(JAN, None), (JUN, "3")]
    )
    assert_same_rows(
        store.cells().select("periodo", "logged_writes"), [(str(JAN), 1), (str(JUN), 2)]
    )


def test_strict_failure_at_first_cell_after_cohort_change_leaves_store_unchanged(
    run, store, root
):
    run()
    mtimes_before = {path: path.stat().st_mtime_ns for path in root.rglob("*")}
    with pytest.raises(CoverageError, match=D):
        run(codes=(D, A, B), coverage="strict")
    assert {path: path.stat().st_mtime_ns for path in root.rglob("*")} == mtimes_before
    assert_same_rows(store.read(EMPLOYMENT_LINKS), EXPECTED_STORED_ROWS)


def test_strict_failure_mid_run_invalidates_only_duplicated_cells(run, store):
    rows = [(year, code, 0) for year in (2020, 2021) for code in (A, B, C)][:-1]
    run(rows, codes=(A, B, C))
    with pytest.raises(CoverageError, match="2021 lote 01"):
        run(rows, codes=(C, A, B), coverage="strict")
    stored_df = store.read(EMPLOYMENT_LINKS).select("ano", "id_municipio", "lote")
    assert_same_rows(
        stored_df, [(2020, C, 1), (2020, B, 2), (2021, A, 1), (2021, B, 2)]
    )


def test_plain_manifest_records_every_write_even_after_crash(
    run, store, root, monkeypatch
):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    run(years=Bounds(2020, 2020))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store_module, "append_entries", simulate_crash)
        run()
    assert run() is None
    lines = list(csv.DictReader((root / MANIFEST_FILE).read_text().splitlines()))
    entries = [
        (line["periodo"], line["lote"], line["linhas"], line["municipios_faltantes"])
        for line in lines
    ]
    assert entries == [
        ("2020", "1", "2", ""),
        ("2020", "2", "1", ""),
        ("2021", "1", "1", ""),
        ("2021", "2", "0", B),
    ]
    assert (
        lines[0]["sha256"]
        == hashlib.sha256((root / lines[0]["arquivo"]).read_bytes()).hexdigest()
    )
    assert lines[0]["timestamp_utc"].endswith("+00:00")


def test_cohort_change_invalidates_stale_batches_in_all_periods(run, store):
    first_run_id = run([*SOURCE_ROWS, (2021, B, 7)], codes=(A, B, C))
    second_run_id = run(codes=(A, C), years=Bounds(2021, 2021))
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS),
        [*EXPECTED_STORED_ROWS[:2], EXPECTED_STORED_ROWS[3], (2021, C, 4, 2, "2021")],
    )
    cells_df = store.cells().select("periodo", "lote", "execucao")
    assert_same_rows(
        cells_df,
        [
            ("2020", 1, first_run_id),
            ("2021", 1, first_run_id),
            ("2021", 2, second_run_id),
        ],
    )


def test_strict_coverage_commits_cells_before_first_gap(run, store, root):
    with pytest.raises(
        CoverageError, match=f"RAIS vinculos 2021 lote 02 has no record of {B}"
    ):
        run(codes=(A, B, C), coverage=" Strict ")
    assert_same_rows(
        store.manifest().select("periodo", "lote"),
        [("2020", 1), ("2021", 1), ("2020", 2)],
    )
    assert len(get_data_file_mtimes(root)) == 3


def test_coverage_off_does_not_warn_or_log_missing_municipalities(run, store):
    with warnings.catch_warnings(action="error", category=CoverageWarning):
        run(rows=[(2020, C, 1)], coverage="OFF")
    assert_same_rows(
        store.manifest().select("linhas", "municipios_faltantes"), [(0, ""), (0, "")]
    )
    assert store.read(EMPLOYMENT_LINKS).columns == [
        "ano",
        "id_municipio",
        "x",
        "lote",
        "periodo",
    ]


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        ({"codes": ()}, SettingsError),
        ({"codes": (A, "12")}, SettingsError),
        ({"coverage": "sometimes"}, SettingsError),
        ({"schema": "ano int, codigo string, x int"}, SourceError),
        ({"years": Bounds(2022, None)}, EmptySelectionError),
        ({"codes": (C,), "coverage": "strict"}, CoverageError),
    ],
)
def test_run_that_fails_validation_writes_nothing(run, root, arguments, error):
    with pytest.raises(error):
        run(**arguments)
    assert not root.exists()


def test_extra_columns_pass_through_with_schema_evolution(run, store):
    schema = "ano long, id_municipio long, lote string, execucao int, `a.b` struct<c: array<int>>"
    run([(2020, int(A), "own", 5, {"c": [1]})], schema=schema)
    run([(2021, int(A), 1.5)], schema="ano long, id_municipio long, novo double")
    records_df = store.read(EMPLOYMENT_LINKS).select(
        "ano", "lote_origem", "execucao_origem", "`a.b`.c", "novo", "lote"
    )
    assert_same_rows(
        records_df, [(2020, "own", 5, [1], None, 1), (2021, None, None, None, 1.5, 1)]
    )


def test_large_cell_spans_multiple_files_and_is_rewritten_if_one_is_missing(
    run, store, root, monkeypatch
):
    monkeypatch.setitem(parquet.WRITE_OPTIONS, "maxRecordsPerFile", 4)
    rows = [(2020, A, 1)] * 10
    run(rows, codes=(A,))
    assert_same_rows(store.cells().select("files", "linhas"), [(3, 10)])
    min(get_data_file_mtimes(root)).unlink()
    run(rows, codes=(A,))
    assert store.read(EMPLOYMENT_LINKS).count() == 10


def test_regime_tag_overwrites_source_column(spark, store):
    schema = "ano int, mes int, id_municipio string, regime_caged string"
    movements_df = make_df(
        spark, schema, [(2023, 1, A, "antigo"), (2023, None, A, "antigo")]
    )
    sources = Sources(spark, locations={MOVEMENTS.table: movements_df})
    extract_dataset(
        sources, Cohort.from_codes(spark, [A]), store, Settings(), MOVEMENTS
    )
    assert_same_rows(store.read(MOVEMENTS), [(2023, 1, A, "novo_caged", 1, "2023-01")])


def make_registry_sources(spark, *date_code_pairs):
    return make_sources(
        spark,
        cnpj_estabelecimentos=[
            {"data": day, "id_municipio": code} for day, code in date_code_pairs
        ],
    )


def test_snapshot_without_cohort_records_fails_even_with_coverage_off(spark, store):
    sources = make_registry_sources(spark, (JAN, A), (JUN, C), (DEC, A))
    with pytest.raises(EmptySnapshotError, match=str(JUN)):
        extract_dataset(
            sources,
            Cohort.from_codes(spark, [A, B], 1),
            store,
            Settings(coverage="off"),
            REGISTRY,
        )
    assert_same_rows(
        store.cells().select("periodo", "lote", "linhas"),
        [(str(JAN), 1, 1), (str(JAN), 2, 0)],
    )


def test_registry_checks_snapshot_coverage_before_cell_coverage(spark, store):
    sources = make_registry_sources(spark, (JAN, A), (JAN, B), (JUN, A))
    cohort = Cohort.from_codes(spark, [A, B], 1)
    with pytest.raises(CoverageError, match=f"CNPJ {JUN} has no record of {B}"):
        extract_dataset(sources, cohort, store, Settings(coverage="strict"), REGISTRY)
    assert_same_rows(store.cells().select("periodo").distinct(), [(str(JAN),)])

    with pytest.warns(CoverageWarning) as caught:
        extract_dataset(sources, cohort, store, Settings(), REGISTRY)
    messages = " ".join(str(warning.message) for warning in caught)
    assert f"{JUN}: {B}" in messages
    assert f"{JUN} lote 02: {B}" in messages
    missing_df = (
        store.cells()
        .filter(f"periodo = '{JUN}'")
        .select("municipios_faltantes", "municipios_faltantes_snapshot")
    )
    assert_same_rows(missing_df, [("", B), (B, B)])
