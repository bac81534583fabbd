"""Tests for validating a single on-disk store. The corrupt files are synthetic test data."""

import hashlib

import pyarrow as pa
import pytest

from recorte.datasets import EMPLOYMENT_LINKS
from recorte.errors import StoreError
from recorte.jobs.extract import extract_dataset
from recorte.jobs.validate import validate_store, verify_cells
from recorte.operators.cohort import Cohort
from recorte.operators.inventory import INDEX_COLUMNS, INDEX_REPORT, MISNAMED_REPORT
from recorte.settings import Settings
from recorte.sinks.reports import read_report
from recorte.sinks.store import Store
from tests.comparison import assert_same_rows
from tests.tables import A, B, parquet_bytes, make_sources

VALID_PARQUET = parquet_bytes(row_group_size=2, id_municipio=[A, A, B], ano=[2020] * 3)
EMPTY_PARQUET = parquet_bytes(id_municipio=pa.array([], pa.string()))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture(scope="module")
def cohort(spark):
    return Cohort.from_codes(spark, [A, B], 1)


@pytest.fixture
def put(tmp_path):
    def write_file(name: str, content: bytes = VALID_PARQUET) -> None:
        path = tmp_path / "dados/processado" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    return write_file


def test_files_are_indexed_by_dataset_then_name(spark, store, cohort, put):
    for name in (
        "cnpj/cnpj_lote01_2023-01-14.parquet",
        "caged/novo_caged_lote02_2023_13.parquet",
        "rais/vinculos/rais_vinculos_lote01_2020.parquet",
        "rais/vinculos/rais_estabelecimentos_lote02_2021.parquet",
        "caged/novo_caged_lote01_2023_01.parquet.tmp",
        "caged/antigo/anything.parquet",
    ):
        put(name)
    index_df = validate_store(store, cohort)
    assert_same_rows(
        index_df.select("position", "tipo", "lote", "ano", "mes", "snapshot"),
        [
            (1, "vinculos", 2, 2021, None, None),
            (2, "vinculos", 1, 2020, None, None),
            (3, "movimentacao", 2, 2023, 13, None),
            (4, "snapshot", 1, None, None, "2023-01-14"),
        ],
    )
    file_stats_df = index_df.select(
        "tamanho_bytes", "linhas", "row_groups", "colunas", "sha256"
    ).distinct()
    assert_same_rows(
        file_stats_df,
        [(len(VALID_PARQUET), 3, 2, 2, hashlib.sha256(VALID_PARQUET).hexdigest())],
    )
    report_df = read_report(spark, store.control_folder, INDEX_REPORT)
    assert [row.lote for row in report_df.collect()] == ["2", "1", "2", "1"]


def test_empty_store_passes_validation_and_preserves_csv_log(
    spark, store, cohort, tmp_path
):
    log_path = tmp_path / "dados/controle/manifesto_execucoes.csv"
    log_path.parent.mkdir(parents=True)
    log_path.write_text("timestamp_utc,base\n")
    assert validate_store(store, cohort).isEmpty()
    assert log_path.read_text() == "timestamp_utc,base\n"
    assert (
        read_report(spark, store.control_folder, INDEX_REPORT).columns == INDEX_COLUMNS
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (EMPTY_PARQUET, "has no rows"),
        (b"", "not a Parquet file"),
        (VALID_PARQUET[:-3], "not a Parquet file"),
    ],
    ids=["no rows", "no bytes", "cut off"],
)
def test_empty_or_corrupt_file_fails_before_reports_are_written(
    store, cohort, put, tmp_path, content, message
):
    put("cnpj/cnpj_lote09_2023-01-14.parquet", content)
    with pytest.raises(StoreError, match=message):
        validate_store(store, cohort)
    assert not (tmp_path / "dados/controle").exists()


def test_unexpected_batches_fail_after_reports_and_before_misnamed_files(
    spark, store, cohort, put
):
    for name in (
        "cnpj_lote10_2023-01-14",
        "cnpj_lote03_2023-01-14",
        "cnpj_lote03_2023-06-10",
    ):
        put(f"cnpj/{name}.parquet")
    misnamed_files = ["_copy.parquet", ".hidden.parquet", 'cópia, "final".parquet']
    for name in misnamed_files:
        put(f"cnpj/{name}", b"")
    with pytest.raises(
        StoreError, match=r"batches 1 to 2, but the store also holds 3\|10"
    ):
        validate_store(store, cohort)
    report_df = read_report(spark, store.control_folder, MISNAMED_REPORT)
    assert_same_rows(
        report_df, [(f"dados/processado/cnpj/{name}",) for name in misnamed_files]
    )
    with pytest.raises(StoreError, match=r"3 file\(s\) are misnamed"):
        validate_store(store, Cohort.from_codes(spark, range(1_000_000, 1_000_010), 1))


def test_only_active_files_are_indexed_and_tampering_is_detected(
    spark, store, cohort, tmp_path
):
    rows = [{"ano": year, "id_municipio": A} for year in (2020, 2021, 2022)]
    for _ in range(2):
        run_id = extract_dataset(
            make_sources(spark, rais_vinculos=rows),
            cohort,
            store,
            Settings(overwrite=True),
            EMPLOYMENT_LINKS,
        )
    modified_file, deleted_file, _ = sorted(
        tmp_path.rglob(f"execucao={run_id}/*/*/*.parquet")
    )
    modified_file.write_bytes(VALID_PARQUET)
    deleted_file.unlink()
    cells_df = verify_cells(store, validate_store(store, cohort)).select(
        "periodo", "linhas", "verified"
    )
    assert_same_rows(
        cells_df, [("2020", 3, False), ("2021", 0, False), ("2022", 1, True)]
    )
