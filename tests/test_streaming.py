"""Tests for the streaming jobs, with a restart after each micro-batch and crashes injected around commits."""

import itertools
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from recorte.datasets import REGISTRY
from recorte.errors import SettingsError, StoreError
from recorte.jobs.validate import validate_store, verify_cells
from recorte.operators.cohort import Cohort
from recorte.sinks import versioned
from recorte.sinks.store import Store
from recorte.streaming.job import read_file_stream
from recorte.streaming.movements import EmploymentBalance, LoadSessions, MovementExtract
from recorte.streaming.registry import RegistryEnrichment, StatusChanges
from recorte.streaming.stores import FileIndex, ManifestState
from tests.comparison import assert_same_rows
from tests.tables import (
    DEC,
    JAN,
    JUN,
    A,
    B,
    make_df,
    utc_timestamp,
    parquet_bytes,
    make_sources,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes rows to the landing directory and processes them with a new job instance.

    If `crash` is "before" or "after", a first attempt is made to fail before or after its commit.
    """
    input_ids = itertools.count()
    original_publish = versioned.publish_text

    def ingest_rows(job_factory, table: str, rows, crash: str | None = None):
        def failing_publish(*args):
            if crash == "after":
                original_publish(*args)
            raise ConnectionError("made-up crash")

        def create_job():
            return job_factory(
                read_file_stream(spark, str(tmp_path / "landing"), input_df.schema),
                str(tmp_path / "job"),
            )

        input_df = make_df(spark, table, rows)
        input_df.write.parquet(str(tmp_path / "landing" / str(next(input_ids))))
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(versioned, "publish_text", failing_publish)
                create_job().catch_up()
        job = create_job()
        job.catch_up()
        return job

    return ingest_rows


def make_movement(year=2024, month=5, sign=1, **overrides) -> dict:
    return {
        "ano": year,
        "mes": month,
        "sigla_uf": "XA",
        "id_municipio": A,
        "saldo_movimentacao": sign,
    } | overrides


def test_movements_are_appended_exactly_once_including_late_data(spark, deliver):
    ingest = partial(
        deliver,
        partial(MovementExtract, cohort=Cohort.from_codes(spark, [B, A], 1)),
        "caged_movimentacao",
    )
    ingest(
        [
            make_movement(),
            make_movement(),
            make_movement(month=None),
            make_movement(id_municipio=f"{A} "),
        ],
        crash="before",
    )
    job = ingest([make_movement(2001, 1)], crash="after")
    result_df = job.result().select("periodo", "lote", "regime_caged")
    assert_same_rows(
        result_df,
        [(month, 2, "novo_caged") for month in ("2024-05", "2024-05", "2001-01")],
    )


def test_streamed_store_passes_validation_and_rejects_different_cohort(spark, deliver):
    cohort = Cohort.from_codes(spark, [A])
    ingest = partial(
        deliver, partial(MovementExtract, cohort=cohort), "caged_movimentacao"
    )
    assert ingest([make_movement(id_municipio=B)]).freshness().isEmpty()
    ingest([make_movement()])
    store = Store(spark, ingest([make_movement(), make_movement(month=6)]).folder)
    verified_df = verify_cells(store, validate_store(store, cohort)).select(
        "periodo", "linhas", "verified"
    )
    assert_same_rows(verified_df, [("2024-05", 2, True), ("2024-06", 1, True)])

    for codes, expected_error in ([B, A], StoreError), (["12"], SettingsError):
        with pytest.raises(expected_error):
            deliver(
                partial(MovementExtract, cohort=Cohort.from_codes(spark, codes)),
                "caged_movimentacao",
                [],
            )


@pytest.mark.parametrize("crash", ["before", "after"])
def test_late_movement_updates_its_event_month_exactly_once(deliver, crash):
    ingest = partial(deliver, EmploymentBalance, "caged_movimentacao")
    ingest(
        [
            make_movement(2020, 1),
            make_movement(cnae_2_subclasse="4711301"),
            make_movement(sign=0),
            make_movement(month=13),
        ]
    )
    ingest(
        [make_movement(2020, 1, -1, indicador_fora_prazo=1), make_movement(2020, 2)],
        crash=crash,
    )
    expected = [
        (2020, 1, "XA", "unknown", 2, 1, 1, 2),
        (2020, 2, "XA", "unknown", 1, 0, 1, 1),
        (2024, 5, "XA", "47", 1, 0, 1, 1),
    ]
    assert_same_rows(ingest([make_movement(2020, 1)]).result(), expected)


def test_state_partition_count_ignores_session_shuffle_partitions(
    spark, deliver, session_option, tmp_path
):
    session_option("spark.sql.shuffle.partitions", 5_000)
    deliver(EmploymentBalance, "caged_movimentacao", [make_movement()])
    assert (
        len(list(tmp_path.glob("job/progress/state/0/[0-9]*")))
        == EmploymentBalance.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_gap_of_exactly_one_hour_extends_session_across_micro_batches(deliver):
    times = [
        utc_timestamp(f"2024-06-25T{time}")
        for time in ("06:30", "07:30", "08:00", "08:59", "09:59:00.000001")
    ]
    ingest = partial(deliver, LoadSessions, "caged_movimentacao")
    ingest([make_movement(carregado_em=times[0]), make_movement()])
    later_rows = [
        make_movement(2023, month, carregado_em=time)
        for month, time in zip((2, 1, 3, None), times[1:], strict=True)
    ]
    expected = [
        ("XA", times[0], times[3], 4, "2023-01", "2024-05"),
        ("XA", times[4], times[4], 1, None, None),
    ]
    assert_same_rows(ingest(later_rows).result(), expected)


def test_status_changes_are_detected_across_micro_batches_and_snapshot_gaps(deliver):
    def make_snapshot(snapshot_date, **statuses_by_cnpj):
        pairs = [
            (cnpj, status)
            for cnpj, statuses in statuses_by_cnpj.items()
            for status in statuses
        ]
        return [
            {"data": snapshot_date, "cnpj": cnpj, "situacao_cadastral": status}
            for cnpj, status in pairs
        ]

    ingest = partial(deliver, StatusChanges, "cnpj_estabelecimentos")
    assert (
        ingest(make_snapshot(JAN, back="2", absent="2", steady="28")).result().isEmpty()
    )
    ingest(make_snapshot(JUN, back="23", steady="8", absent=[None]), crash="after")
    job = ingest(make_snapshot(DEC, back="2", absent="8", new="2"), crash="before")
    expected = [
        ("back", JUN, JAN, "2", "3"),
        ("back", DEC, JUN, "3", "2"),
        ("absent", DEC, JAN, "2", "8"),
    ]
    assert_same_rows(job.result(), expected)


def test_establishments_are_enriched_as_of_their_snapshot(spark, deliver):
    static_sources = make_sources(
        spark,
        cnpj_empresas=[{"data": JAN, "cnpj_basico": "1", "porte": "3"}],
        cnpj_simples=[{"cnpj_basico": "1", "opcao_simples": 1}] * 2,
    )
    cohort = Cohort.from_codes(spark, [A])
    job_factory = partial(
        RegistryEnrichment,
        cohort=cohort,
        companies=static_sources.companies,
        tax_regimes=static_sources.tax_regimes,
    )
    row = {"cnpj": "11", "cnpj_basico": "1", "id_municipio": A}
    deliver(
        job_factory,
        "cnpj_estabelecimentos",
        [row | {"data": JUN}, row, row | {"data": JAN, "id_municipio": B}],
    )
    job = deliver(
        job_factory, "cnpj_estabelecimentos", [row | {"data": JAN}], crash="after"
    )
    assert_same_rows(
        job.composition(), [(JAN, A, "3", 1, 2, 1), (JUN, A, None, 1, 2, 1)]
    )


def test_out_of_order_manifest_line_only_increments_count(deliver):
    # The log lines are synthetic test data.
    def make_log_line(line_number: int, path: str):
        return (
            1,
            line_number,
            f",CNPJ,snapshot,1,2023-01-14,{path},{line_number}0,{str(line_number) * 64},",
        )

    ingest = partial(deliver, partial(ManifestState, max_layers=2), "manifesto")
    (first_layer,) = (
        ingest([make_log_line(5, "a/b"), make_log_line(1, "c"), (1, 9, "torn")])
        .table.latest()
        .folders
    )
    job = ingest([make_log_line(2, "a\\b"), make_log_line(3, "c")], crash="after")
    assert_same_rows(
        job.result(), [(1, "a/b", 5, 50, "5" * 64, 2), (1, "c", 3, 30, "3" * 64, 2)]
    )
    assert first_layer in job.table.latest().folders

    job = ingest([make_log_line(4, "c")], crash="before")
    assert_same_rows(
        job.table.read(), [(1, "a/b", 5, 50, "5" * 64, 2), (1, "c", 4, 40, "4" * 64, 3)]
    )


def test_invalid_files_are_rejected_without_stopping_the_stream(deliver):
    def make_file_row(name: str, content: bytes):
        return 1, f"{REGISTRY.folder}/{name}", utc_timestamp("2025-01-01"), content

    valid_parquet = parquet_bytes(id_municipio=[A, B])
    ingest = partial(deliver, FileIndex, "arquivos")
    ingest(
        [
            make_file_row("cnpj_lote01_2023-01-14.parquet", b""),
            make_file_row("copy.parquet", valid_parquet),
            make_file_row("notes.txt", valid_parquet),
        ]
    )
    job = ingest(
        [make_file_row("cnpj_lote02_2023-01-14.parquet", valid_parquet)], crash="after"
    )
    assert_same_rows(job.index().select("lote", "linhas", "colunas"), [(2, 2, 1)])
    assert_same_rows(job.rejects().select("reason"), [("unreadable",), ("misnamed",)])
    assert_same_rows(job.totals(), [(1, "snapshot", 1, 2, 2, len(valid_parquet))])
