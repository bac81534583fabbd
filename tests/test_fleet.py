"""Tests for multi-store jobs. The corrupt files and truncated manifest lines are synthetic."""

import hashlib
import json
import os
from decimal import Decimal

import pyarrow as pa
import pytest

from recorte import workspace
from recorte.datasets import EMPLOYMENT_LINKS, MOVEMENTS
from recorte.operators.inventory import INDEX_REPORT, MISNAMED_REPORT
from recorte.sinks.reports import read_report
from recorte.sinks.versioned import VersionedTable
from recorte.sources import files as disk
from recorte.stores import gathering, queries
from recorte.stores.consolidation import Consolidation
from recorte.stores.contents import misplaced_records
from recorte.stores.manifests import audit_files, import_manifests, parse_entries
from recorte.stores.rebatching import Rebatching
from recorte.stores.validation import (
    find_invalid_files,
    compute_store_verdicts,
    find_out_of_range_batches,
    validate_fleet,
)
from tests.comparison import assert_same_rows, sorted_rows
from tests.fleet_by_hand import ReferenceFleet
from tests.tables import A, B, C, D, make_df, utc_timestamp, parquet_bytes

VALID_PARQUET = parquet_bytes(id_municipio=[A], ano=[2020])
EMPTY_DIGEST = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def links_path(batch: int = 1, year: int = 2020) -> str:
    return f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote{batch:02d}_{year}.parquet"


def file(
    store_id: int, path: str, content: bytes = VALID_PARQUET, day: int = 1
) -> tuple:
    return store_id, path, utc_timestamp(f"2025-01-{day:02d}"), content


def make_manifest_line(
    path: str = "a.parquet",
    time: str = "2025-01-01T00:00:00+00:00",
    digest: str = "a" * 64,
    rest: str = "",
):
    return f"{time},CNPJ,snapshot,01,2023-01-14,{path},7,{digest},{rest}"


@pytest.fixture(scope="module")
def by_hand(large_tables):
    return ReferenceFleet(large_tables)


@pytest.mark.parametrize(
    "name",
    [
        "store_verdict",
        "validate_and_index",
        "file_footer_stats",
        "store_file_faults",
        "empty_file_gate",
        "store_schema_drift",
        "stored_codes",
        "misplaced_records",
        "consolidate_stores",
        "rebatch_stores",
    ],
)
def test_query_matches_reference_implementation(spark, large_tables, by_hand, name):
    expected = list(getattr(by_hand, name)())
    assert expected
    assert_same_rows(getattr(queries, name)(spark, large_tables), expected)


def test_stores_fail_independently_and_reports_include_only_late_stage_failures(
    spark, tmp_path
):
    stores_df = make_df(
        spark,
        "acervos",
        [{"id_acervo": n, "lista_municipios": [A] if n else []} for n in range(5)],
    )
    misnamed_path = f"{EMPLOYMENT_LINKS.folder}/copy.parquet"
    rows = [
        file(0, links_path(0)),
        file(1, links_path(), b""),
        file(1, misnamed_path),
        file(2, links_path(0)),
    ]
    rows += [
        file(2, misnamed_path),
        file(3, misnamed_path, b""),
        file(9, links_path(9)),
        file(9, links_path(8), b""),
    ]
    files_df = make_df(spark, "arquivos", rows)
    assert_same_rows(
        validate_fleet(stores_df, files_df, str(tmp_path)).verdicts,
        [
            (0, "bad_settings", None, False),
            (1, "unreadable_file", links_path(), False),
            (2, "batch_range", "0", True),
            (3, "misnamed", "1", True),
            (4, "ok", "0", True),
        ],
    )
    assert_same_rows(
        read_report(spark, str(tmp_path), INDEX_REPORT).select("id_acervo"), [("2",)]
    )
    assert_same_rows(
        read_report(spark, str(tmp_path), MISNAMED_REPORT),
        [("2", misnamed_path), ("3", misnamed_path)],
    )
    unconfigured_faults_df = (
        find_invalid_files(stores_df, files_df)
        .filter("id_acervo IN (0, 9)")
        .select("id_acervo", "fault")
    )
    assert_same_rows(unconfigured_faults_df, [(9, "unreadable")])
    assert_same_rows(find_out_of_range_batches(stores_df, files_df), [(2, 0)])


def test_records_without_key_columns_are_misplaced(spark):
    stores_df = make_df(spark, "acervos", [{"id_acervo": 1, "lista_municipios": [A]}])
    rows = [
        file(
            1,
            links_path(1, 2020),
            parquet_bytes(id_municipio=[int(A), int(B), None], ano=[2020, 2020, 2019]),
        ),
        file(1, links_path(1, 2021), parquet_bytes(other=[1, 2])),
        file(1, links_path(1, 2022), parquet_bytes(id_municipio=[A], ano=[2022])),
    ]
    misplaced_df = misplaced_records(stores_df, make_df(spark, "arquivos", rows))
    assert_same_rows(
        misplaced_df,
        [(1, links_path(1, 2020), 3, 2, 1), (1, links_path(1, 2021), 2, 2, 2)],
    )


def test_consolidation_merges_schemas_and_quarantines_invalid_data(spark, tmp_path):
    old_parquet = parquet_bytes(
        id_municipio=[int(A), int(B), int(B)],
        pay=[1, 2, 2],
        cep=["x", "y", "y"],
        note=[[1], [2], [2]],
    )
    new_parquet = parquet_bytes(
        id_municipio=[A, None],
        pay=[1.5, 9.0],
        cep=pa.nulls(2),
        note=["n", "m"],
        arquivo=[7, 8],
    )
    corrupt_parquet = VALID_PARQUET[:4] + b"\xff" * 20 + VALID_PARQUET[24:]
    rows = [
        file(2, links_path(), old_parquet),
        file(1, links_path(), new_parquet, day=2),
        file(3, links_path(), corrupt_parquet, day=3),
    ]
    consolidation = Consolidation(spark, str(tmp_path))
    for _ in range(2):
        consolidation.merge(make_df(spark, "arquivos", rows))
        merged_df = consolidation.tables[EMPLOYMENT_LINKS].read()
        assert_same_rows(
            merged_df.select(
                "periodo",
                "id_acervo",
                "id_municipio",
                "pay",
                "cep",
                "note",
                "arquivo_origem",
            ),
            [
                ("2020", 1, A, 1.5, None, "n", 7),
                *[("2020", 2, B, 2.0, "y", "[2]", None)] * 2,
            ],
        )
    assert consolidation.tables[MOVEMENTS].read().isEmpty()
    assert_same_rows(consolidation.unreadable_files.read().select("id_acervo"), [(3,)])
    (rejected_row,) = consolidation.rejected_records.read().collect()
    assert (rejected_row.id_acervo, json.loads(rejected_row.record)) == (
        1,
        {"pay": 9.0, "note": "m", "arquivo_origem": 8},
    )


def test_consolidation_is_lossless_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    large_decimal = Decimal("12345678901234567.89")
    high_scale_decimal = Decimal("0.12345")
    first_parquet = parquet_bytes(
        id_municipio=[A],
        money=[large_decimal],
        whole=[2**62],
        count=[2**53 + 1],
        rate=[high_scale_decimal],
    )
    second_parquet = parquet_bytes(
        id_municipio=[B],
        money=[high_scale_decimal],
        whole=[high_scale_decimal],
        count=[0.5],
        rate=[0.25],
    )
    consolidation = Consolidation(spark, str(tmp_path))
    consolidation.merge(
        make_df(
            spark,
            "arquivos",
            [
                file(1, links_path(), first_parquet),
                file(2, links_path(), second_parquet),
            ],
        )
    )
    assert_same_rows(
        consolidation.tables[EMPLOYMENT_LINKS]
        .read()
        .select("id_municipio", "money", "whole", "count", "rate"),
        [
            (A, large_decimal, 2**62, str(2**53 + 1), "0.12345"),
            (B, high_scale_decimal, high_scale_decimal, "0.5", "0.25"),
        ],
    )


def test_rebatching_routes_records_by_key_and_quarantines_invalid_data(spark, tmp_path):
    stores_df = make_df(
        spark,
        "acervos",
        [{"id_acervo": 1, "lista_municipios": [C, B, A], "lote_tamanho": 2}],
    )
    old_parquet = parquet_bytes(
        id_municipio=[int(A), int(B), int(B), int(A)],
        ano=[2020, 2020, 2020, 2019],
        lote=list("wxyz"),
    )
    new_parquet = parquet_bytes(
        id_municipio=[A, D, None, A],
        ano=[2020, 2020, 2020, None],
        pay=[1.5, 2.0, 3.0, 4.0],
    )
    rows = [
        file(1, links_path(1), old_parquet),
        file(1, links_path(2), new_parquet, day=2),
        file(1, links_path(3), b"cut off"),
    ]
    rebatching = Rebatching(spark, str(tmp_path))
    rebatching.move(
        stores_df, make_df(spark, "arquivos", [*rows, file(9, links_path())])
    )

    assert_same_rows(
        rebatching.tables[EMPLOYMENT_LINKS]
        .read()
        .select("periodo", "lote", "id_municipio", "lote_origem", "pay"),
        [
            ("2020", 1, B, "x", None),
            ("2020", 1, B, "y", None),
            ("2019", 2, A, "z", None),
            ("2020", 2, A, None, 1.5),
        ],
    )
    cells_df = rebatching.cells(stores_df).drop("id_acervo", "tipo")
    assert_same_rows(
        cells_df, [(1, "2020", 2, 0, C), (2, "2019", 1, 1, ""), (2, "2020", 1, 0, "")]
    )
    rejected_pay_by_reason = {
        row.reason: json.loads(row.record)["pay"]
        for row in rebatching.rejected_records.read().collect()
    }
    assert rejected_pay_by_reason == {
        "not_in_cohort": 2.0,
        "no_code": 3.0,
        "no_period": 4.0,
    }
    assert_same_rows(
        rebatching.unreadable_files.read(),
        [(1, links_path(3), "vinculos", "unreadable")],
    )


def test_manifest_lines_are_parsed_rejected_or_skipped(spark, tmp_path):
    valid_lines = [
        make_manifest_line("x\\y.parquet", "2025-01-01T03:00:00.25+03:00"),
        make_manifest_line(time="2025-01-01T00:00", rest=f"{A},{A}|{B}"),
    ]
    malformed_lines = [
        make_manifest_line()[:40],
        make_manifest_line() + make_manifest_line(),
        make_manifest_line(digest="A" * 64),
        make_manifest_line(rest=",,"),
        " ",
    ]
    lines = [*valid_lines, *malformed_lines, "", "timestamp_utc,base,tipo"]
    lines_df = make_df(
        spark, "manifesto", [(1, n, text) for n, text in enumerate(lines)]
    )
    imported_df = import_manifests(lines_df, str(tmp_path))
    assert_same_rows(
        imported_df.select(
            "timestamp_utc",
            "lote",
            "arquivo",
            "municipios_faltantes",
            "municipios_faltantes_snapshot",
        ),
        [
            (utc_timestamp("2025-01-01T00:00:00.25"), 1, "x/y.parquet", "", None),
            (None, 1, "a.parquet", A, f"{A}|{B}"),
        ],
    )
    rejected_df = VersionedTable(spark, f"{tmp_path}/rejected_lines").read()
    assert sorted_rows(rejected_df) == [
        (1, n, text) for n, text in enumerate(malformed_lines, len(valid_lines))
    ]


def test_audit_selects_latest_entry_by_line_number_not_timestamp(spark):
    lines = [
        make_manifest_line(time="2030-01-01T00:00:00Z"),
        make_manifest_line(digest=EMPTY_DIGEST),
        make_manifest_line("b.tmp"),
        make_manifest_line("c"),
    ]
    entries_df = parse_entries(
        make_df(spark, "manifesto", [(1, n, text) for n, text in enumerate(lines)])
    )
    files_df = make_df(
        spark,
        "arquivos",
        [file(1, path, b"") for path in ("a.parquet", "b.tmp", "d.parquet", "e.txt")],
    )
    assert_same_rows(
        audit_files(entries_df, files_df).select("arquivo", "status"),
        [
            ("a.parquet", "ok"),
            ("b.tmp", "changed"),
            ("c", "lost"),
            ("d.parquet", "unlogged"),
        ],
    )


def test_loads_files_manifests_and_settings_from_stores_on_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(disk, "READ_BYTES", 20)
    config = {
        "arquivo_municipios": "lista.csv",
        "lote_tamanho": 1,
        "sobrescrever": True,
    }
    content_by_path = {
        "7/config.json": json.dumps(config, indent=2).encode("utf-8-sig"),
        "7/lista.csv": f'nome,id_municipio\r\n"a, b",{A}\r\nc, {B}\r\n'.encode(
            "utf-8-sig"
        ),
        f"7/{links_path(2)}": VALID_PARQUET,
        f"7/{gathering.MANIFEST_FILE}": f"timestamp_utc,base\r\n\r\n{make_manifest_line()}\r\n".encode(),
        "bahia/municipios.csv": f"id_municipio\n{A}\n".encode(),
        f"bahia/{EMPLOYMENT_LINKS.folder}/_empty.parquet": b"",
        "stray.txt": b"",
    }
    for path, content in content_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (0, utc_timestamp("2025-01-01").timestamp()))
    files_df = gathering.gather_files(spark, str(tmp_path))
    expected_metadata = {
        path: (len(content), hashlib.sha256(content).hexdigest())
        for path, content in content_by_path.items()
    }
    assert_same_rows(
        files_df.selectExpr(
            "concat(pasta, '/', arquivo)", "modificado_em", "tamanho_bytes", "sha256"
        ),
        [
            (path, utc_timestamp("2025-01-01"), *expected_metadata[path])
            for path in content_by_path
            if "/" in path
        ],
    )
    assert_same_rows(
        gathering.manifest_lines(files_df),
        [(7, 1, "timestamp_utc,base"), (7, 2, ""), (7, 3, make_manifest_line())],
    )
    stores_df = gathering.read_store_settings(files_df)
    settings_df = stores_df.select("lista_municipios", "lote_tamanho", "sobrescrever")
    assert_same_rows(settings_df, [([A, f" {B}"], 1, True), ([A], None, None)])
    assert_same_rows(
        compute_store_verdicts(stores_df, files_df).select("verdict"),
        [("ok",), ("misnamed",)],
    )
