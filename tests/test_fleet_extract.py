"""Tests for the single-job fleet extract and the bitmap-based queries that plan it."""

import hashlib

from recorte.cli import main
from recorte.datasets import EMPLOYMENT_LINKS, MOVEMENTS, REGISTRY
from recorte.jobs.fleet_extract import extract_stores
from recorte.plans import queries as plans
from recorte.quality import queries as quality
from recorte.sinks.pool import FILES, PROBLEMS, Pool
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import get_executed_nodes, count_shuffled_rows
from tests.tables import (
    JAN,
    JUN,
    A,
    B,
    C,
    make_df,
    parquet_bytes,
    make_partial_rows,
    make_sources,
)

STORE_COLUMNS = "id_acervo lista_municipios lote_tamanho validacao_municipios competencia_final sobrescrever"
STORES = [
    (1, [A, B], 2, "warning", None, False),
    (2, [A, B], 1, "strict", None, False),
    (3, [A], 1, "off", "1999", True),
    (4, [B], 1, "off", None, False),
    (5, ["12"], 1, None, None, False),
]


def run_fleet_extract(spark, pool: Pool, age: int):
    sources = make_sources(
        spark,
        rais_vinculos=make_partial_rows(
            "ano id_municipio idade",
            (2020, A, age),
            (2020, B, 1),
            (2021, A, 2),
            (2021, C, 3),
        ),
        rais_estabelecimentos=[{"ano": 2020, "id_municipio": C}],
        caged_movimentacao=[{"ano": 2023, "mes": 1, "id_municipio": A}],
        cnpj_estabelecimentos=make_partial_rows(
            "data id_municipio cnpj_basico", (JAN, A, "1"), (JUN, B, "2")
        ),
        cnpj_simples=[{"cnpj_basico": "1"}] * 2,
    )
    existing_files = [
        {
            "id_acervo": 1,
            "arquivo": f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote01_2021.parquet",
        }
    ]
    stores_df = make_df(spark, "acervos", make_partial_rows(STORE_COLUMNS, *STORES))
    return extract_stores(
        sources, stores_df, make_df(spark, "arquivos", existing_files), pool
    )


def test_fleet_extract_matches_standalone_outcomes_and_stores_shared_records_once(
    spark, tmp_path
):
    pool = Pool(spark, str(tmp_path))
    results_by_cell = {
        row[:4]: row[4:] for row in run_fleet_extract(spark, pool, 30).collect()
    }
    assert {
        cell: result
        for cell, result in results_by_cell.items()
        if result[0] != "not_reached"
    } == {
        (1, "vinculos", 1, "2020"): ("written", 2, ""),
        (1, "estabelecimentos", 1, "2020"): ("written", 0, f"{A}|{B}"),
        (1, "movimentacao", 1, "2023-01"): ("written", 1, B),
        (1, "snapshot", 1, str(JAN)): ("written", 2, B),
        (1, "snapshot", 1, str(JUN)): ("written", 1, A),
        (2, "vinculos", 1, "2020"): ("written", 1, ""),
        (2, "vinculos", 1, "2021"): ("written", 1, ""),
        (2, "vinculos", 2, "2020"): ("written", 1, ""),
        (2, "vinculos", 2, "2021"): ("failed", None, None),
        (3, "vinculos", 1, "2020"): ("written", 1, ""),
        (3, "vinculos", 1, "2021"): ("written", 1, ""),
        (3, "estabelecimentos", 1, "2020"): ("written", 0, ""),
        (4, "vinculos", 1, "2020"): ("written", 1, ""),
        (4, "vinculos", 1, "2021"): ("written", 0, ""),
        (4, "estabelecimentos", 1, "2020"): ("written", 0, ""),
        (4, "movimentacao", 1, "2023-01"): ("written", 0, ""),
        (4, "snapshot", 1, str(JAN)): ("failed", None, None),
    }
    assert len(results_by_cell) == 17 + 8 + 2 + 1
    expected_problems = [
        (2, "missing_municipalities", f"RAIS vinculos 2021 lote 02: {B}"),
        (3, "no_period", "Novo CAGED"),
    ]
    expected_problems += [(4, "empty_snapshot", f"CNPJ {JAN}"), (5, "bad_code", "12")]
    assert_same_rows(pool.log(PROBLEMS).drop("execucao"), expected_problems)
    files = pool.log(FILES).collect()
    assert sum(file.linhas for file in files) == 3 + 1 + 3
    assert all(
        hashlib.sha256((tmp_path / file.arquivo).read_bytes()).hexdigest()
        == file.sha256
        for file in files
    )
    assert_same_rows(
        pool.read(1, MOVEMENTS).select("id_municipio", "regime_caged"),
        [(A, "novo_caged")],
    )
    assert_same_rows(
        pool.read(1, REGISTRY, 1, str(JAN)).select("cnpj_basico", "opcao_mei"),
        [("1", None)] * 2,
    )
    assert pool.read(2, EMPLOYMENT_LINKS, 2, "2021").collect() == []

    rewritten_df = run_fleet_extract(spark, pool, 31).filter("outcome = 'written'")
    assert_same_rows(
        rewritten_df.select("id_acervo", "linhas"), [(3, 1), (3, 1), (3, 0)]
    )
    assert_same_rows(
        pool.read(3, EMPLOYMENT_LINKS).select("periodo", "idade"),
        [("2020", 31), ("2021", 2)],
    )
    assert_same_rows(
        pool.read(2, EMPLOYMENT_LINKS, period="2020").select("lote", "idade"),
        [(1, 30), (2, 1)],
    )


def test_logged_cells_are_returned_without_an_extra_join(
    spark, tmp_path, session_option
):
    session_option("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        count_shuffled_rows(
            run_fleet_extract(spark, Pool(spark, str(tmp_path)), 30), "id_acervo"
        )
        == []
    )


def test_cli_runs_fleet_extract_for_stores_in_directory(spark, lake, tmp_path, capsys):
    store_dir = tmp_path / "stores/7"
    (store_dir / EMPLOYMENT_LINKS.folder).mkdir(parents=True)
    (store_dir / "municipios.csv").write_text(f"id_municipio\n{A}\n")
    (
        store_dir / EMPLOYMENT_LINKS.folder / "rais_vinculos_lote01_2020.parquet"
    ).write_bytes(parquet_bytes(ano=[2020]))
    _, sources_dir = lake(
        rais_vinculos=make_partial_rows("ano id_municipio", (2020, A), (2021, A))
    )
    assert main(["fleet", str(store_dir.parent), sources_dir, f"{tmp_path}/pool"]) == 0
    assert_same_rows(
        Pool(spark, f"{tmp_path}/pool").read(7, EMPLOYMENT_LINKS).select("ano", "lote"),
        [(2021, 1)],
    )
    assert (
        main(["estimate", "rais", "--root", str(store_dir), "--sources", sources_dir])
        == 0
    )
    assert "row_groups" in capsys.readouterr().out


def test_multi_word_bitmaps_avoid_a_row_per_municipality_and_period(lake):
    codes = [str(3_500_000 + i) for i in range(30)]
    months = [
        (1990 + offset // 12, 1 + offset % 12, offset) for offset in range(150)
    ] + [(12_000, 1, 1)]
    rows = [
        (year, month, code)
        for year, month, offset in months
        for code in codes
        if (offset + int(code)) % 31
    ]
    bounds = [
        (None, None),
        ("1995-02", "1995-03"),
        ("1992", "2000-05"),
        ("1", "1990-02"),
    ]
    stores = [(store_id, codes, 7, *bounds[store_id % 4]) for store_id in range(40)]
    spark, lake_dir = lake(
        caged_movimentacao=make_partial_rows("ano mes id_municipio", *rows),
        acervos=make_partial_rows(
            "id_acervo lista_municipios lote_tamanho competencia_inicial competencia_final",
            *stores,
        ),
    )
    assert_matches_sql(spark, plans.coverage_gate, lake_dir)
    join_nodes = [
        node
        for node in get_executed_nodes(plans.coverage_gate(spark, lake_dir))
        if "Join" in node.nodeName()
    ]
    assert (
        max(node.longMetric("numOutputRows").value() for node in join_nodes)
        <= 40 * 30 * 3
    )
    four_digit_year_rows = make_partial_rows(
        "ano mes id_municipio", *(row for row in rows if row[0] < 10_000)
    )
    spark, lake_dir = lake(
        caged_movimentacao=four_digit_year_rows, municipios=enumerate([*codes, A])
    )
    assert_matches_sql(spark, quality.missing_municipalities, lake_dir)
