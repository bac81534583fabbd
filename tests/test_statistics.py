"""Tests for statistics that cannot be expressed in SQL, and edge cases the test tables are unlikely to contain."""

import bisect
import datetime
import itertools
import math
from collections import Counter

import pytest

from recorte.labour import flows, pay
from recorte.labour import queries as labour
from recorte.registry import demography, ownership
from recorte.registry import queries as registry
from recorte.registry.activities import compute_activity_cooccurrence
from recorte.registry.current import upsert_establishments
from recorte.registry.history import CompanyHistory
from recorte.sinks.versioned import VersionedTable
from recorte.sources.tables import Sources
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.graphs_by_hand import reference_page_rank
from tests.tables import DEC, JAN, JUN, A, B, C, D, make_df


def test_gini_matches_pairwise_definition(spark):
    wages = {A: [1320.1] * 7 + [1e-3, 1320.2, 900.0, 5e7], B: [0.1] * 3, C: [5.0]}
    rows = [
        {
            "ano": 2020,
            "id_municipio": code,
            "vinculo_ativo_3112": 1,
            "valor_remuneracao_media": amount,
        }
        for code, amounts in wages.items()
        for amount in [*amounts, None, 0.0, math.nan, math.inf]
    ]
    result = {
        row.id_municipio: row
        for row in pay.pay_inequality(make_df(spark, "rais_vinculos", rows)).collect()
    }
    abs_diff_sum = sum(abs(x - y) for x, y in itertools.product(wages[A], repeat=2))
    assert result[A].gini == pytest.approx(abs_diff_sum / (2 * 11 * sum(wages[A])))
    assert (result[A].jobs, result[A].p10, result[A].p50, result[A].p90) == (
        11,
        900.0,
        1320.1,
        1320.2,
    )
    assert result[B].gini == result[C].gini == 0


def test_approx_quantiles_are_within_rank_error(spark, rough_tables):
    statement = """SELECT ano, sigla_uf, list_sort(list(valor_remuneracao_media)) FROM rais_vinculos
        WHERE vinculo_ativo_3112 = 1 AND ano IS NOT NULL AND sigla_uf IS NOT NULL
            AND isfinite(valor_remuneracao_media) AND valor_remuneracao_media > 0
        GROUP BY GROUPING SETS ((ano, sigla_uf), (ano))"""
    wages_by_group = {
        (year, state): wages
        for year, state, wages in sorted_rows(run_sql(statement, rough_tables))
    }
    result = sorted_rows(labour.approx_pay_quantiles(spark, rough_tables))
    assert {row[:3] for row in result} == {
        (*group, len(wages)) for group, wages in wages_by_group.items()
    }
    for year, state, jobs, *estimates in result:
        for quantile, estimate in zip(pay.QUANTILES.values(), estimates, strict=True):
            assert (
                bisect.bisect_left(wages_by_group[year, state], estimate)
                <= (quantile + 0.001) * jobs + 1
            )
            assert (
                bisect.bisect_right(wages_by_group[year, state], estimate)
                >= (quantile - 0.001) * jobs - 1
            )


def test_frequent_jobs_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    # Of 300,000 admissions, three jobs account for 10%, 0.4% and just under 0.2%; all other jobs are unique.
    occupation_expr = "CASE WHEN id % 10 = 0 THEN 0 WHEN id % 250 = 1 THEN 10 WHEN id % 510 = 3 THEN 20 ELSE id END"
    movements = spark.range(300_000, numPartitions=4).selectExpr(
        "2023 AS ano",
        "1 AS saldo_movimentacao",
        "'0111301' AS cnae_2_subclasse",
        f"lpad({occupation_expr}, 6, '0') AS cbo_2002",
    )
    result = {row.cbo_2002: row for row in flows.frequent_jobs(movements).collect()}
    admissions = {code: row.admissions for code, row in result.items()}
    assert admissions == pytest.approx({"000000": 30_000, "000010": 1_200}, abs=300)
    assert {(row.cnae_2_subclasse, row.year_admissions) for row in result.values()} == {
        ("0111301", 300_000)
    }


def test_approx_distinct_companies_is_within_tolerance_at_every_cube_level(
    spark, large_tables
):
    statement = """SELECT data, sigla_uf, count(*), count(DISTINCT cnpj_basico) FROM cnpj_estabelecimentos
        WHERE situacao_cadastral = '2' AND data IS NOT NULL AND sigla_uf IS NOT NULL AND cnpj_basico IS NOT NULL
        GROUP BY CUBE (data, sigla_uf)"""
    estimated = sorted_rows(registry.approx_distinct_companies(spark, large_tables))
    exact = sorted_rows(run_sql(statement, large_tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03, abs=2
    )


def test_stratified_link_sample_is_representative(spark, large_tables):
    source = sorted_rows(Sources(spark, large_tables).links)
    sample = labour.stratified_link_sample(spark, large_tables).collect()
    assert Counter(row[:-1] for row in sample) <= Counter(source)
    stratum_sizes = Counter(row[:2] for row in source)
    assert Counter(row[:2] for row in sample) == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(source))
    estimated_active = sum(row.weight for row in sample if row.vinculo_ativo_3112 == 1)
    assert abs(estimated_active - sum(row[4] == 1 for row in source)) / len(
        source
    ) < 2.5 / math.sqrt(len(sample))


def make_establishment(cnpj: str, **overrides) -> dict:
    return {
        "data": DEC,
        "cnpj": cnpj,
        "cnpj_basico": cnpj[:1],
        "situacao_cadastral": "2",
    } | overrides


def test_pagerank_links_distinct_active_branches_to_lowest_headquarters_code(spark):
    def make_row(cnpj, role, municipality, **overrides):
        return make_establishment(
            cnpj,
            identificador_matriz_filial=role,
            id_municipio=municipality,
            **overrides,
        )

    rows = [
        make_row("x1", "1", B),
        make_row("x1", "1", A),
        make_row("x2", "2", B),
        make_row("x2", "2", B),
        make_row("x3", "2", B),
    ]
    rows += [
        make_row("x4", "2", A),
        make_row("y1", "1", C),
        make_row("y2", "2", B),
        make_row("z2", "2", D),
        make_row("y3", "2", None),
    ]
    rows += [
        make_row("y4", "2", A, situacao_cadastral="8"),
        make_row("y5", "2", A, data=JAN),
    ]
    scores = reference_page_rank(4, [(1, 0, 2), (1, 2, 1)])
    expected = [((A, B, C, D)[node], score) for node, score in scores]
    assert_same_rows(
        ownership.compute_municipality_pagerank(
            make_df(spark, "cnpj_estabelecimentos", rows)
        ),
        expected,
    )


def test_pagerank_matches_reference_on_national_graph(spark, large_tables):
    statement = """WITH used AS (
            SELECT *, identificador_matriz_filial AS role FROM cnpj_estabelecimentos
            WHERE data = '2024-12-14' AND situacao_cadastral = '2' AND cnpj || cnpj_basico || id_municipio IS NOT NULL
        )
        SELECT id_municipio, seat, count(DISTINCT cnpj) FILTER (role = '2' AND seat <> id_municipio)
        FROM (SELECT *, min(id_municipio) FILTER (role = '1') OVER (PARTITION BY cnpj_basico) AS seat FROM used)
        GROUP BY ALL"""
    branch_counts = sorted_rows(run_sql(statement, large_tables))
    codes = sorted({code for code, _, _ in branch_counts})
    edges = [
        (codes.index(code), codes.index(hq_code), num_branches)
        for code, hq_code, num_branches in branch_counts
        if num_branches
    ]
    expected = [
        (codes[node], score) for node, score in reference_page_rank(len(codes), edges)
    ]
    assert_same_rows(registry.municipal_command_rank(spark, large_tables), expected)


def test_business_groups_ignore_widely_shared_contacts_and_never_match_email_to_phone(
    spark,
):
    # The contact details are synthetic.
    rows = [
        make_establishment("a", email=" Dono@loja.example"),
        make_establishment("b1", email="dono@loja.example\xa0"),
    ]
    rows += [
        make_establishment("b2", telefone="(00) 12-3"),
        make_establishment("c", telefone="00123"),
    ]
    rows += [make_establishment("d", email="00123")]
    rows += [
        make_establishment(company, email="contador@escritorio.example")
        for company in "defghijklmn"
    ]
    groups = ownership.find_business_groups(
        make_df(spark, "cnpj_estabelecimentos", rows)
    )
    assert_same_rows(groups, [(company, "a", 3) for company in "abc"])


def test_cooccurrence_does_not_truncate_long_activity_lists(spark):
    codes = [f"{number:07d}" for number in range(150)]
    rows = [
        make_establishment("a", cnae_fiscal_secundaria=" ,".join(part))
        for part in (codes[:99], codes[60:])
    ]
    rows += [
        make_establishment(
            "b",
            cnae_fiscal_principal=codes[0],
            cnae_fiscal_secundaria=",,".join(codes[1:]),
        )
    ]
    rows += [
        make_establishment("c", cnae_fiscal_principal="9999999"),
        make_establishment("d", cnae_fiscal_secundaria="12"),
    ]
    pairs = compute_activity_cooccurrence(make_df(spark, "cnpj_estabelecimentos", rows))
    assert_same_rows(
        pairs, [(*pair, 2, 1.5) for pair in itertools.combinations(codes, 2)]
    )


def test_survival_curve_ends_at_exactly_zero(spark):
    def make_row(cnpj, opened_on, closed_on=None):
        closure_fields = (
            {"situacao_cadastral": "8", "data_situacao_cadastral": closed_on}
            if closed_on
            else {}
        )
        return make_establishment(
            cnpj,
            cnae_fiscal_principal="4711301",
            data_inicio_atividade=opened_on,
            **closure_fields,
        )

    rows = [make_row("a", JAN, JUN), make_row("b", DEC), make_row("c", JAN, DEC)]
    rows += [
        make_row("backwards", JUN, JAN),
        make_row("filler", datetime.date(1900, 1, 1)),
    ]
    curve = sorted_rows(
        demography.survival(make_df(spark, "cnpj_estabelecimentos", rows))
    )
    assert curve == [("47", 0, 3, 1, pytest.approx(2 / 3)), ("47", 1, 1, 1, 0.0)]


def test_history_merge_adds_versions_and_is_idempotent(spark, tmp_path):
    def make_snapshot(snapshot_date, **capital_by_company):
        pairs = [
            (key, value)
            for key, values in capital_by_company.items()
            for value in values
        ]
        rows = [
            {"data": snapshot_date, "cnpj_basico": key, "capital_social": value}
            for key, value in pairs
        ]
        return make_df(spark, "cnpj_empresas", rows)

    snapshots = [
        make_snapshot(JAN, back=[1.0], odd=[math.nan, 5.0], absent=[None]),
        make_snapshot(JUN, back=[2.0, None], odd=[math.nan]),
        make_snapshot(DEC, back=[1.0], absent=[None], new=[3.0]),
    ]
    history = CompanyHistory(spark, str(tmp_path))
    for snapshot in [*snapshots, snapshots[2], snapshots[1]]:
        history.merge(snapshot)
    assert_same_rows(
        history.versions().select(
            "cnpj_basico", "version", "valid_from", "valid_to", "capital_social"
        ),
        [
            ("absent", 1, JAN, None, None),
            ("back", 1, JAN, JUN, 1.0),
            ("back", 2, JUN, DEC, 2.0),
            ("back", 3, DEC, None, 1.0),
            ("new", 1, DEC, None, 3.0),
            ("odd", 1, JAN, None, math.nan),
        ],
    )


@pytest.mark.parametrize("order", [(JAN, JUN, DEC, DEC), (DEC, JAN, JUN)])
def test_upsert_result_is_independent_of_snapshot_order(spark, tmp_path, order):
    rows = [
        make_establishment("a", data=JAN, id_municipio=C),
        make_establishment("a", data=DEC),
        make_establishment("b", data=JUN),
    ]
    rows += [
        make_establishment(
            "b",
            data=JUN,
            situacao_cadastral="1",
            data_situacao_cadastral=JAN,
            id_municipio=A,
        )
    ]
    table = VersionedTable(spark, str(tmp_path))
    for snapshot_date in order:
        upsert_establishments(
            table,
            make_df(
                spark,
                "cnpj_estabelecimentos",
                [row for row in rows if row["data"] == snapshot_date],
            ),
        )
    assert_same_rows(
        table.read(),
        [("a", None, "2", None, None, JAN, DEC), ("b", A, "1", JAN, None, JUN, JUN)],
    )
