"""Tests for the models: holdout accuracy, absence of data leakage, and degenerate inputs."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from recorte.models.closure import predict_closure_risk
from recorte.models.clusters import cluster_municipalities
from recorte.models.earnings import fit_pay_regression
from recorte.models.forecast import forecast_admissions
from recorte.models.imputation import PAY_COLUMN, impute_pay
from recorte.models.ridge import fit_ridge
from recorte.models.seasonal import seasonally_adjusted_balance
from recorte.models.trade_names import predict_divisions_from_names
from recorte.sources.tables import Sources
from tests.comparison import assert_same_rows, run_sql
from tests.tables import DEC, JAN, JUN, A, B, C, make_df, make_sources


def make_worker_rows(year: int, count: int, **overrides) -> list[dict]:
    rng = random.Random(year)
    return [
        {
            "ano": year,
            "vinculo_ativo_3112": 1,
            PAY_COLUMN: rng.uniform(900, 9000),
            "idade": rng.randint(16, 90),
            "grau_instrucao": rng.randint(1, 11),
            "sexo": rng.choice("12"),
            "quantidade_horas_contratadas": rng.choice([20, 30, 44]),
        }
        | overrides
        for _ in range(count)
    ]


def test_pay_regression_matches_least_squares_and_skips_degenerate_years(spark):
    valid_rows = make_worker_rows(2020, 200)
    invalid_rows = (
        make_worker_rows(2020, 5, idade=15)
        + make_worker_rows(2020, 5, sexo="9")
        + make_worker_rows(2020, 5, **{PAY_COLUMN: math.nan})
    )
    too_few = make_worker_rows(2021, 29)
    constant_pay = make_worker_rows(2022, 99, **{PAY_COLUMN: 1320.1})
    one_sex = make_worker_rows(2023, 99, sexo="2")
    two_ages = make_worker_rows(2024, 50, idade=30) + make_worker_rows(
        2024, 49, idade=41
    )
    rows = valid_rows + invalid_rows + too_few + constant_pay + one_sex + two_ages
    valid_pdf = pd.DataFrame(valid_rows)
    log_hours = np.log(valid_pdf.quantidade_horas_contratadas)
    log_pay = np.log(valid_pdf[PAY_COLUMN].to_numpy())
    design_matrix = np.column_stack(
        [
            np.ones(200),
            valid_pdf.grau_instrucao,
            valid_pdf.idade,
            valid_pdf.idade**2,
            valid_pdf.sexo == "2",
            log_hours,
        ]
    )
    coefficients, (residual_sum_of_squares,), *_ = np.linalg.lstsq(
        design_matrix, log_pay
    )
    expected = (
        2020,
        200,
        *coefficients.tolist(),
        float(1 - residual_sum_of_squares / (200 * log_pay.var())),
    )
    assert_same_rows(
        fit_pay_regression(make_df(spark, "rais_vinculos", rows).repartition(7)),
        [expected],
    )


def test_ridge_regression_solves_the_penalised_normal_equations(spark):
    rng = random.Random(3)
    rows = [
        (rng.random(), rng.choice("ab"), rng.choice("abc"), rng.gauss())
        for _ in range(60)
    ]
    design_matrix = np.array(
        [
            (1, x, u == "a", u == "b", v == "a", v == "b", v == "c")
            for x, u, v, _ in rows
        ]
    )
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag([0, *[2] * 6]),
        design_matrix.T @ [row[3] for row in rows],
    )
    df = make_df(spark, "x double, u string, v string, y double", rows)
    prediction = fit_ridge(
        df, col("y"), {"x": col("x")}, {"u": col("u"), "v": col("v")}, penalty=2
    )
    assert [row[0] for row in df.select(prediction).collect()] == pytest.approx(
        design_matrix @ weights
    )


def test_pay_imputation_explains_holdout_variance_without_target_leakage(spark, tables):
    links_df = Sources(spark, tables).links
    result = impute_pay(links_df).toArrow().to_pandas()
    observed = result[~result.imputed]
    assert len(result) == links_df.where("ano = 2024").count()
    assert (
        np.mean(np.log(observed.predicted_pay / observed[PAY_COLUMN]) ** 2)
        < 0.55 * np.log(observed[PAY_COLUMN]).var()
    )
    assert (
        result.filled_pay
        == result.predicted_pay.where(result.imputed, result[PAY_COLUMN])
    ).all()
    masked_df = links_df.withColumn(
        PAY_COLUMN, when(col("ano") < 2024, col(PAY_COLUMN))
    )
    assert_same_rows(
        impute_pay(masked_df).select("predicted_pay"),
        [(value,) for value in result.predicted_pay],
    )


def test_pay_imputation_handles_invalid_features_but_requires_training_data(spark):
    edge_case_rows = [
        {"ano": 2024},
        {
            "ano": 2024,
            "idade": 2**31 - 1,
            "tempo_emprego": math.nan,
            "sexo": "?",
            PAY_COLUMN: math.inf,
        },
    ]
    result = impute_pay(
        make_df(spark, "rais_vinculos", make_worker_rows(2023, 1) + edge_case_rows)
    ).collect()
    assert [(row.imputed, 900 < row.filled_pay < 9000) for row in result] == [
        (True, True)
    ] * 2
    assert impute_pay(make_df(spark, "rais_vinculos", edge_case_rows)).isEmpty()


def test_closure_risk_ranks_closed_establishments_higher(spark, large_tables):
    sources = Sources(spark, large_tables)
    result = predict_closure_risk(
        sources.establishments, sources.companies, sources.tax_regimes
    ).toArrow()
    query = """SELECT cnpj, bool_and(situacao_cadastral IS DISTINCT FROM '2') FILTER (data = '2024-12-14')
        FROM cnpj_estabelecimentos WHERE cnpj IS NOT NULL
        GROUP BY cnpj HAVING bool_or(data = '2024-05-18' AND situacao_cadastral = '2')"""
    assert_same_rows(result.select(["cnpj", "stopped"]), run_sql(query, large_tables))
    labelled = result.drop_null().to_pandas()
    num_positives = labelled.stopped.sum()
    num_negatives = (~labelled.stopped).sum()
    roc_auc = (
        labelled.risk.rank()[labelled.stopped].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc > 0.68
    assert labelled.risk.mean() == pytest.approx(labelled.stopped.mean(), rel=0.2)


def test_closure_risk_does_not_leak_data_after_cutoff(spark, rough_tables):
    sources = Sources(spark, rough_tables)
    cutoff = "2024-05-18"
    is_after_cutoff = col("data") > cutoff
    masked_status = when(~is_after_cutoff, col("situacao_cadastral"))
    establishments_df = sources.establishments.withColumn(
        "situacao_cadastral", masked_status
    )
    date_columns = [
        name for name in sources.tax_regimes.columns if name.startswith("data_")
    ]
    masked_dates = [
        when(col(name) <= cutoff, col(name)).alias(name) for name in date_columns
    ]
    tax_regimes_df = sources.tax_regimes.select("cnpj_basico", *masked_dates)
    full_risk_df = predict_closure_risk(
        sources.establishments, sources.companies, sources.tax_regimes
    )
    masked_risk_df = predict_closure_risk(
        establishments_df, sources.companies.where(~is_after_cutoff), tax_regimes_df
    )
    assert_same_rows(
        full_risk_df.select("cnpj", "risk"), masked_risk_df.select("cnpj", "risk")
    )


@pytest.mark.parametrize(
    ("days", "expected"), [((JAN, JUN), []), ((JAN, JUN, DEC), [("a", 1 / 3, False)])]
)
def test_closure_risk_with_insufficient_training_data(spark, days, expected):
    rows = [{"data": day, "cnpj": "a", "situacao_cadastral": "2"} for day in days]
    sources = make_sources(spark, cnpj_estabelecimentos=rows)
    assert_same_rows(
        predict_closure_risk(
            sources.establishments, sources.companies, sources.tax_regimes
        ),
        expected,
    )


def test_clusters_are_compact_and_centroid_distances_are_correct(spark, large_tables):
    result = (
        cluster_municipalities(Sources(spark, large_tables).links).toArrow().to_pandas()
    )
    result = result.set_index("id_municipio").sort_index()
    query = """SELECT id_municipio, left(cnae_2_subclasse, 2) AS division, count(*) AS jobs FROM rais_vinculos
        WHERE vinculo_ativo_3112 = 1 AND id_municipio IS NOT NULL AND regexp_full_match(cnae_2_subclasse, '[0-9]{7}')
        GROUP BY ALL"""
    job_counts = (
        run_sql(query, large_tables)
        .to_pandas()
        .pivot_table("jobs", "id_municipio", "division", fill_value=0)
    )
    job_counts = job_counts[job_counts.sum(axis=1) >= 20]
    assert result.jobs.to_dict() == job_counts.sum(axis=1).to_dict()
    assert list(result.cluster.unique()) == [1, 2, 3, 4, 5, 6]
    profiles = job_counts.div(job_counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result.cluster) > 0.99
    assert (result.distance**2).sum() < 0.6 * ((profiles - profiles.mean()) ** 2).sum(
        axis=1
    ).sum()


@pytest.mark.parametrize("collapsed", [False, True])
def test_few_distinct_profiles_get_own_clusters_even_if_k_means_leaves_one_empty(
    spark, monkeypatch, collapsed
):
    if collapsed:
        monkeypatch.setattr(
            "recorte.models.clusters._k_means",
            lambda points_df, _: points_df.withColumn("group", lit(0)),
        )
    jobs_by_municipality = {
        C: {"01": 20},
        B: {"01": 10, "02": 10},
        A: {"01": 40},
        "small": {"03": 19},
    }
    rows = [
        {
            "id_municipio": code,
            "vinculo_ativo_3112": 1,
            "cnae_2_subclasse": f"{division}00000",
        }
        for code, jobs_by_division in jobs_by_municipality.items()
        for division, job_count in jobs_by_division.items()
        for _ in range(job_count)
    ]
    expected = [(A, 40, 1, 0.0), (B, 20, 2, 0.0), (C, 20, 1, 0.0)]
    assert_same_rows(
        cluster_municipalities(make_df(spark, "rais_vinculos", rows)), expected
    )


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, tables):
    movements_df = Sources(spark, tables).movements
    result = forecast_admissions(movements_df).toArrow()
    query = """SELECT left(cnae_2_subclasse, 2) AS division, ano * 100 + mes AS month, count(*) AS admissions
        FROM caged_movimentacao
        WHERE saldo_movimentacao = 1 AND month IS NOT NULL AND regexp_full_match(cnae_2_subclasse, '[0-9]{7}')
        GROUP BY ALL"""
    counts = (
        run_sql(query, tables)
        .to_pandas()
        .pivot_table("admissions", "division", "month", fill_value=0)
    )
    train = counts.iloc[:, :-6]
    holdout = counts.iloc[:, -6:]
    holdout_rows = [
        (division, month // 100, month % 100, int(n))
        for (division, month), n in holdout.stack().items()
    ]
    assert_same_rows(result.drop_columns("forecast"), holdout_rows)
    absolute_error = np.abs(np.subtract(result["forecast"], result["actual"])).sum()
    assert (
        absolute_error
        < 0.8 * holdout.sub(train.mean(axis=1), axis=0).abs().to_numpy().sum()
    )
    doubled_holdout_df = movements_df.union(
        movements_df.where("ano = 2024 AND mes > 6")
    )
    assert_same_rows(
        forecast_admissions(doubled_holdout_df).drop("actual"),
        result.drop_columns("actual"),
    )


def test_trade_name_classifier_predicts_division_of_holdout_companies(
    spark, large_tables
):
    result = predict_divisions_from_names(
        Sources(spark, large_tables).establishments
    ).toArrow()
    query = """SELECT cnpj,
            (min(cnae_fiscal_principal) FILTER (regexp_full_match(cnae_fiscal_principal, '[0-9]{7}')))[:2] AS declared
        FROM cnpj_estabelecimentos
        WHERE data = '2024-12-14' AND cnpj IS NOT NULL AND regexp_matches(nome_fantasia, '[^\\pZ\\s]')
        GROUP BY cnpj HAVING declared IS NULL OR cnpj[8] IN ('0', '5')"""
    assert_same_rows(result.drop_columns("predicted"), run_sql(query, large_tables))
    assert result["predicted"].null_count == 0
    labelled = result.drop_null().to_pandas()
    assert (labelled.predicted == labelled.declared).mean() > 0.6


def test_trade_name_classifier_is_case_insensitive_and_defaults_to_majority_division(
    spark,
):
    def make_establishment(cnpj, trade_name, activity_code=None):
        return {
            "data": DEC,
            "cnpj": cnpj,
            "nome_fantasia": trade_name,
            "cnae_fiscal_principal": activity_code,
        }

    rows = [
        make_establishment(f"1111111{n}", f"Loja {n}", "4700000")
        for n in (1, 2, 3, 4, 6, 7)
    ]
    rows += [
        make_establishment(f"2222222{n}", f"Açougue {n}{n}", "1000000")
        for n in (1, 2, 3, 4, 6)
    ]
    rows += [
        make_establishment("33333330", "\tAÇOUGUE novo ", "9900000"),
        make_establishment("4", "x " * 900 + "açougue"),
        make_establishment("5", "?!"),
    ]
    expected = [("33333330", "99", "10"), ("4", None, "10"), ("5", None, "47")]
    assert_same_rows(
        predict_divisions_from_names(
            make_df(
                spark, "cnpj_estabelecimentos", [*rows, make_establishment("6", " ")]
            )
        ),
        expected,
    )


def test_seasonal_adjustment_recovers_flat_trend_despite_seasonality_and_anomalies(
    spark,
):
    def make_month_rows(state, code, year, month):
        net = 40 + 2 * int(30 * math.cos(month * math.pi / 6))
        signs = [1] * (200 + net // 2) + [-1] * (200 - net // 2)
        base_row = {"ano": year, "mes": month, "sigla_uf": state, "id_municipio": code}
        rows = [
            base_row | {"saldo_movimentacao": sign, "salario_mensal": float(n)}
            for n, sign in enumerate(signs)
        ]
        anomaly = anomalies.get((code, year, month))
        extra_rows = [
            base_row | {"saldo_movimentacao": -1, "salario_mensal": -float(n)}
            for n in range(900)
        ]
        return {
            None: rows,
            "silent": [],
            "repeated": rows * 2,
            "swollen": rows + extra_rows,
        }[anomaly]

    anomalies = {
        (A, 2022, 3): "silent",
        (A, 2023, 7): "swollen",
        (B, 2022, 9): "repeated",
    }
    months = [
        (year, month)
        for year in range(2021, 2025)
        for month in range(1, 13)
        if (year, month) != (2021, 8)
    ]
    rows = [
        row
        for location in (("XA", A), ("XB", B))
        for period in months
        for row in make_month_rows(*location, *period)
    ]
    rows += [{"ano": 2022, "mes": 13, "id_municipio": A, "saldo_movimentacao": 1}, {}]
    result = seasonally_adjusted_balance(
        make_df(spark, "caged_movimentacao", rows)
    ).collect()
    assert len(result) == 2 * len(months)
    assert {
        (row.id_municipio, row.ano, row.mes): row.fault for row in result if row.fault
    } == anomalies
    assert max(abs(row.net - 40) for row in result if not row.fault) == 60
    assert max(abs(row.adjusted - 40) for row in result) < 2
    assert max(abs(row.trend - 40) for row in result) < 1
    assert sum(row.seasonal for row in result if row.ano == 2023) == pytest.approx(
        0, abs=1e-6
    )


def test_adjusted_national_balance_has_little_residual_seasonality(spark, large_tables):
    monthly_avg_df = (
        seasonally_adjusted_balance(Sources(spark, large_tables).movements)
        .groupBy("mes")
        .avg("net", "adjusted")
    )
    reported_std, adjusted_std = np.std(
        [row[1:] for row in monthly_avg_df.collect()], axis=0
    )
    assert adjusted_std < 0.05 * reported_std
