"""Fit a yearly earnings regression on schooling, age, sex and hours."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, log
from pyspark.sql.pandas.types import from_arrow_schema

from recorte.functions.codes import MAN, WOMAN
from recorte.labour.pay import filter_paid_jobs

REGRESSORS = ["schooling", "age", "age_squared", "woman", "log_hours"]
ESTIMATE_COLUMNS = ["intercept", *REGRESSORS, "r_squared"]
FIT_SCHEMA = pa.schema(
    {"ano": pa.int32(), "links": pa.int64()}
    | dict.fromkeys(ESTIMATE_COLUMNS, pa.float64())
)
MIN_LINKS = 30
# Floating-point tolerances: the relative standard deviation below which a variable is treated as constant, and the
# correlation matrix eigenvalue below which the regressors are treated as collinear.
CONSTANT, COLLINEAR = 1e-13, 1e-10


def fit_pay_regression(links: DataFrame) -> DataFrame:
    """Fit an OLS regression of log pay on an intercept and `REGRESSORS` per year, returning coefficients and R-squared.

    A single pass aggregates each year to the means and covariances of its variables, and the fit uses only those
    statistics. Years with too few employment links, constant pay or collinear regressors are omitted.
    """
    age = col("idade")
    schooling = col("grau_instrucao")
    hours = col("quantidade_horas_contratadas")
    is_valid = (
        age.between(16, 90)
        & schooling.between(1, 11)
        & col("sexo").isin(MAN, WOMAN)
        & (hours > 0)
    )
    names = [*REGRESSORS, "log_pay"]
    values = [schooling, age, age * age, col("sexo") == WOMAN, log(hours), log("pay")]
    covariances = itertools.starmap(
        covar_pop, itertools.combinations_with_replacement(names, 2)
    )
    return (
        filter_paid_jobs(links, "ano")
        .where(is_valid)
        .select(
            "ano",
            *(
                value.cast("double").alias(name)
                for name, value in zip(names, values, strict=True)
            )
        )
        .groupBy("ano")
        .agg(
            count("*").alias("links"),
            array(*map(avg, names)).alias("means"),
            array(*covariances).alias("covariances"),
        )
        .where(col("links") >= MIN_LINKS)
        .mapInArrow(_solve_years, from_arrow_schema(FIT_SCHEMA))
    )


def _solve_years(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = (
            _solve_normal_equations(**year_stats) for year_stats in batch.to_pylist()
        )
        yield pa.RecordBatch.from_pylist([fit for fit in fits if fit], FIT_SCHEMA)


def _solve_normal_equations(
    ano: int, links: int, means: list[float], covariances: list[float]
) -> dict | None:
    """Solve the normal equations on the correlation scale, where age and its square are well conditioned."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = covariances
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(np.diag(covariance))
    if (stddev <= CONSTANT * np.abs(means)).any():
        return None
    correlation = covariance / np.outer(stddev, stddev)
    corr_xx = correlation[:-1, :-1]
    corr_xy = correlation[:-1, -1]
    if np.linalg.eigvalsh(corr_xx)[0] < COLLINEAR:
        return None
    standardized_slopes = np.linalg.solve(corr_xx, corr_xy)
    slopes = standardized_slopes * stddev[-1] / stddev[:-1]
    estimates = [
        means[-1] - slopes @ means[:-1],
        *slopes,
        standardized_slopes @ corr_xy,
    ]
    return {"ano": ano, "links": links} | dict(
        zip(ESTIMATE_COLUMNS, estimates, strict=True)
    )
