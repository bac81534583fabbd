"""Impute pay that employers did not declare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    substring,
    when,
)

from recorte.functions.codes import (
    MAN,
    WOMAN,
    positive_amount_or_null,
    division,
    is_occupation_code,
)
from recorte.functions.text import full_match
from recorte.models.ridge import fit_ridge

PAY_COLUMN = "valor_remuneracao_media"
RIDGE_PENALTY = 5.0
TYPICAL_AGE, FULL_TIME_HOURS = 35, 44
# Log pay is clipped to plus or minus this value so that exp() returns a finite, positive double.
MAX_LOG_PAY = 700.0


def _in_range_or_default(col_name: str, low: int, high: int, default: int) -> Column:
    return when(col(col_name).between(low, high), col(col_name)).otherwise(default)


def _numeric_features(target_year: int | None) -> dict[str, Column]:
    scaled_age = (
        _in_range_or_default("idade", 10, 100, TYPICAL_AGE) - TYPICAL_AGE
    ) / 10
    return {
        "years": col("ano").cast("double") - lit(target_year),
        "age": scaled_age,
        "age_squared": scaled_age * scaled_age,
        "hours": log(
            _in_range_or_default(
                "quantidade_horas_contratadas", 1, 100, FULL_TIME_HOURS
            )
            / FULL_TIME_HOURS
        ),
        "tenure": log1p(_in_range_or_default("tempo_emprego", 0, 1200, 0)),
    }


def _categorical_features() -> dict[str, Column]:
    """Return low-cardinality categorical features, with null and invalid values mapped to a fallback level."""
    features = {
        "schooling": _in_range_or_default("grau_instrucao", 1, 11, 0).cast("string"),
        "sex": when(col("sexo").isin(MAN, WOMAN), col("sexo")),
        "state": when(full_match("sigla_uf", "[A-Z]{2}"), col("sigla_uf")),
        "division": division("cnae_2_subclasse"),
        "occupation": when(is_occupation_code("cbo_2002"), substring("cbo_2002", 1, 1)),
    }
    return {name: coalesce(feature, lit("other")) for name, feature in features.items()}


def impute_pay(links: DataFrame) -> DataFrame:
    """Return the latest year's employment links with `predicted_pay`, `filled_pay` and an `imputed` flag.

    `filled_pay` falls back to the prediction where no positive pay was declared. Log pay is modelled by ridge
    regression on worker and job features and a yearly trend. Only earlier years are used for training, so the latest
    year's declared pay is a valid holdout set. The result is empty if no earlier year has declared pay.
    """
    latest_year = links.agg(F.max("ano")).first()[0]
    pay = positive_amount_or_null(PAY_COLUMN)
    train_df = links.filter((col("ano") < latest_year) & pay.isNotNull())
    log_pay = fit_ridge(
        train_df,
        log(pay),
        _numeric_features(latest_year),
        _categorical_features(),
        RIDGE_PENALTY,
    )
    if log_pay is None:
        links, log_pay = links.limit(0), lit(0.0)
    return (
        links.filter(col("ano") == latest_year)
        .withColumn(
            "predicted_pay",
            exp(least(greatest(log_pay, lit(-MAX_LOG_PAY)), lit(MAX_LOG_PAY))),
        )
        .withColumns(
            {"imputed": pay.isNull(), "filled_pay": coalesce(pay, "predicted_pay")}
        )
    )
