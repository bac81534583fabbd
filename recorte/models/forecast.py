"""Forecast each division's monthly admissions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    cos,
    count,
    exp,
    explode,
    get,
    lit,
    sin,
    sort_array,
    try_divide,
    when,
)

from recorte.frames import all_not_null
from recorte.functions.codes import division, is_admission
from recorte.functions.periods import is_calendar_month, month_number, year_and_month
from recorte.workspace import materialize

# Half-life, in months, of the exponential weights used to estimate a division's level.
LEVEL_HALF_LIFE = 18
# Pseudo-counts, in admissions, that shrink the seasonal factors towards 1. They only matter when counts are low.
MONTH_PRIOR = 50
WAVE_PRIOR = 12
DIVISION_MONTH_PRIOR = 150


def forecast_admissions(movements: DataFrame, horizon: int = 6) -> DataFrame:
    """Hold out the latest `horizon` months, forecast them from the earlier ones, and return forecasts with actuals.

    A forecast is the product of four factors, each fitted to the residuals of the previous ones: a calendar month
    effect shared by all divisions, and the division's own annual harmonic, calendar month effect and recent level.
    A month with no admissions in any division is treated as missing, not zero.
    """
    counts = materialize(
        movements.filter(is_admission() & is_calendar_month())
        .groupBy(
            division("cnae_2_subclasse").alias("division"),
            month_number().alias("month"),
        )
        .agg(count("*").alias("actual"))
        .filter(all_not_null("division"))
    )
    months_desc = counts.agg(sort_array(collect_set("month"), asc=False)).scalar()
    series = (
        counts.groupBy("division")
        .agg(F.min("month").alias("since"))
        .withColumn("months", months_desc)
        .withColumn("last_known", get("months", horizon))
        .filter(col("since") <= col("last_known"))
        .select("division", "last_known", explode("months").alias("month"))
        .join(counts, ["division", "month"], "left")
        .fillna(0, "actual")
        .select("*", *year_and_month(col("month")))
    )
    is_train = col("month") <= col("last_known")
    actual = col("actual")
    fitted = col("forecast")

    def train_sum(value: Column, *keys: str) -> Column:
        return coalesce(
            F.sum(when(is_train, value)).over(Window.partitionBy(*keys)), lit(0.0)
        )

    def smoothed_ratio(prior: int, *keys: str) -> Column:
        return (train_sum(actual, *keys) + prior) / (train_sum(fitted, *keys) + prior)

    def fourier_term(basis: Column) -> Column:
        return (
            2
            * basis
            * train_sum((actual - fitted) * basis, "division")
            / (train_sum(fitted, "division") + WAVE_PRIOR)
        )

    angle = col("mes") * (2 * math.pi / 12)
    decay = F.pow(0.5, (col("last_known") - col("month")) / LEVEL_HALF_LIFE)
    level = try_divide(
        train_sum(actual * decay, "division"), train_sum(fitted * decay, "division")
    )
    return (
        series.withColumn(
            "forecast", train_sum(actual, "division") / train_sum(lit(1), "division")
        )
        .withColumn("forecast", fitted * smoothed_ratio(MONTH_PRIOR, "mes"))
        .withColumn(
            "forecast",
            fitted * exp(fourier_term(sin(angle)) + fourier_term(cos(angle))),
        )
        .withColumn("forecast", fitted * smoothed_ratio(0, "division"))
        .withColumn(
            "forecast", fitted * smoothed_ratio(DIVISION_MONTH_PRIOR, "division", "mes")
        )
        .withColumn("forecast", fitted * coalesce(level, lit(1.0)))
        .filter(~is_train)
        .select("division", "ano", "mes", "actual", "forecast")
    )
