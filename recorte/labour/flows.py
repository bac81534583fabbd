"""Admission and separation statistics from monthly job movements."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    concat,
    count_if,
    desc,
    inline,
    left,
    lit,
    right,
    row_number,
    when,
)

from recorte.frames import all_not_null
from recorte.functions.codes import (
    ACTIVITY_DIGITS,
    OCCUPATION_DIGITS,
    positive_amount_or_null,
    is_activity_code,
    is_admission,
    is_occupation_code,
    is_separation,
    net_jobs,
    is_admission_or_separation,
)
from recorte.functions.periods import is_calendar_month, month_number


def monthly_job_balance(movements: DataFrame) -> DataFrame:
    """Return monthly admissions, separations and net jobs per municipality, with YTD and rolling 12-month net totals."""
    month_window = Window.partitionBy("id_municipio").orderBy(month_number())
    return (
        movements.filter(
            all_not_null("id_municipio")
            & is_calendar_month()
            & is_admission_or_separation()
        )
        .groupBy("id_municipio", "ano", "mes")
        .agg(
            count_if(is_admission()).alias("admissions"),
            count_if(is_separation()).alias("separations"),
            net_jobs().alias("net"),
        )
        .repartition("id_municipio")
        .withColumn(
            "net_year_to_date",
            F.sum("net").over(Window.partitionBy("id_municipio", "ano").orderBy("mes")),
        )
        .withColumn(
            "net_12_months", F.sum("net").over(month_window.rangeBetween(-11, 0))
        )
    )


def top_occupations(movements: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` occupations by net job gain per municipality and year, with their mean hiring pay."""
    hiring_pay = when(is_admission(), positive_amount_or_null("salario_mensal"))
    rank_window = Window.partitionBy("ano", "id_municipio").orderBy(
        desc("net"), desc("admissions"), "cbo_2002"
    )
    return (
        movements.filter(
            all_not_null("ano", "id_municipio") & is_occupation_code("cbo_2002")
        )
        .groupBy("ano", "id_municipio", "cbo_2002")
        .agg(
            count_if(is_admission()).alias("admissions"),
            net_jobs().alias("net"),
            avg(hiring_pay).alias("hiring_pay"),
        )
        .filter(col("net") > 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select(
            "ano",
            "id_municipio",
            "position",
            "cbo_2002",
            "admissions",
            "net",
            "hiring_pay",
        )
    )


def frequent_jobs(
    movements: DataFrame, min_share: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Return the (activity, occupation) pairs that make up approximately `min_share` or more of a year's admissions.

    Each task shuffles one frequent-items sketch per year instead of the pairs themselves. Counts are accurate to within
    `max_error` of the year's admissions, so every pair at or above `min_share + max_error` is returned, and none below
    `min_share - max_error`.
    """
    # The sketch's error is less than 3.5 / max_items_tracked of the row count.
    max_items_tracked = math.ceil(8 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    job_key = concat("cnae_2_subclasse", "cbo_2002")
    has_valid_codes = is_activity_code("cnae_2_subclasse") & is_occupation_code(
        "cbo_2002"
    )
    return (
        movements.filter(is_admission() & all_not_null("ano") & has_valid_codes)
        .groupBy("ano")
        .agg(
            F.count("*").alias("year_admissions"),
            call_function(
                "approx_top_k", job_key, lit(top_k), lit(max_items_tracked)
            ).alias("top"),
        )
        .select("ano", "year_admissions", inline("top"))
        .filter(col("count") >= min_share * col("year_admissions"))
        .select(
            "ano",
            left("item", lit(ACTIVITY_DIGITS)).alias("cnae_2_subclasse"),
            right("item", lit(OCCUPATION_DIGITS)).alias("cbo_2002"),
            col("count").alias("admissions"),
            "year_admissions",
        )
    )
