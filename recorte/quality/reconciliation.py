"""Reconciliation of the labour sources against each other and against their earlier releases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_add,
    try_divide,
    when,
)

from recorte.frames import union_all
from recorte.functions.codes import (
    is_admission,
    is_separation,
    is_year_end_job,
    net_jobs,
)
from recorte.functions.periods import is_calendar_month, month_number, utc_month_number
from recorte.workspace import materialize

MUNICIPALITY_YEAR_KEY = ["ano", "id_municipio"]


def summarize_late_revisions(movements: DataFrame) -> DataFrame:
    """Compute row counts and net jobs per month and load `delay` (in calendar months).

    Also returns the cumulative net jobs and the cumulative share of rows loaded at each delay.
    """
    delay = (utc_month_number("carregado_em") - month_number()).alias("delay")
    month_window = Window.partitionBy("ano", "mes")
    cumulative_window = month_window.orderBy("delay")
    return (
        movements.filter(is_calendar_month() & col("carregado_em").isNotNull())
        .groupBy("ano", "mes", delay)
        .agg(count("*").alias("linhas"), net_jobs().alias("net"))
        .withColumn("net_known", F.sum("net").over(cumulative_window))
        .withColumn(
            "share_known",
            F.sum("linhas").over(cumulative_window)
            / F.sum("linhas").over(month_window),
        )
    )


def reconcile_annual_sources(links: DataFrame, employers: DataFrame) -> DataFrame:
    """Compare recorded year-end employment links with employer-declared totals per year and municipality."""
    recorded_counts = links.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
        count_if(is_year_end_job()).alias("active_links")
    )
    declared_counts = employers.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
        coalesce(F.sum("quantidade_vinculos_ativos"), lit(0)).alias("declared_links")
    )
    difference = col("active_links") - col("declared_links")
    status = (
        when(col("declared_links").isNull(), "links_only")
        .when(col("active_links").isNull(), "establishments_only")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    joined = recorded_counts.join(
        declared_counts, MUNICIPALITY_YEAR_KEY, "full"
    ).dropna(subset=MUNICIPALITY_YEAR_KEY)
    return joined.withColumns({"difference": difference, "status": status})


def reconcile_stock_and_flows(links: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute turnover and the annual stock change not explained by monthly flows, per year and municipality.

    A year is included only if it has movements, and both it and the previous year have employment links.
    """
    stocks = materialize(
        links.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
            count_if(is_year_end_job()).alias("stock_after")
        )
    )
    prior_stocks = stocks.withColumn("ano", try_add("ano", lit(1))).withColumnRenamed(
        "stock_after", "stock_before"
    )
    flows = movements.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
        count_if(is_admission()).alias("admissions"),
        count_if(is_separation()).alias("separations"),
    )
    measure_cols = ["stock_before", "stock_after", "admissions", "separations"]
    stock_before, stock_after, admissions, separations = map(col, measure_cols)
    totals = materialize(
        union_all([prior_stocks, stocks, flows])
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    eligible_years = (
        totals.groupBy("ano")
        .agg(least(*map(count, measure_cols)).alias("least"))
        .filter(col("least") > 0)
    )
    return (
        totals.join(eligible_years, "ano", "left_semi")
        .fillna(0, measure_cols)
        .filter(col("id_municipio").isNotNull() & (greatest(*measure_cols) > 0))
        .withColumn(
            "unexplained", stock_after - stock_before - admissions + separations
        )
        .withColumn(
            "turnover",
            try_divide(
                least(admissions, separations), (stock_before + stock_after) / 2
            ),
        )
    )
