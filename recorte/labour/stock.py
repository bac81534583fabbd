"""Employment stock by geographic area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from recorte.frames import all_not_null
from recorte.functions.codes import positive_amount_or_null, is_year_end_job
from recorte.workspace import materialize


def employment_stock(links: DataFrame) -> DataFrame:
    """Compute year-end jobs, payroll, mean declared pay and job change at municipality, state and country level.

    The year-over-year change is null if the previous year is missing from the whole source. If it is missing only for
    an area, that area is treated as having had no jobs.
    """
    pay = positive_amount_or_null("valor_remuneracao_media")
    municipal_totals = (
        links.filter(is_year_end_job() & all_not_null("ano"))
        .groupBy("ano", "sigla_uf", "id_municipio")
        .agg(
            count("*").alias("jobs"),
            F.sum(pay).alias("payroll"),
            count(pay).alias("paid"),
        )
    )
    area_by_level = create_map(
        lit("municipality"),
        "id_municipio",
        lit("state"),
        "sigla_uf",
        lit("country"),
        lit(""),
    )
    area_totals = materialize(
        municipal_totals.select("*", explode(area_by_level).alias("level", "area"))
        .filter(all_not_null("area"))
        .groupBy("level", "area", "ano")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.sum("payroll").alias("payroll"),
            try_divide(F.sum("payroll"), F.sum("paid")).alias("mean_pay"),
        )
    )
    year = col("ano").cast("long")
    prev_year_window = (
        Window.partitionBy("level", "area").orderBy(year).rangeBetween(-1, -1)
    )
    change = col("jobs") - coalesce(F.sum("jobs").over(prev_year_window), lit(0))
    available_years = area_totals.agg(collect_set(year)).scalar()
    return area_totals.withColumn(
        "jobs_change", when(array_contains(available_years, year - 1), change)
    )


def month_end_employment(links: DataFrame) -> DataFrame:
    """Count links `hired` and `separated`, and month-end `jobs`, by year, municipality and month.

    This captures seasonal jobs that a year-end count misses. A link with no hire month started before the year, and
    the separation month is ignored for links active at year end. Links with invalid months are dropped.
    """
    hire_month = col("mes_admissao")
    active_flag = col("vinculo_ativo_3112")
    end_month = when(active_flag == 0, col("mes_desligamento"))
    first_month = coalesce(hire_month, lit(1))

    def count_by_month(month: Column) -> Column:
        return array(
            *(count_if(month == month_number) for month_number in range(1, 13))
        )

    def build_month_row(hired: Column, index: Column) -> Column:
        jobs = aggregate(
            F.slice("changes", 1, index + 1),
            col("carried"),
            lambda acc, change: acc + change,
        )
        separated = col("leavings")[index].alias("separated")
        return struct(
            (index + 1).alias("mes"),
            hired.alias("hired"),
            separated,
            jobs.alias("jobs"),
        )

    return (
        links.filter(all_not_null("ano", "id_municipio") & first_month.between(1, 12))
        .filter((active_flag == 1) | end_month.between(first_month, 12))
        .groupBy("ano", "id_municipio")
        .agg(
            count_if(hire_month.isNull()).alias("carried"),
            count_by_month(hire_month).alias("hires"),
            count_by_month(end_month).alias("leavings"),
        )
        .withColumn(
            "changes",
            zip_with("hires", "leavings", lambda hired, separated: hired - separated),
        )
        .select("ano", "id_municipio", inline(transform("hires", build_month_row)))
    )


def jobs_by_workplace(links: DataFrame) -> DataFrame:
    """Count jobs by year and municipality: declared there, sent elsewhere, received from elsewhere and worked there."""
    flows = (
        links.filter(is_year_end_job() & all_not_null("ano", "id_municipio"))
        .groupBy(
            "ano",
            "id_municipio",
            coalesce("id_municipio_trabalho", "id_municipio").alias("workplace"),
        )
        .agg(count("*").alias("jobs"))
    )
    zero = lit(0).cast("long")
    moved = when(col("workplace") != col("id_municipio"), col("jobs")).otherwise(zero)

    def build_row(
        municipality_col: str, declared: Column, sent: Column, received: Column
    ) -> Column:
        counts = [
            declared.alias("declared"),
            sent.alias("sent"),
            received.alias("received"),
        ]
        return struct(col(municipality_col).alias("id_municipio"), *counts)

    rows = array(
        build_row("id_municipio", col("jobs"), moved, zero),
        build_row("workplace", zero, zero, moved),
    )
    return (
        flows.select("ano", inline(rows))
        .groupBy("ano", "id_municipio")
        .agg(*(F.sum(name).alias(name) for name in ("declared", "sent", "received")))
        .withColumn("worked", col("declared") - col("sent") + col("received"))
    )
