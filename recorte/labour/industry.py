"""Industry structure of municipalities: specialisation, growth, concentration and complexity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    try_divide,
)

from recorte.frames import filter_latest_period, all_not_null, sum_where
from recorte.functions.codes import (
    division,
    exact_product,
    is_activity_code,
    is_year_end_job,
)
from recorte.workspace import broadcast_if_small, materialize

TOP_EMPLOYER_COUNT = 4


def jobs_by_division(links: DataFrame, *keys: str) -> DataFrame:
    """Count year-end `jobs` by `keys` and `division`, excluding rows with a null grouping key."""
    jobs = links.filter(is_year_end_job()).withColumn(
        "division", division("cnae_2_subclasse")
    )
    return (
        jobs.filter(all_not_null(*keys, "division"))
        .groupBy(*keys, "division")
        .agg(F.count("*").alias("jobs"))
    )


def _with_shares(
    jobs: DataFrame, scope_cols: Sequence[str], industry_col: str
) -> DataFrame:
    """Add each industry's share of municipal and national jobs.

    `local_share` and `national_share` are exact numerators over a common denominator.
    """
    jobs = materialize(jobs)
    national_totals = (
        jobs.groupBy(*scope_cols, industry_col)
        .agg(F.sum("jobs").alias("industry_jobs"))
        .withColumn(
            "all_jobs", F.sum("industry_jobs").over(Window.partitionBy(*scope_cols))
        )
    )
    return (
        jobs.withColumn(
            "local_jobs",
            F.sum("jobs").over(Window.partitionBy(*scope_cols, "id_municipio")),
        )
        .join(national_totals, [*scope_cols, industry_col])
        .withColumn("local_share", exact_product("jobs", "all_jobs"))
        .withColumn("national_share", exact_product("industry_jobs", "local_jobs"))
    )


def location_quotients(links: DataFrame) -> DataFrame:
    """Compute each division's municipal job share divided by its national share. Above 1 counts as specialised."""
    local_share = col("local_share")
    national_share = col("national_share")
    return _with_shares(
        jobs_by_division(links, "ano", "id_municipio"), ["ano"], "division"
    ).select(
        "ano",
        "id_municipio",
        "division",
        "jobs",
        (local_share.cast("double") / national_share.cast("double")).alias("quotient"),
        (local_share > national_share).alias("specialised"),
    )


def shift_share(links: DataFrame) -> DataFrame:
    """Compute each municipality's jobs in the first and last year, with two expected values for shift-share analysis.

    `expected_national` applies the overall national growth rate, and `expected_mix` applies each division's national
    growth rate. The three differences from start to end are the national trend, industry mix and local performance.
    """
    jobs = materialize(jobs_by_division(links, "ano", "id_municipio"))
    first_year, last_year = jobs.agg(F.min("ano"), F.max("ano")).first()
    is_first_year = col("ano") == first_year
    is_last_year = col("ano") == last_year
    local_jobs = (
        jobs.filter(is_first_year | is_last_year)
        .groupBy("id_municipio", "division")
        .agg(
            sum_where(is_first_year, "jobs").alias("start"),
            sum_where(is_last_year, "jobs").alias("end"),
        )
    )
    growth = try_divide(F.sum("end"), F.sum("start"))
    return (
        local_jobs.join(
            local_jobs.groupBy("division").agg(growth.alias("growth")), "division"
        )
        .groupBy("id_municipio")
        .agg(
            F.sum("start").alias("jobs_start"),
            F.sum("end").alias("jobs_end"),
            coalesce(F.sum(col("start") * col("growth")), lit(0.0)).alias(
                "expected_mix"
            ),
        )
        .withColumn(
            "expected_national", col("jobs_start") * local_jobs.agg(growth).scalar()
        )
        .select(
            "id_municipio",
            "jobs_start",
            "jobs_end",
            "expected_national",
            "expected_mix",
        )
    )


def employer_concentration(employers: DataFrame) -> DataFrame:
    """Compute each local industry's Herfindahl-Hirschman index and the job share of its four largest employers.

    Employers are pre-aggregated by size. A market with n jobs has fewer than sqrt(2n) distinct sizes, which bounds the
    size of each window partition.
    """
    market_keys = ["ano", "id_municipio", "division"]
    size, count = col("size"), col("count")
    size_counts = (
        employers.withColumn("division", division("cnae_2_subclasse"))
        .filter(all_not_null(*market_keys) & (col("quantidade_vinculos_ativos") > 0))
        .groupBy(
            *market_keys, col("quantidade_vinculos_ativos").cast("long").alias("size")
        )
        .count()
    )
    num_larger = (
        F.sum(count).over(Window.partitionBy(*market_keys).orderBy(desc("size")))
        - count
    )
    total_jobs = F.sum(size * count)
    return (
        size_counts.withColumn(
            "among_largest",
            greatest(least(count, TOP_EMPLOYER_COUNT - num_larger), lit(0)),
        )
        .groupBy(*market_keys)
        .agg(
            F.sum(count).alias("employers"),
            total_jobs.alias("jobs"),
            (
                F.sum(size.cast("double") * size * count)
                / (total_jobs.cast("double") * total_jobs)
            ).alias("hhi"),
            (F.sum(size * col("among_largest")) / total_jobs).alias(
                "four_largest_share"
            ),
        )
    )


def economic_complexity(links: DataFrame, reflections: int = 12) -> DataFrame:
    """Compute the diversity, mean ubiquity and complexity of each municipality in the latest year.

    Uses the method of reflections (Hidalgo and Hausmann, 2009) on a bipartite graph that connects each municipality to
    the activities whose local job share is at least the national share. Each node starts with its degree, and each
    iteration replaces that value with the mean of its neighbours' values.
    """
    municipality_col = "id_municipio"
    activity_col = "cnae_2_subclasse"
    jobs = (
        filter_latest_period(links, "ano")
        .filter(
            is_year_end_job()
            & all_not_null(municipality_col)
            & is_activity_code(activity_col)
        )
        .groupBy("ano", municipality_col, activity_col)
        .agg(F.count("*").alias("jobs"))
    )
    specialised = _with_shares(jobs, ["ano"], activity_col).filter(
        col("local_share") >= col("national_share")
    )
    edges = materialize(specialised.select(municipality_col, activity_col))
    lookup = broadcast_if_small(edges, edges.count())

    def reflect(key: str, other_key: str, n: int) -> DataFrame:
        if n == 0:
            return edges.groupBy(key).agg(F.count("*").alias("value"))
        return (
            reflect(other_key, key, n - 1)
            .join(lookup, other_key)
            .groupBy(key)
            .agg(avg("value").alias("value"))
        )

    def compute_metric(name: str, iterations: int) -> DataFrame:
        return reflect(municipality_col, activity_col, iterations).withColumnRenamed(
            "value", name
        )

    base_metrics = compute_metric("diversity", 0).join(
        compute_metric("mean_ubiquity", 1), municipality_col
    )
    return base_metrics.join(
        compute_metric("complexity", reflections), municipality_col
    )
