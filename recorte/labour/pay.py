"""Pay distribution statistics for year-end jobs. Only declared pay (finite and positive) is included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log2,
    percentile_approx,
    try_divide,
    when,
)

from recorte.frames import all_not_null
from recorte.functions.codes import MAN, WOMAN, positive_amount_or_null, is_year_end_job
from recorte.operators.ranking import with_running_total

# Pay is ranked in log-scale bands. At this resolution the largest band holds about 2% of a group's distinct pay values.
BANDS_PER_DOUBLING = 32
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def filter_paid_jobs(links: DataFrame, *required_cols: str) -> DataFrame:
    """Return year-end links with declared pay and no nulls in `required_cols`, adding a `pay` column."""
    pay = positive_amount_or_null("valor_remuneracao_media")
    return links.filter(
        is_year_end_job() & all_not_null(*required_cols) & pay.isNotNull()
    ).withColumn("pay", pay)


def pay_inequality(links: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th pay percentiles and the Gini coefficient by year and municipality.

    Jobs are pre-aggregated by pay, which collapses the spike at the minimum wage into one row. The Gini coefficient
    uses ranks instead of pairwise differences: each pay value is added once per lower-paid job and subtracted once per
    higher-paid job.
    """
    group_keys = ["ano", "id_municipio"]
    pay_counts = (
        filter_paid_jobs(links, *group_keys)
        .groupBy(*group_keys, "pay")
        .agg(F.count("*").alias("holders"))
    )
    pay, count = col("pay"), col("holders")
    # The band is never null. Making it non-nullable keeps a null check out of one of the two reads, so they can share
    # a scan.
    band = coalesce(floor(log2(pay) * BANDS_PER_DOUBLING), lit(0))
    ranked = with_running_total(pay_counts, group_keys, ["pay"], band, count)
    cumulative_jobs = col("running_total")
    total_jobs = col("group_total")
    jobs_below = cumulative_jobs - count
    jobs_above = total_jobs - cumulative_jobs

    def percentile(percent: int) -> Column:
        return F.min(when(cumulative_jobs * 100 >= total_jobs * percent, pay)).alias(
            f"p{percent}"
        )

    gini = F.sum(pay * count * (jobs_below - jobs_above)) / (
        F.sum(count) * F.sum(pay * count)
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum(count).alias("jobs"), *map(percentile, (10, 50, 90)), gini.alias("gini")
    )


def pay_quantiles(links: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate pay quartiles and the 99th percentile by year, for each state and the country (null state).

    Each estimate is an observed pay value with a relative rank error of at most 1 / `accuracy`.
    """
    estimates = percentile_approx("pay", list(QUANTILES.values()), accuracy)
    return (
        filter_paid_jobs(links, "ano", "sigla_uf")
        .groupingSets([["ano", "sigla_uf"], ["ano"]], "ano", "sigla_uf")
        .agg(
            F.count("*").alias("jobs"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def pay_gap(links: DataFrame) -> DataFrame:
    """Compute the ratio of women's to men's pay per contracted hour by year and state, raw and matched by occupation.

    `matched_ratio` compares women's pay with what they would earn at the men's mean rate for the same occupation,
    state and year.
    """
    hours = col("quantidade_horas_contratadas")
    sex = col("sexo")
    hourly_rate = col("pay") / hours
    occupation_totals = (
        filter_paid_jobs(links, "ano", "sigla_uf")
        .filter(sex.isin(MAN, WOMAN) & (hours > 0))
        .groupBy("ano", "sigla_uf", "cbo_2002")
        .agg(
            count_if(sex == WOMAN).alias("she"),
            count_if(sex == MAN).alias("he"),
            F.sum(when(sex == WOMAN, hourly_rate)).alias("her_rates"),
            F.sum(when(sex == MAN, hourly_rate)).alias("his_rates"),
        )
    )

    def sum_matched(value: Column) -> Column:
        return F.sum(
            when(all_not_null("cbo_2002") & (col("she") > 0) & (col("he") > 0), value)
        )

    num_women, num_men = F.sum("she"), F.sum("he")
    raw_ratio = try_divide(
        try_divide(F.sum("her_rates"), num_women),
        try_divide(F.sum("his_rates"), num_men),
    )
    counterfactual_pay = col("she") * try_divide("his_rates", "he")
    return (
        occupation_totals.groupBy("ano", "sigla_uf")
        .agg(
            num_women.alias("women"),
            num_men.alias("men"),
            raw_ratio.alias("raw_ratio"),
            coalesce(sum_matched(col("she")), lit(0)).alias("matched_women"),
            try_divide(
                sum_matched(col("her_rates")), sum_matched(counterfactual_pay)
            ).alias("matched_ratio"),
        )
        .filter((col("women") > 0) & (col("men") > 0))
    )
