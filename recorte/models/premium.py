"""Municipal pay premiums, controlling for occupation mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log

from recorte.frames import all_not_null
from recorte.functions.codes import (
    MUNICIPALITY_DIGITS,
    positive_amount_or_null,
    is_municipality_code,
    is_occupation_code,
    is_year_end_job,
)
from recorte.functions.text import zero_pad
from recorte.models.occupation_effects import fit_occupation_effects
from recorte.workspace import broadcast_if_small, materialize


def estimate_pay_premiums(links: DataFrame) -> DataFrame:
    """Return `jobs`, `raw_ratio` and the occupation-adjusted `premium` for each year and municipality.

    `raw_ratio` is the municipality's geometric mean pay divided by the overall geometric mean.

    Log pay is modelled as a municipality fixed effect plus an occupation fixed effect. Effects are comparable only
    among municipalities linked by shared occupations, so only the largest connected component is kept. The fit needs
    just the count and sum for each (municipality, occupation) pair. A municipality's effect is its mean residual after
    subtracting the occupation effects, so only the occupation effects are solved for and then joined back to the pairs.
    """
    pay = positive_amount_or_null("valor_remuneracao_media")
    group_keys = (col(name).cast("int") for name in ("ano", "id_municipio", "cbo_2002"))
    pair_stats = materialize(
        links.filter(is_year_end_job() & all_not_null("ano") & pay.isNotNull())
        .filter(is_municipality_code("id_municipio") & is_occupation_code("cbo_2002"))
        .groupBy(*group_keys)
        .agg(count("*"), F.sum(log(pay)))
        .toDF("ano", "place", "occupation", "jobs", "total")
    )
    effects = fit_occupation_effects(pair_stats)
    effects_lookup = broadcast_if_small(
        links.sparkSession.createDataFrame(effects), len(effects)
    )
    connected_pairs = pair_stats.join(effects_lookup, ["ano", "occupation"])
    jobs = col("jobs")
    centred_log_pay = col("total") - jobs * col("mean")
    return connected_pairs.groupBy(
        "ano", zero_pad(col("place"), MUNICIPALITY_DIGITS).alias("id_municipio")
    ).agg(
        F.sum(jobs).alias("jobs"),
        exp(F.sum(centred_log_pay) / F.sum(jobs)).alias("raw_ratio"),
        exp(F.sum(centred_log_pay - jobs * col("effect")) / F.sum(jobs)).alias(
            "premium"
        ),
    )
