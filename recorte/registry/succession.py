"""Detection of businesses that continue under a new registration, to distinguish them from new openings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    greatest,
    lag,
    row_number,
    struct,
    unix_date,
    when,
)

from recorte.frames import all_not_null, union_all
from recorte.functions.codes import is_activity_code
from recorte.functions.text import is_digits
from recorte.operators.graph import find_min_reachable_rank
from recorte.operators.skew import join_lookup
from recorte.registry.demography import get_establishment_lifespans
from recorte.workspace import materialize

POSTCODE_DIGITS = 8
MAX_GAP_DAYS = 365
SITE_KEY = ["postcode", "activity"]


def find_successions(establishments: DataFrame) -> DataFrame:
    """Return each establishment in the latest snapshot with its `predecessor` and the `origin` of its succession chain.

    A candidate predecessor belongs to another company, has the same postcode and activity, opened earlier, and closed
    in the year up to the successor's opening. The most recently closed candidate is chosen, with ties broken by lowest
    `cnpj`. `business_since` is the origin's opening date.
    """
    lifespans = get_establishment_lifespans(
        establishments,
        company=col("cnpj_basico"),
        postcode=when(is_digits("cep", POSTCODE_DIGITS), col("cep")),
        activity=when(
            is_activity_code("cnae_fiscal_principal"), col("cnae_fiscal_principal")
        ),
    )
    lifespans = materialize(
        lifespans.filter(coalesce("closing", "opening") >= col("opening"))
    )
    candidate = when(col("best.company") != col("company"), col("best")).otherwise(
        col("runner_up")
    )
    gap_days = unix_date("opening") + candidate["minus_day"]
    successions = materialize(
        join_lookup(
            lifespans, _find_latest_closings(lifespans), [*SITE_KEY, "opening"], "left"
        ).select(
            "cnpj",
            "opening",
            when(gap_days <= MAX_GAP_DAYS, candidate["cnpj"]).alias("predecessor"),
            when(gap_days <= MAX_GAP_DAYS, gap_days).alias("gap_days"),
        )
    )
    # Predecessors open strictly earlier, so the root of each succession tree is the node with the earliest opening.
    nodes = successions.withColumns(
        {"node": col("cnpj"), "rank": struct("opening", "cnpj")}
    )
    nodes_with_root = find_min_reachable_rank(
        nodes, successions.select("cnpj", "predecessor").toDF("src", "dst")
    )
    origin_cols = [
        col("lowest.cnpj").alias("origin"),
        col("lowest.opening").alias("business_since"),
    ]
    return nodes_with_root.select(*successions.columns, *origin_cols)


def _find_latest_closings(lifespans: DataFrame) -> DataFrame:
    """Find the latest closing (`best`) as of each site and opening date, and the latest of another company (`runner_up`).

    These two candidates cover every opening on that date. Each site keeps at most two closings and one opening per
    day, so window partition size is bounded by the date range regardless of how many establishments share a postcode,
    and no pairwise join is needed.
    """
    closing_struct = struct(
        (-unix_date("closing")).alias("minus_day"), "cnpj", "company"
    )
    # An establishment that opened and closed on the same day can only be a predecessor from the next day onward.
    first_eligible_day = greatest("closing", date_add("opening", 1)).alias("day")
    closings = (
        lifespans.filter(all_not_null("closing"))
        .groupBy(*SITE_KEY, first_eligible_day, "company")
        .agg(F.min(closing_struct).alias("closing"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*SITE_KEY, "day").orderBy("closing")),
        )
        .filter(col("place") <= 2)
    )
    openings = lifespans.select(*SITE_KEY, col("opening").alias("day")).distinct()
    site_window = Window.partitionBy(*SITE_KEY).orderBy(
        "day", asc_nulls_last("closing")
    )
    previous_best = lag("best").over(site_window)
    runner_up_candidate = when(
        previous_best["company"] != col("closing.company"),
        greatest(previous_best, "closing"),
    )
    return (
        union_all([closings, openings])
        .withColumn("best", F.min("closing").over(site_window))
        .withColumn("beaten", runner_up_candidate)
        .withColumn("runner_up", F.min("beaten").over(site_window))
        .filter(
            col("closing").isNull()
            & (unix_date("day") + col("best.minus_day") <= MAX_GAP_DAYS)
        )
        .select(*SITE_KEY, col("day").alias("opening"), "best", "runner_up")
    )
