"""Co-occurrence analysis of economic activities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
)

from recorte.frames import filter_latest_period, all_not_null
from recorte.functions.codes import is_active_establishment, is_activity_code
from recorte.functions.text import strip
from recorte.workspace import materialize, spread

MIN_SHARED_ESTABLISHMENTS = 2
CODES_PER_BLOCK = 32


def compute_activity_cooccurrence(establishments: DataFrame) -> DataFrame:
    """Return activity pairs shared by at least two active establishments in the latest snapshot, with their lift.

    No self-join is needed. Establishments are grouped by their set of codes, whose size is bounded by the number of
    activity codes rather than the row count. Large sets are split into blocks and distributed across tasks, and pair
    counts are partially aggregated before the shuffle.
    """
    secondary_codes = split(coalesce("cnae_fiscal_secundaria", lit("")), ",")
    raw_codes = array_append(secondary_codes, col("cnae_fiscal_principal"))
    code_sets = materialize(
        filter_latest_period(establishments, "data")
        .filter(is_active_establishment() & all_not_null("cnpj"))
        .select("cnpj", explode(raw_codes).alias("piece"))
        .select("cnpj", strip("piece").alias("code"))
        .filter(is_activity_code("code"))
        .groupBy("cnpj")
        .agg(sort_array(collect_set("code")).alias("codes"))
        .groupBy("codes")
        .count()
    )
    activity_counts = (
        code_sets.select(explode("codes").alias("code"), "count")
        .groupBy("code")
        .agg(F.sum("count"))
    )
    total_count = code_sets.agg(F.sum("count")).scalar()
    blocks = code_sets.withColumn(
        "start", explode(sequence(lit(1), size("codes"), lit(CODES_PER_BLOCK)))
    )
    subsequent_codes = F.slice("codes", col("start") + col("offset") + 1, size("codes"))
    pair_counts = (
        spread(blocks.filter(col("start") < size("codes")), "codes", "start")
        .select(
            "*",
            posexplode(F.slice("codes", col("start"), CODES_PER_BLOCK)).alias(
                "offset", "activity_a"
            ),
        )
        .select("activity_a", explode(subsequent_codes).alias("activity_b"), "count")
        .groupBy("activity_a", "activity_b")
        .agg(F.sum("count").alias("establishments"))
        .filter(col("establishments") >= MIN_SHARED_ESTABLISHMENTS)
    )
    lift = (
        col("establishments").cast("double")
        * total_count
        / (col("with_a").cast("double") * col("with_b"))
    )
    return (
        pair_counts.join(activity_counts.toDF("activity_a", "with_a"), "activity_a")
        .join(activity_counts.toDF("activity_b", "with_b"), "activity_b")
        .select("activity_a", "activity_b", "establishments", lift.alias("lift"))
    )
