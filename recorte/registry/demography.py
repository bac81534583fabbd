"""Business demography: establishment openings, closings, relocations and survival."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    posexplode,
    product,
    when,
    year,
)

from recorte.datasets import REGISTRY
from recorte.frames import filter_latest_period, all_not_null, create_local_df
from recorte.functions.codes import CLOSED, division, is_active_establishment
from recorte.operators.periods import collect_time_axis
from recorte.workspace import broadcast_if_small

# Sentinel value the registry uses for an unknown opening date.
UNKNOWN_OPENING_DATE = "1900-01-01"
DAYS_PER_YEAR = 365


def compute_snapshot_changes(establishments: DataFrame) -> DataFrame:
    """Break down the change in each municipality's active establishments between consecutive snapshots.

    An addition counts as `moved_in` if it was previously active elsewhere, otherwise as `entered`. A removal counts as
    `moved_out` if it is now active elsewhere, otherwise as `exited`. Each row is assigned to the intervals before and
    after its snapshot, which avoids a self-join.
    """
    snapshot_pairs = list(
        itertools.pairwise(collect_time_axis(establishments, REGISTRY))
    )
    intervals = create_local_df(
        establishments.sparkSession,
        "since string, until string",
        since=[since for since, _ in snapshot_pairs],
        until=[until for _, until in snapshot_pairs],
    ).select(col("since").cast("date"), col("until").cast("date"))
    interval_endpoints = intervals.withColumn("data", explode(array("since", "until")))
    active_flags = (
        establishments.filter(
            is_active_establishment() & all_not_null("cnpj", "id_municipio")
        )
        .select("data", "cnpj", "id_municipio")
        .join(broadcast_if_small(interval_endpoints, 2 * len(snapshot_pairs)), "data")
        .groupBy("since", "until", "cnpj", "id_municipio")
        .agg(
            bool_or(col("data") == col("since")).alias("before"),
            bool_or(col("data") == col("until")).alias("after"),
        )
    )
    establishment_window = Window.partitionBy("until", "cnpj")
    was_active = col("before")
    is_active = col("after")
    was_active_anywhere = col("anywhere_before")
    is_active_anywhere = col("anywhere_after")
    return (
        active_flags.withColumns(
            {
                f"anywhere_{flag}": bool_or(flag).over(establishment_window)
                for flag in ("before", "after")
            }
        )
        .groupBy(
            col("until").alias("data"),
            col("since").alias("previous_data"),
            "id_municipio",
        )
        .agg(
            count_if(was_active).alias("active_before"),
            count_if(~was_active_anywhere).alias("entered"),
            count_if(~was_active & was_active_anywhere).alias("moved_in"),
            count_if(~is_active_anywhere).alias("exited"),
            count_if(~is_active & is_active_anywhere).alias("moved_out"),
            count_if(is_active).alias("active_after"),
        )
    )


def get_establishment_lifespans(
    establishments: DataFrame, **attributes: Column
) -> DataFrame:
    """Return one row per establishment in the latest snapshot with its `opening`, `closing` (if any) and `attributes`.

    Duplicates are resolved by taking the minimum of each column. Establishments with an unknown opening date or a null
    attribute are dropped.
    """
    closing_date = when(
        col("situacao_cadastral") == CLOSED, col("data_situacao_cadastral")
    )
    column_exprs = {
        "opening": col("data_inicio_atividade"),
        "closing": closing_date,
        **attributes,
    }
    return (
        filter_latest_period(establishments, "data")
        .filter(all_not_null("cnpj"))
        .groupBy("data", "cnpj")
        .agg(*(F.min(expr).alias(name) for name, expr in column_exprs.items()))
        .filter(all_not_null(*attributes) & (col("opening") > UNKNOWN_OPENING_DATE))
    )


def compute_business_demography(establishments: DataFrame) -> DataFrame:
    """Count openings, closings and open establishments per municipality and year, using the latest snapshot's dates.

    Only the `closed` status counts as a closing; suspended, unfit and void establishments count as open.
    """
    lifespans = get_establishment_lifespans(
        establishments, id_municipio=col("id_municipio")
    )
    events = (
        lifespans.filter(coalesce("closing", "opening") >= col("opening"))
        .select(
            "id_municipio",
            posexplode(array(year("opening"), year("closing"))).alias("event", "ano"),
        )
        .filter(all_not_null("ano"))
    )
    cumulative_window = Window.partitionBy("id_municipio").orderBy("ano")
    return (
        events.groupBy("id_municipio", "ano")
        .agg(
            count_if(col("event") == 0).alias("openings"),
            count_if(col("event") == 1).alias("closings"),
        )
        .withColumn(
            "open_at_year_end",
            F.sum(col("openings") - col("closings")).over(cumulative_window),
        )
    )


def survival(establishments: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of establishment survival per division and year of age.

    Establishments that have not closed are right-censored at the latest snapshot.
    """
    duration_days = datediff(coalesce("closing", "data"), "opening")
    division_window = Window.partitionBy("division")
    return (
        get_establishment_lifespans(
            establishments, division=division("cnae_fiscal_principal")
        )
        .filter(duration_days >= 0)
        .groupBy(
            "division", floor(duration_days / DAYS_PER_YEAR).cast("int").alias("age")
        )
        .agg(count("*").alias("ended"), count("closing").alias("closed"))
        .select(
            "division",
            "age",
            F.sum("ended").over(division_window.orderBy(desc("age"))).alias("at_risk"),
            "closed",
        )
        .withColumn(
            "survival",
            product(1 - col("closed") / col("at_risk")).over(
                division_window.orderBy("age")
            ),
        )
    )
