"""Municipality-year panel that combines the four datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    struct,
    when,
    year,
)

from recorte.datasets import REGISTRY
from recorte.frames import all_not_null, create_local_df, union_all
from recorte.functions.codes import is_active_establishment, is_year_end_job, net_jobs
from recorte.operators.cohort import Cohort
from recorte.operators.periods import collect_time_axis
from recorte.operators.slices import select_slice
from recorte.sources.tables import Sources
from recorte.workspace import materialize

MUNICIPALITY_YEAR_KEY = ["id_municipio", "ano"]
LABOUR_MEASURES = ["active_links", "employers", "net_movements"]


def municipal_panel(sources: Sources, cohort: Cohort) -> DataFrame:
    """Count year-end links, employers with staff, net movements and active establishments by cohort member and year.

    Establishments come from the year's last `snapshot`. A measure is null if its source has no data for that year, and
    0 if the source covers the year but has no rows for the municipality. Values are never forward-filled.
    """
    last_snapshots = list(
        {
            label[:-6]: label
            for label in collect_time_axis(sources.establishments, REGISTRY)
        }.values()
    )
    active_df = select_slice(
        sources.establishments, REGISTRY, cohort, last_snapshots
    ).filter(is_active_establishment())
    snapshots = create_local_df(
        sources.spark, "label string", label=last_snapshots
    ).select(col("label").cast("date").alias("snapshot"))

    def aggregate_measure(df: DataFrame, name: str, measure: Column) -> DataFrame:
        return (
            df.filter(all_not_null("ano"))
            .groupBy(*MUNICIPALITY_YEAR_KEY)
            .agg(measure.alias(name))
        )

    measure_dfs = [
        aggregate_measure(sources.links, "active_links", count_if(is_year_end_job())),
        aggregate_measure(
            sources.employers,
            "employers",
            count_if(col("quantidade_vinculos_ativos") > 0),
        ),
        aggregate_measure(sources.movements, "net_movements", net_jobs()),
        aggregate_measure(
            active_df.withColumn("ano", year("data")),
            "registered_active",
            count_distinct("cnpj"),
        ),
        snapshots.withColumn("ano", year("snapshot")),
    ]
    measures = materialize(union_all(measure_dfs))
    year_coverage = measures.groupBy("ano").agg(
        F.max("snapshot").alias("snapshot"),
        *((count(name) > 0).alias(f"has_{name}") for name in LABOUR_MEASURES),
    )
    all_years = year_coverage.agg(collect_list(struct(*year_coverage.columns))).scalar()
    grid = cohort.members.withColumn("years", all_years).select(
        "id_municipio", inline("years")
    )
    totals = [
        F.sum(name).alias(name) for name in (*LABOUR_MEASURES, "registered_active")
    ]
    return (
        grid.join(
            cohort.restrict(measures).groupBy(*MUNICIPALITY_YEAR_KEY).agg(*totals),
            MUNICIPALITY_YEAR_KEY,
            "left",
        )
        .fillna(0)
        .select(
            *MUNICIPALITY_YEAR_KEY,
            *(
                when(col(f"has_{name}"), col(name)).alias(name)
                for name in LABOUR_MEASURES
            ),
            "snapshot",
            when(all_not_null("snapshot"), col("registered_active")).alias(
                "registered_active"
            ),
        )
    )
