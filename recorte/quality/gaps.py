"""Detect municipalities with missing periods or anomalous record volumes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    percentile,
    posexplode,
    row_number,
    size,
    when,
)

from recorte.datasets import DATASETS, MOVEMENTS, map_by_dataset
from recorte.functions.text import text_array
from recorte.operators import presence
from recorte.operators.cohort import Cohort
from recorte.operators.periods import census, collect_time_axes
from recorte.workspace import materialize

BASELINE_MONTHS = 6
MIN_DIFFERENCE = 10
LOW_RATIO, HIGH_RATIO = 0.5, 1.5


def _explode_members_by_dataset(cohort: Cohort) -> DataFrame:
    members = cohort.members.select("id_municipio", "lote")
    return members.withColumn(
        "tipo", explode(text_array([dataset.tipo for dataset in DATASETS]))
    )


def build_member_series(source_census: DataFrame, cohort: Cohort) -> DataFrame:
    """Return zero-filled row counts (`linhas`) per member and census period. `step` is the dataset's 0-based period index."""
    counts = materialize(source_census)
    axes = collect_time_axes(counts)
    return (
        _explode_members_by_dataset(cohort)
        .select(
            "*",
            posexplode(map_by_dataset(lambda dataset: text_array(axes[dataset]))).alias(
                "step", "periodo"
            ),
        )
        .join(
            cohort.restrict(counts).drop("ordinal"),
            ["tipo", "periodo", "id_municipio"],
            "left",
        )
        .fillna(0, "linhas")
    )


def missing_municipalities(source_census: DataFrame, cohort: Cohort) -> DataFrame:
    """Return each member and period with no records, along with the start, end and length of the gap containing it.

    A gap is a run of consecutive missing periods. Periods absent from the entire source neither split nor extend a
    gap. Rows are generated only for missing periods.
    """
    counts = materialize(source_census)
    axes = collect_time_axes(counts)
    labels = presence.axis_labels(axes)
    words = presence.explode_bitmap_words(
        _explode_members_by_dataset(cohort), lit(0), size(labels)
    )
    members = presence.with_presence(
        words, presence.build_presence_bitmaps(cohort.restrict(counts), axes)
    )
    missing = members.withColumn(
        "step", explode(presence.bitmap_to_period_indices("absent"))
    )
    missing = missing.withColumn("periodo", labels[col("step")])
    member_key = ["tipo", "id_municipio"]
    gaps = missing.withColumn(
        "gap",
        col("step")
        - row_number().over(Window.partitionBy(*member_key).orderBy("step")),
    )
    gap_window = Window.partitionBy(*member_key, "gap")
    return gaps.select(
        "tipo",
        "periodo",
        "id_municipio",
        "lote",
        min_by("periodo", "step").over(gap_window).alias("gap_start"),
        max_by("periodo", "step").over(gap_window).alias("gap_end"),
        count("*").over(gap_window).alias("gap_periods"),
    )


def detect_volume_anomalies(movements: DataFrame, cohort: Cohort) -> DataFrame:
    """Flag each member's monthly movement count as low, normal or high against the median of the previous six source months."""
    baseline_window = (
        Window.partitionBy("id_municipio")
        .orderBy("step")
        .rowsBetween(-BASELINE_MONTHS, -1)
    )
    row_count = col("linhas")
    baseline = col("baseline")
    flag = (
        when(F.abs(row_count - baseline) < MIN_DIFFERENCE, "normal")
        .when(row_count <= LOW_RATIO * baseline, "low")
        .when(row_count >= HIGH_RATIO * baseline, "high")
        .otherwise("normal")
    )
    return (
        build_member_series(census(movements, MOVEMENTS), cohort)
        .withColumn("baseline", percentile(row_count, 0.5).over(baseline_window))
        .filter(col("step") >= BASELINE_MONTHS)
        .select(
            "id_municipio",
            *MOVEMENTS.grain.parse(col("periodo")),
            row_count,
            baseline,
            flag.alias("flag")
        )
    )
