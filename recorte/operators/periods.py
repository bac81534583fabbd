"""Discover the periods in a source. They are derived from the data, so gaps are not filled in."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number

from recorte.datasets import DATASETS, Dataset
from recorte.errors import EmptySelectionError, SourceError
from recorte.frames import union_all
from recorte.functions.codes import municipality_code
from recorte.functions.periods import UNBOUNDED, Bounds, Grain
from recorte.functions.text import text_array
from recorte.sources.tables import Sources
from recorte.workspace import run_concurrently

# The number of periods is bounded regardless of row count: this limit covers over a century of daily snapshots.
MAX_PERIODS = 50_000


def count_by_period(records: DataFrame, dataset: Dataset, *keys: str) -> DataFrame:
    """Count rows (`linhas`) by `tipo`, `periodo` and `keys`, adding the sort key `ordinal`. Skips rows with no period."""
    grain = dataset.grain
    counts_df = (
        records.filter(grain.is_known())
        .groupBy(*grain.columns, *keys)
        .agg(count("*").alias("linhas"))
    )
    period_cols = [
        lit(dataset.tipo).alias("tipo"),
        grain.label().alias("periodo"),
        grain.ordinal().alias("ordinal"),
    ]
    return counts_df.select(*period_cols, *keys, "linhas")


def census(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows (`linhas`) by period and `id_municipio`. All coverage queries are based on this small aggregate."""
    return count_by_period(
        records.withColumn("id_municipio", municipality_code(records)),
        dataset,
        "id_municipio",
    )


def compute_period_volumes(census_df: DataFrame) -> DataFrame:
    """Aggregate a census to each period's `position` in its dataset, row count and distinct municipality count."""
    periods_df = census_df.groupBy("tipo", "periodo", "ordinal").agg(
        F.sum("linhas").alias("linhas"), count("id_municipio").alias("municipalities")
    )
    position = row_number().over(Window.partitionBy("tipo").orderBy("ordinal"))
    return periods_df.select(
        "tipo", "periodo", position.alias("position"), "linhas", "municipalities"
    )


def distinct_periods(
    records: DataFrame, dataset: Dataset, bounds: Bounds = UNBOUNDED
) -> DataFrame:
    """Return `tipo`, `periodo` and `ordinal` for each period of the full source that falls within `bounds`."""
    return (
        count_by_period(records, dataset)
        .drop("linhas")
        .filter(dataset.grain.selects(col("periodo"), bounds))
    )


def get_available_periods(
    sources: Sources,
    datasets: Sequence[Dataset] = DATASETS,
    bounds: Callable[[Grain], Bounds] = lambda _: UNBOUNDED,
) -> DataFrame:
    """Union the `distinct_periods` of several datasets. Sources partitioned or mirrored by period are not scanned."""
    calendars = run_concurrently(
        sources.spark, [partial(sources.calendar, dataset) for dataset in datasets]
    )
    return union_all(
        map(
            distinct_periods,
            calendars,
            datasets,
            [bounds(dataset.grain) for dataset in datasets],
        )
    )


def _collect_sorted_periods(periods_df: DataFrame) -> list[Row]:
    rows = periods_df.orderBy("ordinal").take(MAX_PERIODS + 1)
    if len(rows) > MAX_PERIODS:
        raise SourceError(
            f"The sources hold over {MAX_PERIODS} periods, so their period columns are corrupt."
        )
    return rows


def collect_time_axes(periods_df: DataFrame) -> dict[Dataset, list[str]]:
    """Collect each dataset's period labels in time order, from any DataFrame with `tipo`, `periodo` and `ordinal`."""
    rows = _collect_sorted_periods(
        periods_df.select("tipo", "periodo", "ordinal").distinct()
    )
    return {
        dataset: [row.periodo for row in rows if row.tipo == dataset.tipo]
        for dataset in DATASETS
    }


def collect_time_axis(
    records: DataFrame, dataset: Dataset, bounds: Bounds = UNBOUNDED
) -> list[str]:
    """Collect a source's period labels within `bounds`, in time order."""
    return list(
        dict.fromkeys(
            row.periodo
            for row in _collect_sorted_periods(
                distinct_periods(records, dataset, bounds)
            )
        )
    )


def require_periods(labels: Sequence[str], dataset: Dataset, bounds: Bounds) -> None:
    """Raise `EmptySelectionError` if `bounds` matched none of a dataset's periods, which usually indicates a typo."""
    if not labels:
        range_text = (
            f"from {bounds.first or 'the beginning'} to {bounds.last or 'the end'}"
        )
        raise EmptySelectionError(f"{dataset.title} has no period {range_text}.")


def explode_periods(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Repeat each row of `df` once per label, with the label in a new `periodo` column."""
    return df.withColumn("periodo", explode(text_array(labels)))
