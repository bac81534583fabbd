"""Predict the selected periods, output cells and coverage gaps of the next extract of every store in a fleet.

The sources are scanned once for all stores to build a period bitmap per municipality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from recorte.datasets import DATASETS, REGISTRY, Dataset, map_by_dataset
from recorte.functions.names import cell_path
from recorte.functions.periods import YEARS
from recorte.functions.text import text_array
from recorte.operators import presence
from recorte.operators.periods import collect_time_axes
from recorte.operators.presence import Axes
from recorte.plans.dry_run import plan_columns
from recorte.plans.sizing import estimate_bytes_by_dataset
from recorte.settings import CoverageMode
from recorte.stores.fleet import explode_store_members, get_valid_stores
from recorte.workspace import materialize, spread

BOUND_COLUMNS = list(
    dict.fromkeys(name for dataset in DATASETS for name in dataset.grain.bound_names)
)


def _within_bounds(dataset: Dataset, label: Column) -> Column:
    return dataset.grain.within(label, *map(col, dataset.grain.bound_names))


def is_selected() -> Column:
    """Check whether `periodo` is within the store's bounds for the row's `tipo`. The row must have the bound columns."""
    return map_by_dataset(lambda dataset: _within_bounds(dataset, col("periodo")))


def sort_axes_for_bounds(axes: Axes) -> Axes:
    """Sort period labels in the order used to compare bounds, so that every store selects a contiguous range."""
    return {
        dataset: sorted(labels, key=int if dataset.grain is YEARS else str)
        for dataset, labels in axes.items()
    }


def _with_selected_labels(
    stores: DataFrame, axes: Axes, *keep_columns: str
) -> DataFrame:
    """Return one row per store and `tipo`, with an array of the `selected` labels in chronological order."""

    def build_selection(dataset: Dataset) -> Column:
        selected = F.filter(
            text_array(axes[dataset]), lambda label: _within_bounds(dataset, label)
        )
        return struct(lit(dataset.tipo).alias("tipo"), selected.alias("selected"))

    return stores.select(
        "id_acervo", *keep_columns, inline(array(*map(build_selection, axes)))
    )


def summarize_selected_periods(stores: DataFrame, axes: Axes) -> DataFrame:
    """Return the count, first and last of the selected periods per store and dataset. An empty selection sets `fails`."""
    return _with_selected_labels(stores, axes).select(
        "id_acervo",
        "tipo",
        size("selected").cast("long").alias("periods"),
        try_element_at("selected", lit(1)).alias("first_period"),
        try_element_at("selected", lit(-1)).alias("last_period"),
        (size("selected") == 0).alias("fails"),
    )


def explode_store_periods(
    stores: DataFrame, axes: Axes, *keep_columns: str
) -> DataFrame:
    """Return one row per store, `tipo` and `periodo` within the store's bounds, including its `keep_columns`."""
    return (
        _with_selected_labels(stores, axes, *keep_columns)
        .withColumn("periodo", explode("selected"))
        .drop("selected")
    )


def build_fleet_plans(stores: DataFrame, axes: Axes, blocks: DataFrame) -> DataFrame:
    """Build dry-run plans for all valid stores, with one row per store and dataset that has a selected period."""
    totals = estimate_bytes_by_dataset(
        explode_store_periods(get_valid_stores(stores), axes, "lotes"),
        blocks,
        "id_acervo",
        "lotes",
    )
    return totals.select("id_acervo", *plan_columns(col("lotes")))


def build_fleet_cells(stores: DataFrame, axes: Axes) -> DataFrame:
    """Return one row per valid store, selected period and batch, with the cell path and the store's `sobrescrever` flag."""
    periods = explode_store_periods(
        get_valid_stores(stores), axes, "lotes", "sobrescrever"
    )
    cells = spread(periods, "id_acervo", "tipo", "periodo").withColumn(
        "lote", explode(sequence(lit(1), "lotes"))
    )
    return cells.select(
        "id_acervo",
        "tipo",
        "lote",
        "periodo",
        cell_path().alias("arquivo"),
        "sobrescrever",
    )


def find_pending_cells(stores: DataFrame, files: DataFrame, axes: Axes) -> DataFrame:
    """Return cells that have no file, plus all cells of stores in overwrite mode. File contents are not checked."""
    stored_paths = files.select("id_acervo", "arquivo", lit(True).alias("stored"))
    cells = (
        build_fleet_cells(stores, axes)
        .join(stored_paths, ["id_acervo", "arquivo"], "left")
        .fillna(False)
    )
    return cells.filter(~col("stored") | col("sobrescrever")).select(
        "id_acervo", "tipo", "lote", "periodo", "arquivo", "stored"
    )


def compute_member_presence(
    stores: DataFrame, axes: Axes, census: DataFrame
) -> DataFrame:
    """Return each valid store's members with their `lote`, the store's `mode`, and presence bitmaps for the selected periods.

    Each member has one row per dataset and bitmap word, not per period. `axes` must be sorted by `sort_axes_for_bounds`.
    """
    selections = _with_selected_labels(
        get_valid_stores(stores), axes, "cohort", "batch_size", "mode"
    )
    first_index = presence.period_index(get("selected", 0), axes)
    words = presence.explode_bitmap_words(
        selections.withColumn("first", first_index), col("first"), size("selected")
    )
    members = explode_store_members(words, "mode", "tipo", "word", "start", "stop")
    return presence.with_presence(
        members, presence.build_presence_bitmaps(census, axes)
    )


def find_pending_snapshots(
    stores: DataFrame, files: DataFrame, registry_census: DataFrame
) -> DataFrame:
    """Return the snapshots that each store must reread, with the whole cohort's row count. A count of zero sets `fails`."""
    census = materialize(registry_census)
    axes = sort_axes_for_bounds({REGISTRY: collect_time_axes(census)[REGISTRY]})
    grouped_members = compute_member_presence(stores, axes, census).groupBy(
        "id_acervo", "word"
    )
    row_count = get("rows", col("bit"))
    return (
        find_pending_cells(stores, files, axes)
        .groupBy("id_acervo", "tipo", "periodo")
        .agg(count("*").alias("pending_batches"))
        .withColumns(presence.bitmap_position_columns(axes))
        .join(
            grouped_members.agg(presence.sum_rows_by_bit(axes).alias("rows")),
            ["id_acervo", "word"],
        )
        .select(
            "id_acervo",
            "periodo",
            "pending_batches",
            row_count.alias("linhas"),
            (row_count == 0).alias("fails"),
        )
    )


def predict_coverage_status(stores: DataFrame, source_census: DataFrame) -> DataFrame:
    """Predict whether the municipality coverage check would pass, warn or fail for each valid store and dataset."""
    census = materialize(source_census)
    members = compute_member_presence(
        stores, sort_axes_for_bounds(collect_time_axes(census)), census
    )
    is_unchecked = col("mode") == CoverageMode.OFF.value
    absent_bitmap = when(is_unchecked, 0).otherwise(col("absent"))
    metrics = {
        "cells": F.max(col("stop") - col("start")),
        "linhas": F.sum(presence.row_count_between("start", "stop")),
        "missing_pairs": F.sum(bit_count(absent_bitmap)),
        "incomplete_cells": bit_count(bit_or(absent_bitmap)),
    }
    outcome = (
        when(is_unchecked, "unchecked")
        .when(col("missing_pairs") == 0, "pass")
        .when(col("mode") == CoverageMode.STRICT.value, "fail")
        .otherwise("warn")
    )
    return (
        members.groupBy("id_acervo", "tipo", "mode", "lote", "word")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("id_acervo", "tipo", "mode")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .select("id_acervo", "tipo", *metrics, outcome.alias("outcome"))
    )
