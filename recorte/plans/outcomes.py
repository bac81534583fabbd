"""Predict the outcome of the next extract of every store in a fleet, before any extract runs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    struct,
    when,
)

from recorte.datasets import DATASETS, REGISTRY, map_by_dataset
from recorte.functions.bits import has_bit
from recorte.functions.text import sort_and_pipe_join
from recorte.operators import presence
from recorte.operators.coverage import MISSING_CODES_COLUMN
from recorte.operators.presence import Axes
from recorte.operators.skew import join_materialized
from recorte.plans.fleet import sort_axes_for_bounds, summarize_selected_periods
from recorte.settings import CoverageMode
from recorte.stores.fleet import find_settings_errors, get_valid_stores
from recorte.workspace import materialize

WRITTEN = "written"
FAILED = "failed"
NOT_REACHED = "not_reached"
# Failure reasons for a valid store's run.
NO_PERIOD = "no_period"
EMPTY_SNAPSHOT = "empty_snapshot"
MISSING_CODES = "missing_municipalities"
BATCH_WORD_KEY = ["id_acervo", "tipo", "lote", "word"]


class RunOutcomes(NamedTuple):
    """The pending `cells` with their `outcome` and missing codes, and the `problems` of invalid or failing stores."""

    cells: DataFrame
    problems: DataFrame


def predict_run_outcomes(
    stores: DataFrame, pending: DataFrame, members: DataFrame, axes: Axes
) -> RunOutcomes:
    """Predict the outcome of each `pending` cell, given `members` from `compute_member_presence` and chronological `axes`.

    A store processes datasets in order, each by batch and then period, or by snapshot and then batch for the registry.
    Its run stops at the first failure, without affecting other stores. A dataset fails if it has no selected periods.
    Under strict coverage, a cell fails if any code in its batch has no rows. The first cell of a snapshot fails if the
    snapshot has no rows for the whole cohort or, under strict coverage, for any one of its codes.
    """
    is_registry = col("tipo") == REGISTRY.tipo
    is_strict = col("mode") == CoverageMode.STRICT.value
    period_index = presence.period_index(col("periodo"), axes)
    dataset_index = map_by_dataset(DATASETS.index)
    run_order = when(is_registry, array(dataset_index, period_index, "lote")).otherwise(
        array(dataset_index, "lote", period_index)
    )
    has_gap = when(is_registry, has_bit("cohort_absent", "bit")).otherwise(
        has_bit("absent", "bit")
    )
    problem = when(is_registry & ~has_bit("cohort_present", "bit"), EMPTY_SNAPSHOT)
    missing_codes = sort_and_pipe_join(
        F.filter("gaps", lambda gap: has_bit(gap["absent"], "bit"))["id_municipio"]
    )
    cell_keys = pending.select("id_acervo", "tipo", "lote", "periodo")
    cells = materialize(
        cell_keys.withColumns(
            presence.bitmap_position_columns(sort_axes_for_bounds(axes))
        )
        .join(_aggregate_batch_gaps(members), BATCH_WORD_KEY)
        .withColumns(
            {
                "turn": run_order,
                "problem": problem.when(is_strict & has_gap, MISSING_CODES),
                MISSING_CODES_COLUMN: missing_codes,
            }
        )
        .select(
            *cell_keys.columns, "word", "bit", "turn", "problem", MISSING_CODES_COLUMN
        )
    )

    title = map_by_dataset(lambda dataset: dataset.title)
    failing_cells = cells.filter(col("problem").isNotNull()).select(
        "id_acervo", "turn", "problem", _place(title)
    )
    empty_selections = summarize_selected_periods(
        get_valid_stores(stores), axes
    ).filter("fails")
    failures = failing_cells.union(
        empty_selections.select(
            "id_acervo", array(dataset_index), lit(NO_PERIOD), title
        )
    )
    first_failures = materialize(
        failures.groupBy("id_acervo").agg(
            F.min(struct("turn", "problem", "value")).alias("first")
        )
    )
    is_before_failure = col("first").isNull() | (col("turn") < col("first.turn"))
    outcome = (
        when(is_before_failure, WRITTEN)
        .when(col("turn") == col("first.turn"), FAILED)
        .otherwise(NOT_REACHED)
    )
    cell_outcomes = join_materialized(
        cells, first_failures, ["id_acervo"], "left"
    ).withColumn("outcome", outcome)
    problems = find_settings_errors(stores).union(
        first_failures.select("id_acervo", "first.problem", "first.value")
    )
    return RunOutcomes(cell_outcomes.drop("turn", "problem", "first"), problems)


def _place(title: Column) -> Column:
    batch_detail = when(
        col("tipo") != REGISTRY.tipo,
        format_string("lote %02d: %s", "lote", MISSING_CODES_COLUMN),
    )
    return concat_ws(" ", title, "periodo", batch_detail).alias("value")


def _aggregate_batch_gaps(members: DataFrame) -> DataFrame:
    """Aggregate the `absent` and `present` bitmaps per batch and per cohort, and collect each batch's `gaps` to log."""
    should_log = (col("absent") != 0) & (col("mode") != CoverageMode.OFF.value)
    batches = members.groupBy(*BATCH_WORD_KEY, "mode").agg(
        bit_or("absent").alias("absent"),
        bit_or("present").alias("present"),
        collect_list(when(should_log, struct("id_municipio", "absent"))).alias("gaps"),
    )
    cohort_window = Window.partitionBy("id_acervo", "tipo", "word")
    return batches.withColumns(
        {
            f"cohort_{name}": bit_or(name).over(cohort_window)
            for name in ("absent", "present")
        }
    )
