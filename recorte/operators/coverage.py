"""Pre-write checks that every municipality in a cohort has records."""

import warnings
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    format_string,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from recorte.datasets import REGISTRY, Dataset
from recorte.errors import CoverageError, CoverageWarning, EmptySnapshotError
from recorte.frames import require_columns
from recorte.functions.codes import municipality_code
from recorte.functions.text import sort_and_pipe_join
from recorte.operators.cohort import Cohort, batch_identity_aggregates
from recorte.operators.periods import census, explode_periods
from recorte.operators.slices import CELL_KEY, select_slice
from recorte.settings import CoverageMode

MISSING_CODES_COLUMN = "municipios_faltantes"
SNAPSHOT_MISSING_CODES_COLUMN = "municipios_faltantes_snapshot"
MAX_GAPS_IN_WARNING = 20


def check_coverage(
    records: DataFrame,
    cohort: Cohort,
    mode: CoverageMode | str = CoverageMode.WARNING,
    description: str = "The slice",
) -> list[str]:
    """Return the sorted cohort codes missing from `records`. `mode` selects whether to raise, warn or skip the check."""
    mode = CoverageMode.parse(mode)
    if mode == CoverageMode.OFF:
        return []
    present_codes = require_columns(records, ["id_municipio"], description).select(
        municipality_code(records).alias("id_municipio")
    )
    missing_members = cohort.members.join(
        present_codes.distinct(), "id_municipio", "left_anti"
    )
    missing_codes = sorted(member.id_municipio for member in missing_members.collect())
    if missing_codes and mode == CoverageMode.STRICT:
        raise CoverageError(description, missing_codes)
    if missing_codes:
        warnings.warn(
            f"{description} has no record of {', '.join(missing_codes)}.",
            CoverageWarning,
            stacklevel=2,
        )
    return missing_codes


def count_member_rows(
    records: DataFrame, dataset: Dataset, cohort: Cohort, period_labels: Sequence[str]
) -> DataFrame:
    """Return the row count (`linhas`) for each cohort member in each given period, or 0 if the source has no rows."""
    counts = census(
        select_slice(records, dataset, cohort, period_labels), dataset
    ).select("periodo", "id_municipio", "linhas")
    expected = explode_periods(
        cohort.members.select("id_municipio", "lote"), period_labels
    )
    return expected.join(counts, ["periodo", "id_municipio"], "left").fillna(
        0, "linhas"
    )


def compute_cell_coverage(
    counts: DataFrame, dataset: Dataset, mode: CoverageMode = CoverageMode.WARNING
) -> DataFrame:
    """Aggregate the output of `count_member_rows` into `lote_hash`, `municipios`, `linhas` and missing codes per cell.

    `municipios_faltantes` lists the batch's codes that have no rows. For the registry, `municipios_faltantes_snapshot`
    lists them for the whole cohort and `linhas_snapshot` is the cohort's row count. For other datasets the snapshot
    list is null. When coverage is off, no codes are reported as missing.
    """
    is_missing = (col("linhas") == 0) & lit(mode != CoverageMode.OFF)
    cells = counts.groupBy(*CELL_KEY).agg(
        *batch_identity_aggregates(),
        F.sum("linhas").alias("linhas"),
        collect_list(when(is_missing, col("id_municipio"))).alias("missing"),
    )
    missing_code_cols = {
        MISSING_CODES_COLUMN: sort_and_pipe_join(col("missing")),
        SNAPSHOT_MISSING_CODES_COLUMN: lit(None).cast("string"),
    }
    if dataset is REGISTRY:
        snapshot_window = Window.partitionBy("periodo")
        missing_code_cols[SNAPSHOT_MISSING_CODES_COLUMN] = sort_and_pipe_join(
            flatten(collect_list("missing").over(snapshot_window))
        )
        cells = cells.withColumn(
            "linhas_snapshot", F.sum("linhas").over(snapshot_window)
        )
    return cells.withColumns(missing_code_cols).drop("missing")


class CoverageResult(NamedTuple):
    """The writable cells, their `count` and total `rows`, and a deferred error to raise if any cells were excluded."""

    cells: DataFrame
    count: int
    rows: int
    failure: Exception | None


def apply_coverage_mode(
    cells: DataFrame, dataset: Dataset, mode: CoverageMode
) -> CoverageResult:
    """Apply a coverage mode to the output of `compute_cell_coverage`.

    Cells before the first failure are kept, so a rerun resumes from that point. The registry is ordered by snapshot,
    and an empty snapshot fails in every mode. Other datasets are ordered by batch, then period.
    """
    is_strict = lit(mode == CoverageMode.STRICT)
    grain = dataset.grain
    cells = cells.select("*", *grain.parse(col("periodo"))).select(
        *cells.columns, grain.ordinal().alias("ordinal")
    )
    if dataset is REGISTRY:
        sort_key = array("ordinal")
        is_failure = (col("linhas_snapshot") == 0) | (
            is_strict & (col(SNAPSHOT_MISSING_CODES_COLUMN) != "")
        )
    else:
        sort_key = array("lote", "ordinal")
        is_failure = is_strict & (col(MISSING_CODES_COLUMN) != "")

    # There is at most one row per batch and period, so a single task can aggregate them without a shuffle.
    summary_aggs = [
        min_by(struct("*"), when(is_failure, col("turn"))).alias("failed"),
        F.count("*").alias("cells"),
        coalesce(F.sum("linhas"), lit(0)).alias("rows"),
        _collect_first_gaps(col("periodo"), SNAPSHOT_MISSING_CODES_COLUMN).alias(
            "snapshot_gaps"
        ),
        _collect_first_gaps(
            format_string("%s lote %02d", *CELL_KEY), MISSING_CODES_COLUMN
        ).alias("cell_gaps"),
    ]
    cells = cells.withColumn("turn", sort_key)
    failure = None
    summary = cells.coalesce(1).agg(*summary_aggs).first()
    if summary.failed:
        failure = _build_coverage_error(summary.failed, dataset)
        cells = cells.filter(sort_key < lit(summary.failed.turn).cast("array<long>"))
        summary = cells.coalesce(1).agg(*summary_aggs).first()
    if mode == CoverageMode.WARNING:
        _warn_about_gaps(summary.snapshot_gaps, dataset)
        _warn_about_gaps(summary.cell_gaps, dataset)
    return CoverageResult(
        cells.drop("turn", "ordinal"), summary.cells, summary.rows, failure
    )


def _collect_first_gaps(label: Column, missing_codes_col: str) -> Column:
    gap = when(
        col(missing_codes_col) != "",
        struct(label.alias("place"), col(missing_codes_col).alias("codes")),
    )
    return F.slice(sort_array(collect_set(gap)), 1, MAX_GAPS_IN_WARNING + 1)


def _build_coverage_error(cell: Row, dataset: Dataset) -> Exception:
    description = f"{dataset.title} {cell.periodo}"
    if dataset is not REGISTRY:
        return CoverageError(
            f"{description} lote {cell.lote:02d}",
            cell[MISSING_CODES_COLUMN].split("|"),
            cell.periodo,
            cell.lote,
        )
    if cell.linhas_snapshot == 0:
        return EmptySnapshotError(
            f"{description} has no record of any municipality of the cohort."
        )
    return CoverageError(
        description, cell[SNAPSHOT_MISSING_CODES_COLUMN].split("|"), cell.periodo
    )


def _warn_about_gaps(gaps: Sequence[Row], dataset: Dataset) -> None:
    if gaps:
        details = "; ".join(
            f"{gap.place}: {gap.codes}" for gap in gaps[:MAX_GAPS_IN_WARNING]
        )
        truncation_note = (
            "; the manifest lists the rest" if len(gaps) > MAX_GAPS_IN_WARNING else ""
        )
        warnings.warn(
            f"{dataset.title} lacks municipalities in {details}{truncation_note}.",
            CoverageWarning,
            stacklevel=4,
        )
