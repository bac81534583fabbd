"""Extract a cohort's records into a store.

Regardless of the number of periods and batches, each source is scanned three times: for its period columns, for the
municipality codes in the pending periods, and in full for the pending periods. A no-op run stops after the first scan,
which is itself skipped if the source is partitioned or mirrored by period.
"""

import json
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, from_json, lit, sort_array

from recorte.datasets import DATASETS, MOVEMENTS, REGISTRY, Dataset
from recorte.frames import rename_conflicting_columns
from recorte.functions.text import is_one_of
from recorte.operators.cells import (
    find_changed_cells,
    build_expected_cells,
    find_overlapping_cells,
    find_stale_cells,
    find_incomplete_cells,
)
from recorte.operators.cohort import Cohort
from recorte.operators.coverage import (
    compute_cell_coverage,
    apply_coverage_mode,
    count_member_rows,
)
from recorte.operators.enrichment import enrich
from recorte.operators.periods import require_periods, collect_time_axis
from recorte.operators.slices import CELL_KEY, assign_cells, tag_regime
from recorte.plans.sizing import estimate_period_sizes
from recorte.settings import Settings
from recorte.sinks.company_buckets import CompanyBuckets
from recorte.sinks.store import RUN_COLUMN, Store
from recorte.sources.tables import COMPANIES_TABLE, Sources
from recorte.workspace import materialize

log = logging.getLogger(__name__)


def extract(
    sources: Sources,
    cohort: Cohort,
    store: Store,
    settings: Settings,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Extract the datasets sequentially and return their cells in the store. Stops at the first failure."""
    for dataset in datasets:
        extract_dataset(sources, cohort, store, settings, dataset)
    return store.cells().filter(
        col("tipo").isin([dataset.tipo for dataset in datasets])
    )


def extract_dataset(
    sources: Sources,
    cohort: Cohort,
    store: Store,
    settings: Settings,
    dataset: Dataset,
    batches: Collection[int] | None = None,
) -> str | None:
    """Incrementally update one dataset in a store. Returns the manifest run ID, or None if there was nothing to do.

    Existing cells at their canonical paths are first registered in the manifest, and reported if they contain codes
    from another batch. Unless overwrite or refresh is enabled, a stored cell is rewritten only if a file is missing or
    its batch membership changed. Stale cells that this run does not rewrite are invalidated, so no record written by a
    run ever appears in two batches. If the coverage check fails, only stale cells that overlap the written cells are
    invalidated. `batches` restricts the run to the given batches, to split a very large extract into several commits.
    """
    cohort.require_valid()
    bounds = settings.bounds(dataset.grain)
    periods = collect_time_axis(sources.calendar(dataset), dataset, bounds)
    require_periods(periods, dataset, bounds)

    store.adopt(dataset, cohort)
    stored_cells = store.holdings(dataset)
    in_scope = lit(True) if batches is None else is_one_of("lote", list(batches))
    reusable_cells = stored_cells.limit(0) if settings.overwrite else stored_cells
    if store.has_entries(dataset) and not settings.overwrite:
        if settings.refresh and not stored_cells.isEmpty():
            stored_records = store.read(
                dataset, bounds, only=stored_cells.filter("intact")
            )
            source_records = rename_conflicting_columns(
                read_cell_records(sources, cohort, dataset, periods), [RUN_COLUMN]
            )
            reusable_cells = materialize(
                stored_cells.join(
                    find_changed_cells(stored_records, source_records),
                    CELL_KEY,
                    "left_anti",
                )
            )
        periods = _collect_periods(
            find_incomplete_cells(
                build_expected_cells(cohort, periods).filter(in_scope), reusable_cells
            )
        )

    source = sources.covering(dataset.table, periods, cohort.pushed_codes)
    candidate_cells = compute_cell_coverage(
        count_member_rows(source, dataset, cohort, periods), dataset, settings.coverage
    ).filter(in_scope)
    if settings.estimate:
        candidate_cells = candidate_cells.withColumn(
            "gb_estimados", _log_period_sizes(sources, cohort, dataset, periods)
        )
    coverage_result = apply_coverage_mode(
        materialize(find_incomplete_cells(candidate_cells, reusable_cells)),
        dataset,
        settings.coverage,
    )
    stale_cells = find_stale_cells(stored_cells, cohort)
    if coverage_result.failure:
        periods = _collect_periods(coverage_result.cells)
        stale_cells = find_overlapping_cells(stale_cells, coverage_result.cells)
    run_id = store.write(
        dataset,
        read_cell_records(sources, cohort, dataset, periods),
        coverage_result,
        stale_cells,
    )
    if coverage_result.failure:
        raise coverage_result.failure
    return run_id


def _log_period_sizes(
    sources: Sources, cohort: Cohort, dataset: Dataset, periods: Sequence[str]
) -> Column:
    """Log the estimated size of each period to be read, and return a column that looks it up by `periodo`."""
    log.info("%s: %d period(s) to read", dataset.title, len(periods))
    sizes = estimate_period_sizes(sources, dataset, periods, cohort)
    for period, size in sizes.items():
        log.info("%s %s: %s", dataset.title, period, size)
    return from_json(lit(json.dumps(sizes)), "map<string, string>")[col("periodo")]


def read_cell_records(
    sources: Sources, cohort: Cohort, dataset: Dataset, periods: Sequence[str]
) -> DataFrame:
    """Read the cohort's records for `periods` in the store's schema, with movements tagged and establishments enriched."""
    source = sources.covering(dataset.table, periods, cohort.pushed_codes).filter(
        dataset.grain.among(periods)
    )
    return add_extract_columns(
        sources, dataset, assign_cells(source, dataset, cohort), periods
    )


def add_extract_columns(
    sources: Sources, dataset: Dataset, records: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Add the dataset's derived and enrichment columns to the source `records` for `periods`."""
    if dataset is MOVEMENTS:
        return tag_regime(records)
    if dataset is not REGISTRY:
        return records
    if sources.company_buckets and periods:
        return (
            CompanyBuckets(sources.spark, sources.company_buckets)
            .refresh(sources)
            .enrich(records)
        )
    return enrich(
        records, sources.covering(COMPANIES_TABLE, periods), sources.tax_regimes
    )


def _collect_periods(cells: DataFrame) -> list[str]:
    return cells.agg(sort_array(collect_set("periodo"))).first()[0]
