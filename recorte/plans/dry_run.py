"""Dry run: estimate the workload of an extract without writing any records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from recorte.datasets import (
    DATASETS,
    EMPLOYERS,
    EMPLOYMENT_LINKS,
    MOVEMENTS,
    REGISTRY,
    Dataset,
    map_by_dataset,
)
from recorte.frames import create_local_df
from recorte.functions.sizes import format_size
from recorte.operators.cohort import Cohort
from recorte.operators.periods import (
    get_available_periods,
    require_periods,
    collect_time_axes,
)
from recorte.plans.sizing import estimate_bytes_by_dataset, estimate_bytes
from recorte.settings import Settings
from recorte.sinks.reports import write_single_csv
from recorte.sources.filesystem import qualify_path
from recorte.sources.tables import BLOCKS_TABLE, Sources
from recorte.workspace import materialize

# Maps each plan file name to the datasets it covers.
PLAN_REPORTS = {
    "plano_rais": (EMPLOYMENT_LINKS, EMPLOYERS),
    "plano_novo_caged": (MOVEMENTS,),
    "plano_cnpj": (REGISTRY,),
}


def plan_extracts(
    sources: Sources,
    cohort: Cohort,
    settings: Settings,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Return one row per dataset with its counts of selected periods, batches, slices, cells and source bytes.

    The cell count includes cells that are already stored. `consultas` is the number of slices requested from the
    source: one per cell, or one per snapshot for the registry. An extract reads all slices in a single scan.
    """
    cohort.require_valid()
    periods = materialize(get_available_periods(sources, datasets, settings.bounds))
    axes = collect_time_axes(periods)
    for dataset in datasets:
        require_periods(axes[dataset], dataset, settings.bounds(dataset.grain))
    if sources.has(BLOCKS_TABLE):
        totals = estimate_bytes_by_dataset(periods, sources.blocks)
    else:
        totals = create_local_df(
            sources.spark,
            "tipo string, periods long, bytes_estimados long",
            tipo=[dataset.tipo for dataset in datasets],
            periods=[len(axes[dataset]) for dataset in datasets],
            bytes_estimados=[
                estimate_bytes(sources, dataset, axes[dataset], cohort)
                for dataset in datasets
            ],
        )
    return totals.orderBy(map_by_dataset(DATASETS.index)).select(
        *plan_columns(lit(cohort.batch_count))
    )


def plan_columns(batch_count: Column) -> list[Column]:
    """Build the plan's output columns from a dataset's `tipo`, `periods` and `bytes_estimados`."""
    cell_count = col("periods") * batch_count
    return [
        map_by_dataset(lambda dataset: dataset.title).alias("base"),
        col("periods").alias("itens_temporais"),
        batch_count.cast("long").alias("lotes"),
        when(col("tipo") == REGISTRY.tipo, col("periods"))
        .otherwise(cell_count)
        .alias("consultas"),
        cell_count.alias("particoes_previstas"),
        col("bytes_estimados"),
        format_size(col("bytes_estimados")).alias("gb_estimados"),
    ]


def dry_run(
    sources: Sources,
    cohort: Cohort,
    settings: Settings,
    reports_folder: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Run `plan_extracts` and overwrite the datasets' plan reports in `reports_folder`, one CSV file per report."""
    plan = materialize(plan_extracts(sources, cohort, settings, datasets))
    rows_by_title = {row.base: row for row in plan.collect()}
    for name, report_datasets in PLAN_REPORTS.items():
        if rows := [
            rows_by_title[dataset.title]
            for dataset in report_datasets
            if dataset in datasets
        ]:
            write_single_csv(
                f"{qualify_path(sources.spark, reports_folder)}/{name}.csv",
                plan.columns,
                rows,
            )
    return plan
