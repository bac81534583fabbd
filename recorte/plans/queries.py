"""Entry points for the planning jobs, each run against a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recorte.datasets import (
    CONTROL_FOLDER,
    EMPLOYERS,
    EMPLOYMENT_LINKS,
    MOVEMENTS,
    REGISTRY,
)
from recorte.functions.sizes import format_size
from recorte.operators.cohort import Cohort
from recorte.operators.periods import (
    get_available_periods,
    census,
    compute_period_volumes,
    collect_time_axes,
)
from recorte.plans import fleet
from recorte.plans.dry_run import dry_run
from recorte.plans.reads import estimate_batch_reads, build_source_zone_map
from recorte.plans.sizing import estimate_bytes_by_dataset, estimate_bytes_by_period
from recorte.settings import Settings
from recorte.sources.tables import Sources
from recorte.workspace import new_scratch_path


def dry_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the cohort's extract of all datasets and periods, and write the plans as CSV."""
    sources = Sources(spark, folder)
    reports_folder = f"{new_scratch_path(spark, 'store')}/{CONTROL_FOLDER}"
    return dry_run(
        sources, Cohort.from_list(sources.municipalities), Settings(), reports_folder
    )


def source_periods(spark: SparkSession, folder: str) -> DataFrame:
    """List the years, months and snapshots available in the sources, in order and with their volumes."""
    return compute_period_volumes(Sources(spark, folder).each(census))


def scan_bytes_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the source bytes scanned to read each period individually, with a running total."""
    sources = Sources(spark, folder)
    return estimate_bytes_by_period(get_available_periods(sources), sources.blocks)


def scan_bytes_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the source bytes scanned to read all periods of each dataset together."""
    sources = Sources(spark, folder)
    return estimate_bytes_by_dataset(get_available_periods(sources), sources.blocks)


def block_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block catalog, with each size formatted as in the plan reports."""
    return Sources(spark, folder).blocks.withColumn(
        "gb_estimados", format_size(col("tamanho_bytes"))
    )


def extract_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the periods, batches, slices, cells and source bytes of each store's extracts."""
    sources = Sources(spark, folder)
    return fleet.build_fleet_plans(
        sources.stores,
        collect_time_axes(get_available_periods(sources)),
        sources.blocks,
    )


def year_range(spark: SparkSession, folder: str) -> DataFrame:
    """List the years within each store's bounds, compared numerically."""
    sources = Sources(spark, folder)
    return fleet.explode_store_periods(
        sources.stores,
        collect_time_axes(
            get_available_periods(sources, [EMPLOYMENT_LINKS, EMPLOYERS])
        ),
    )


def period_label_range(spark: SparkSession, folder: str) -> DataFrame:
    """List the months and snapshots within each store's bounds, compared as strings."""
    sources = Sources(spark, folder)
    return fleet.explode_store_periods(
        sources.stores,
        collect_time_axes(get_available_periods(sources, [MOVEMENTS, REGISTRY])),
    )


def selected_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the available periods selected by each store's bounds."""
    sources = Sources(spark, folder)
    return fleet.summarize_selected_periods(
        sources.stores, collect_time_axes(get_available_periods(sources))
    )


def empty_selection_gate(spark: SparkSession, folder: str) -> DataFrame:
    """List the stores and datasets whose extract would fail because the bounds select no periods."""
    return selected_periods(spark, folder).filter("fails").select("id_acervo", "tipo")


def partition_grid(spark: SparkSession, folder: str) -> DataFrame:
    """List the expected cells of each store."""
    sources = Sources(spark, folder)
    return fleet.build_fleet_cells(
        sources.stores, collect_time_axes(get_available_periods(sources))
    ).drop("sobrescrever")


def pending_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List the cells that each store still has to extract."""
    sources = Sources(spark, folder)
    return fleet.find_pending_cells(
        sources.stores,
        sources.store_files,
        collect_time_axes(get_available_periods(sources)),
    )


def pending_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """List the registry snapshots that each store has to reread."""
    sources = Sources(spark, folder)
    return fleet.find_pending_snapshots(
        sources.stores, sources.store_files, census(sources.establishments, REGISTRY)
    )


def empty_snapshot_gate(spark: SparkSession, folder: str) -> DataFrame:
    """List the pending snapshots that would fail a store's extract because they have no rows for its cohort."""
    return (
        pending_snapshots(spark, folder).filter("fails").select("id_acervo", "periodo")
    )


def coverage_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether the municipality coverage check would pass, warn or fail for each store's extracts."""
    sources = Sources(spark, folder)
    return fleet.predict_coverage_status(sources.stores, sources.each(census))


def batch_read_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the blocks, rows and bytes that each store's batches would read from sources sorted by municipality."""
    sources = Sources(spark, folder)
    return estimate_batch_reads(
        sources.stores, build_source_zone_map(sources.each(census)), sources.blocks
    )
