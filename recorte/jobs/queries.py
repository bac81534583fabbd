"""Ready-to-run extract jobs over a directory of source tables. Each writes a new store in the shared scratch directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from recorte.datasets import (
    DATASETS,
    EMPLOYERS,
    EMPLOYMENT_LINKS,
    MOVEMENTS,
    REGISTRY,
    Dataset,
)
from recorte.errors import CoverageError
from recorte.frames import union_all
from recorte.functions.names import cell_path
from recorte.functions.periods import Bounds
from recorte.jobs.export import export_store
from recorte.jobs.extract import extract, extract_dataset
from recorte.jobs.fleet_extract import extract_stores
from recorte.jobs.project import Project
from recorte.jobs.validate import (
    recount_cells,
    validate_store,
    verify_cells,
    with_period_label,
)
from recorte.operators.cells import build_expected_cells, find_incomplete_cells
from recorte.operators.cohort import Cohort
from recorte.operators.coverage import (
    MISSING_CODES_COLUMN,
    SNAPSHOT_MISSING_CODES_COLUMN,
)
from recorte.operators.periods import collect_time_axis
from recorte.operators.slices import CELL_KEY
from recorte.settings import CoverageMode, Settings
from recorte.sinks.pool import Pool
from recorte.sinks.store import Store
from recorte.sources.mirror import Mirror, MirroredSources
from recorte.sources.tables import Sources
from recorte.workspace import run_concurrently, new_scratch_path

NATIONWIDE_BATCH_SIZE = 500
NATIONWIDE_YEARS = Bounds(2021, 2024)


def extract_to_new_store(
    sources: Sources, cohort: Cohort, *datasets: Dataset, **settings
) -> Store:
    """Extract the cohort's `datasets` into a new store in the shared scratch directory and return the store."""
    store = Store(sources.spark, new_scratch_path(sources.spark, "store"))
    extract(sources, cohort, store, Settings(estimate=False, **settings), datasets)
    return store


def extract_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cohort's employment links and employers for all years and return the cells from the manifest."""
    sources = Sources(spark, folder)
    store = extract_to_new_store(
        sources, Cohort.from_list(sources.municipalities), EMPLOYMENT_LINKS, EMPLOYERS
    )
    return store.cells().select(
        "base", "tipo", "lote", "periodo", "particao", "linhas", MISSING_CODES_COLUMN
    )


def extract_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cohort's job movements for all months and return the stored records."""
    sources = Sources(spark, folder)
    return extract_to_new_store(
        sources, Cohort.from_list(sources.municipalities), MOVEMENTS
    ).read(MOVEMENTS)


def extract_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and enrich the cohort's establishments for all snapshots and return the stored records."""
    sources = Sources(spark, folder)
    return (
        extract_to_new_store(
            sources, Cohort.from_list(sources.municipalities), REGISTRY
        )
        .read(REGISTRY)
        .drop("periodo")
    )


def extract_nationwide(spark: SparkSession, folder: str) -> DataFrame:
    """Extract employment links for every municipality and year, then read 2021 to 2024 back from the store."""
    sources = Sources(spark, folder)
    cohort = Cohort.nationwide(sources.links, NATIONWIDE_BATCH_SIZE)
    store = extract_to_new_store(
        sources, cohort, EMPLOYMENT_LINKS, coverage=CoverageMode.OFF
    )
    return store.read(EMPLOYMENT_LINKS, NATIONWIDE_YEARS).drop("periodo")


def municipal_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract employment links nationwide, then read the cohort's records from the store, pruning all other data."""
    sources = Sources(spark, folder)
    nationwide_cohort = Cohort.nationwide(sources.links, NATIONWIDE_BATCH_SIZE)
    store = extract_to_new_store(
        sources, nationwide_cohort, EMPLOYMENT_LINKS, coverage=CoverageMode.OFF
    )
    return store.read(
        EMPLOYMENT_LINKS, municipalities=Cohort.from_list(sources.municipalities)
    ).drop("periodo")


def mirror_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the six sources, partitioned by period and sorted by key, and return the catalogue of stored blocks."""
    return Mirror.update(
        Sources(spark, folder), new_scratch_path(spark, "mirror")
    ).catalogue()


def extract_from_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the sources, extract every dataset from the mirror and bucketed companies table, and return the cells."""
    sources = Sources(spark, folder)
    mirror = Mirror.update(sources, new_scratch_path(spark, "mirror"))
    mirrored_sources = MirroredSources(
        mirror, company_buckets=new_scratch_path(spark, "buckets")
    )
    cells = extract_to_new_store(
        mirrored_sources, Cohort.from_list(sources.municipalities), *DATASETS
    ).cells()
    return cells.select(
        "base", "tipo", "lote", "periodo", "linhas", MISSING_CODES_COLUMN
    )


def extract_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pending extracts of all stores into one pool and return the outcome of each pending cell."""
    sources = Sources(spark, folder)
    return extract_stores(
        sources,
        sources.stores,
        sources.store_files,
        Pool(spark, new_scratch_path(spark, "pool")),
    )


def extract_then_index(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every dataset, validate and index the store, and check each cell's files against the manifest."""
    sources = Sources(spark, folder)
    cohort = Cohort.from_list(sources.municipalities)
    store = extract_to_new_store(sources, cohort, *DATASETS)
    return verify_cells(store, validate_store(store, cohort))


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cohort's employers partitioned by batch and year, and return the stored records."""
    sources = Sources(spark, folder)
    return extract_to_new_store(
        sources, Cohort.from_list(sources.municipalities), EMPLOYERS
    ).read(EMPLOYERS)


def partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cohort's employers, overwrite the latest year, and return each cell's row count and write count."""
    sources = Sources(spark, folder)
    cohort = Cohort.from_list(sources.municipalities)
    store = extract_to_new_store(sources, cohort, EMPLOYERS)
    latest_year = Bounds(first=int(collect_time_axis(sources.employers, EMPLOYERS)[-1]))
    extract_dataset(
        sources,
        cohort,
        store,
        Settings(years=latest_year, overwrite=True, estimate=False),
        EMPLOYERS,
    )
    return recount_cells(store, EMPLOYERS).select(*CELL_KEY, "linhas", "logged_writes")


def pending_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write employers for the first half of the cohort's batches and return the cells still pending."""
    sources = Sources(spark, folder)
    cohort = Cohort.from_list(sources.municipalities)
    store = Store(spark, new_scratch_path(spark, "store"))
    extract_dataset(
        sources,
        cohort,
        store,
        Settings(estimate=False),
        EMPLOYERS,
        range(1, cohort.batch_count // 2 + 1),
    )
    expected_cells = build_expected_cells(
        cohort, collect_time_axis(sources.employers, EMPLOYERS)
    )
    return find_incomplete_cells(expected_cells, store.holdings(EMPLOYERS)).select(
        *CELL_KEY
    )


def manifest_append(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cohort's registry snapshots and return the cells from the manifest, with both missing-code columns."""
    sources = Sources(spark, folder)
    cells = extract_to_new_store(
        sources, Cohort.from_list(sources.municipalities), REGISTRY
    ).cells()
    return cells.select(
        "base",
        "tipo",
        "lote",
        "periodo",
        "particao",
        "linhas",
        MISSING_CODES_COLUMN,
        SNAPSHOT_MISSING_CODES_COLUMN,
    )


def partition_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cohort's employers, index the files on disk, and return each cell's row and column counts."""
    sources = Sources(spark, folder)
    cohort = Cohort.from_list(sources.municipalities)
    by_cell = validate_store(
        extract_to_new_store(sources, cohort, EMPLOYERS), cohort
    ).groupBy("base", "tipo", "lote", "ano")
    return by_cell.agg(
        F.sum("linhas").alias("linhas"), F.max("colunas").alias("colunas")
    )


def export_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and export every dataset, validate the export, and return each cell's indexed row count."""
    sources = Sources(spark, folder)
    target = new_scratch_path(spark, "export")
    cohort = Cohort.from_list(sources.municipalities)
    export_store(
        extract_to_new_store(sources, cohort, *DATASETS), cohort, Settings(), target
    )
    index = with_period_label(Project.load(spark, target).validate())
    return index.groupBy(cell_path().alias("arquivo")).agg(
        F.sum("linhas").alias("linhas")
    )


def extract_coverage_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cohort's employment links once per coverage mode and return the outcome of each cell."""
    sources = Sources(spark, folder)
    cohort = Cohort.from_list(sources.municipalities)
    cells = build_expected_cells(
        cohort, collect_time_axis(sources.links, EMPLOYMENT_LINKS)
    ).select(*CELL_KEY)
    return union_all(
        run_concurrently(
            spark,
            [
                partial(_get_cell_outcomes, sources, cohort, cells, mode)
                for mode in CoverageMode
            ],
        )
    )


def _get_cell_outcomes(
    sources: Sources, cohort: Cohort, cells: DataFrame, mode: CoverageMode
) -> DataFrame:
    store = Store(sources.spark, new_scratch_path(sources.spark, "store"))
    is_failed, missing_codes = lit(False), None
    try:
        extract_dataset(
            sources,
            cohort,
            store,
            Settings(coverage=mode, estimate=False),
            EMPLOYMENT_LINKS,
        )
    except CoverageError as error:
        is_failed = (col("periodo") == error.periodo) & (col("lote") == error.lote)
        missing_codes = "|".join(error.missing)
    written_cells = (
        recount_cells(store, EMPLOYMENT_LINKS)
        if store.has_entries(EMPLOYMENT_LINKS)
        else store.cells()
    )
    return cells.join(written_cells, CELL_KEY, "left").select(
        lit(mode.value).alias("mode"),
        "lote",
        col("periodo").cast("int").alias("ano"),
        when(col("linhas").isNotNull(), "written")
        .when(is_failed, "failed")
        .otherwise("not_reached")
        .alias("outcome"),
        "linhas",
        when(is_failed, missing_codes)
        .otherwise(col(MISSING_CODES_COLUMN))
        .alias(MISSING_CODES_COLUMN),
    )
