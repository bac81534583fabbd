"""Validate and index a store from its files on disk."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, struct

from recorte.datasets import DATASETS, Dataset, map_by_dataset
from recorte.errors import StoreError
from recorte.frames import create_local_df
from recorte.operators import inventory
from recorte.operators.cohort import Cohort
from recorte.operators.slices import CELL_KEY
from recorte.sinks.reports import write_plain_report
from recorte.sinks.store import RUN_COLUMN, Store, get_active_files
from recorte.sources.files import inspect_files
from recorte.workspace import run_concurrently, materialize

# The inventory operators expect files from multiple stores, so a single store needs a placeholder ID.
SINGLE_STORE_ID = 0
MANIFEST_REPORT = "copia_do_manifesto"
FAILURE_MESSAGES = {
    inventory.UNREADABLE_FILE: "{detail} is not a Parquet file.",
    inventory.EMPTY_FILE: "{detail} has no rows.",
    inventory.BATCH_RANGE: "The cohort has batches 1 to {batches}, but the store also holds {detail}.",
    inventory.MISNAMED: f"{{detail}} file(s) are misnamed; {inventory.MISNAMED_REPORT}.csv lists them.",
}


def inspect_store(store: Store) -> DataFrame:
    """Return metadata for every `.parquet` file of an active cell. Misnamed files are listed but not opened.

    A cell may also be stored at its canonical path, as a single file or a directory of part files, with any batch
    number. Files from superseded cells and crashed runs are not part of the store and are ignored.
    """
    active_files = get_active_files(
        materialize(store.files()), store.manifest()
    ).withColumn("id_acervo", lit(SINGLE_STORE_ID))
    return materialize(
        inspect_files(active_files, store.root, only=col("particao").isNotNull())
    )


def validate_store(store: Store, cohort: Cohort) -> DataFrame:
    """Validate the store, overwrite its CSV reports (index, misnamed files and manifest copy), and return the index.

    An unreadable or empty file raises before the reports are written. Batches outside the cohort raise afterwards,
    and misnamed files are checked last. Missing cells are not an error, and imported cells that contain codes outside
    their batch are reported with a warning. Each report is a single plain file.
    """
    batch_count = cohort.require_valid().batch_count
    file_metadata = inspect_store(store)
    store_df = create_local_df(
        store.spark,
        "id_acervo int, lotes int",
        id_acervo=[SINGLE_STORE_ID],
        lotes=[batch_count],
    )
    result = inventory.validate_stores(store_df, file_metadata).first()

    def build_error() -> StoreError:
        return StoreError(
            FAILURE_MESSAGES[result.verdict].format(
                detail=result.detail, batches=batch_count
            )
        )

    if not result.reports_written:
        raise build_error()
    index = materialize(inventory.build_file_index(file_metadata).drop("id_acervo"))
    reports = {
        inventory.INDEX_REPORT: index.orderBy("position").drop("position"),
        inventory.MISNAMED_REPORT: inventory.list_misnamed_files(
            file_metadata.orderBy("arquivo")
        ).drop("id_acervo"),
        MANIFEST_REPORT: store.manifest()
        .drop("esquema")
        .orderBy(RUN_COLUMN, *CELL_KEY, "arquivo"),
    }
    write_tasks = [
        partial(write_plain_report, report, store.control_folder, name)
        for name, report in reports.items()
    ]
    run_concurrently(
        store.spark,
        write_tasks
        + [partial(store.report_misplaced, dataset, cohort) for dataset in DATASETS],
    )
    if result.verdict != inventory.OK:
        raise build_error()
    return index


def with_period_label(index: DataFrame) -> DataFrame:
    """Add a `periodo` label to each index row, derived from its `ano`, `mes` or `snapshot`."""
    label = map_by_dataset(lambda dataset: dataset.grain.label())
    return (
        index.withColumn("data", col("snapshot").try_cast("date"))
        .withColumn("periodo", label)
        .drop("data")
    )


def verify_cells(store: Store, index: DataFrame) -> DataFrame:
    """For each cell with files, return its indexed `linhas` and whether the files match the manifest (`verified`)."""
    join_keys = ["base", "tipo", "lote", "periodo", "arquivo"]
    file_stats = struct("sha256", "linhas")
    indexed_files = with_period_label(index).select(
        *join_keys, file_stats.alias("found")
    )
    manifest_files = store.logged_files().select(*join_keys, file_stats.alias("logged"))
    return (
        indexed_files.join(manifest_files, join_keys, "full")
        .groupBy("base", "tipo", "lote", "periodo")
        .agg(
            coalesce(F.sum("found.linhas"), lit(0)).alias("linhas"),
            bool_and(col("found").eqNullSafe(col("logged"))).alias("verified"),
        )
    )


def recount_cells(store: Store, dataset: Dataset, *aggregations: Column) -> DataFrame:
    """Return a dataset's active cells, including empty ones, with `linhas` and `aggregations` computed from the records."""
    cell_stats = (
        store.read(dataset)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("linhas"), *aggregations)
    )
    cells = store.cells().filter(col("tipo") == dataset.tipo).drop("linhas")
    return cells.join(cell_stats, CELL_KEY, "left").fillna(0, "linhas")
