"""Entry points that run the fleet jobs on a folder of tables. Output goes to a new scratch path in the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, coalesce, col, lit

from recorte.functions.names import period_fields
from recorte.operators import inventory
from recorte.sinks.reports import read_report, write_report
from recorte.sources.tables import Sources
from recorte.stores import contents, fleet, manifests, validation
from recorte.stores.consolidation import Consolidation
from recorte.stores.disk_use import compute_disk_usage
from recorte.stores.rebatching import Rebatching
from recorte.workspace import new_scratch_path


def cohort_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries in each store's municipality list before and after normalization and deduplication."""
    stores = fleet.resolve_settings(Sources(spark, folder).stores)
    raw_count = coalesce(array_size("lista_municipios"), lit(0))
    cohort = array_join("cohort", "|").alias("cohort")
    return stores.select(
        "id_acervo", raw_count.alias("listed"), F.size("cohort").alias("codes"), cohort
    )


def cohort_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split each store's normalized municipality list into numbered batches."""
    return fleet.explode_store_members(
        fleet.resolve_settings(Sources(spark, folder).stores)
    )


def settings_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the errors in the stores' municipality lists and settings that would prevent a job from starting."""
    return fleet.find_settings_errors(Sources(spark, folder).stores)


def cohort_code_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find empty municipality lists and codes that are not seven digits."""
    return settings_check(spark, folder).filter(
        col("problem").isin("empty_cohort", "bad_code")
    )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the `.parquet` files directly under each store's dataset folders, with their sizes."""
    files = inventory.select_candidate_files(Sources(spark, folder).store_files)
    size = inventory.file_size(files).alias("tamanho_bytes")
    return files.select("id_acervo", "tipo", "arquivo", "nome_arquivo", size)


def partition_name_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the batch number and period from each valid file name."""
    files = inventory.filter_valid_file_names(
        Sources(spark, folder).store_files
    ).withColumns(period_fields())
    return files.select(
        "id_acervo", "tipo", "arquivo", "lote", "ano", "mes", "snapshot"
    )


def validation_order(spark: SparkSession, folder: str) -> DataFrame:
    """Number each store's validly named files in the order they are validated and indexed."""
    files = inventory.filter_valid_file_names(Sources(spark, folder).store_files)
    return inventory.with_index_position(files).select(
        "id_acervo", "position", "arquivo"
    )


def file_footer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row, row group and column counts of each validly named file, or nulls if it is unreadable."""
    inspected = inventory.inspect_contents(
        inventory.filter_valid_file_names(Sources(spark, folder).store_files)
    )
    return inspected.select("id_acervo", "arquivo", "linhas", "row_groups", "colunas")


def file_sha256(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SHA-256 checksum of each file."""
    return manifests.compute_checksums(Sources(spark, folder).store_files)


def empty_file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Find validly named files with no rows. Any such file causes its store to fail validation."""
    return (
        store_file_faults(spark, folder)
        .filter(col("fault") == inventory.EMPTY)
        .select("id_acervo", "arquivo")
    )


def batch_range_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Find batch numbers in each valid store's file names that are out of range for its municipality list."""
    sources = Sources(spark, folder)
    return validation.find_out_of_range_batches(sources.stores, sources.store_files)


def misnamed_file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that do not match their folder's naming pattern, without opening them."""
    return inventory.list_misnamed_files(
        inventory.select_candidate_files(Sources(spark, folder).store_files)
    )


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the misnamed files report as CSV and read it back with string columns, as its consumers see it."""
    reports_folder = new_scratch_path(spark, "reports")
    write_report(
        misnamed_file_gate(spark, folder), reports_folder, inventory.MISNAMED_REPORT
    )
    return read_report(spark, reports_folder, inventory.MISNAMED_REPORT)


def validate_and_index(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every store, write the reports and return the file index."""
    sources = Sources(spark, folder)
    return validation.validate_fleet(
        sources.stores, sources.store_files, new_scratch_path(spark, "reports")
    ).index


def store_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each store."""
    sources = Sources(spark, folder)
    return validation.compute_store_verdicts(sources.stores, sources.store_files)


def store_file_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find all misnamed, unreadable, empty or out-of-range files."""
    sources = Sources(spark, folder)
    return validation.find_invalid_files(sources.stores, sources.store_files)


def store_disk_use(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's disk usage and how much of it is taken up by temporary files and copies."""
    return compute_disk_usage(Sources(spark, folder).store_files)


def manifest_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV manifests into one typed table and return it. Malformed lines are quarantined."""
    return manifests.import_manifests(
        Sources(spark, folder).manifest_lines, new_scratch_path(spark, "manifests")
    )


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the stored files against the checksums logged in the manifests."""
    sources = Sources(spark, folder)
    return manifests.audit_files(
        manifests.parse_entries(sources.manifest_lines), sources.store_files
    )


def store_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the columns and types that differ across each dataset's stored files."""
    return contents.detect_schema_drift(Sources(spark, folder).store_files)


def stored_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored records per dataset and municipality, normalizing integer codes to strings."""
    record_counts = contents.with_record_counts(Sources(spark, folder).store_files)
    return record_counts.groupBy("tipo", "id_municipio").agg(
        F.sum("records").alias("linhas")
    )


def misplaced_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored files containing records whose batch or period does not match the file name."""
    sources = Sources(spark, folder)
    return contents.misplaced_records(sources.stores, sources.store_files)


def consolidate_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all stores into one table per dataset and return the source file chosen for each period and municipality."""
    consolidation = Consolidation(spark, new_scratch_path(spark, "consolidated"))
    consolidation.merge(Sources(spark, folder).store_files)
    return consolidation.origins()


def rebatch_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Rebatch each store by its current municipality list; return row counts, moved rows and missing codes per cell."""
    sources = Sources(spark, folder)
    rebatching = Rebatching(spark, new_scratch_path(spark, "rebatched"))
    rebatching.move(sources.stores, sources.store_files)
    return rebatching.cells(sources.stores)
