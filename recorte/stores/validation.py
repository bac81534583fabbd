"""Validate and index every store in a fleet. A store's failure is reported as a row and does not affect other stores."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recorte.operators import inventory
from recorte.sinks.reports import write_reports
from recorte.stores.fleet import resolve_settings, get_valid_stores
from recorte.workspace import with_join_hint, materialize

VERDICT_REPORT = "veredictos"


class FleetValidation(NamedTuple):
    """Validation results for all stores, plus the file index and misnamed files of the stores that can be indexed."""

    verdicts: DataFrame
    index: DataFrame
    misnamed: DataFrame


def compute_store_verdicts(stores: DataFrame, files: DataFrame) -> DataFrame:
    """Return each store's result: success or its first failure. See `inventory.validate_stores` for the check order."""
    return inventory.validate_stores(
        resolve_settings(stores),
        inventory.inspect_contents(inventory.select_candidate_files(files)),
    )


def find_invalid_files(stores: DataFrame, files: DataFrame) -> DataFrame:
    """Return every invalid file, not just the first per store, with its first validation error.

    The batch range check applies only to stores with valid settings.
    """
    batch_counts = resolve_settings(stores).select("id_acervo", "lotes")
    inspected = inventory.inspect_contents(
        inventory.select_candidate_files(files)
    ).join(batch_counts, "id_acervo", "left")
    validation_error = inventory.file_validation_error(col("lotes")).alias("fault")
    return inspected.select(
        "id_acervo", "arquivo", "tipo", validation_error, "lote"
    ).filter(col("fault").isNotNull())


def find_out_of_range_batches(stores: DataFrame, files: DataFrame) -> DataFrame:
    """Return the distinct batches for which a valid store has files but no municipalities, without opening any file."""
    stored_batches = (
        inventory.filter_valid_file_names(files).select("id_acervo", "lote").distinct()
    )
    out_of_range = stored_batches.join(get_valid_stores(stores), "id_acervo").filter(
        ~col("lote").between(1, col("lotes"))
    )
    return out_of_range.select("id_acervo", "lote")


def validate_fleet(
    stores: DataFrame, files: DataFrame, reports_folder: str
) -> FleetValidation:
    """Validate all stores in a single pass over their files and overwrite the three CSV reports in `reports_folder`.

    A store with invalid settings or an unreadable or empty file fails early and appears only in the verdict report.
    A store that fails on out-of-range batches or misnamed files is still reported in full.
    """
    inspected = materialize(
        inventory.inspect_contents(inventory.select_candidate_files(files))
    )
    verdicts = materialize(
        inventory.validate_stores(resolve_settings(stores), inspected)
    )
    indexable_stores = with_join_hint(
        verdicts.filter("reports_written").select("id_acervo")
    )
    reported_files = inspected.join(indexable_stores, "id_acervo", "left_semi")
    result = FleetValidation(
        verdicts,
        materialize(inventory.build_file_index(reported_files)),
        inventory.list_misnamed_files(reported_files),
    )
    reports = {
        inventory.INDEX_REPORT: result.index.orderBy("id_acervo", "position"),
        inventory.MISNAMED_REPORT: result.misnamed.orderBy(
            "id_acervo", "arquivo_fora_padrao"
        ),
        VERDICT_REPORT: verdicts,
    }
    write_reports(reports_folder, reports)
    return result
