"""Export a store for external tools that are unaware of its run layout, and verify the export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from recorte.errors import StoreError
from recorte.functions.names import cell_path
from recorte.jobs.validate import inspect_store
from recorte.operators import inventory
from recorte.operators.cohort import Cohort
from recorte.operators.coverage import MISSING_CODES_COLUMN
from recorte.operators.slices import CELL_KEY
from recorte.settings import DEFAULT_LIST_FILE, SETTINGS_FILE, Settings
from recorte.sinks.plain_manifest import MANIFEST_FILE, append_entries
from recorte.sinks.reports import write_single_csv, write_plain_report
from recorte.sinks.store import Store
from recorte.sources.files import copy_files, inspect_files, count_file_records
from recorte.sources.filesystem import (
    list_child_names,
    exists,
    publish_text,
    qualify_path,
)
from recorte.stores.manifests import parse_entries
from recorte.workspace import new_scratch_path, spread


def export_store(
    store: Store, cohort: Cohort, settings: Settings, target: str
) -> DataFrame:
    """Copy the active cells to their canonical paths in the new directory `target` and return the file mapping.

    An example path is `dados/processado/caged/novo_caged_lote03_2023_01.parquet`. A multi-file cell becomes a directory
    of part files, which pandas, Arrow and Spark read like a single file, so no cell has to fit into one task. The
    municipality list, settings and a file index are exported too. The CSV manifest, with the checksums recorded when
    the cells were written, is written last and so marks the export as complete. The export is itself a valid store.
    """
    export = Store(store.spark, target)
    if list_child_names(export.root):
        raise StoreError(f"{export.root} is not empty; export into a new folder.")
    is_multi_file = count("*").over(Window.partitionBy("tipo", *CELL_KEY)) > 1
    part_name = when(is_multi_file, substring_index("arquivo", "/", -1))
    files = (
        store.logged_files()
        .drop("esquema")
        .withColumn("destino", concat_ws("/", cell_path(), part_name))
    )
    copied_files = copy_files(files, store.root, export.root)

    publish_text(f"{export.root}/{SETTINGS_FILE}", settings.as_json(cohort.batch_size))
    codes = (
        cohort.members.coalesce(1)
        .sortWithinPartitions("position")
        .select("id_municipio")
    )
    write_single_csv(
        f"{export.root}/{DEFAULT_LIST_FILE}", codes.columns, codes.toLocalIterator()
    )
    index = (
        inventory.build_file_index(inspect_store(export))
        .orderBy("position")
        .select(*inventory.INDEX_COLUMNS)
    )
    write_plain_report(index, export.control_folder, inventory.INDEX_REPORT)
    staging_path = qualify_path(store.spark, new_scratch_path(store.spark, "lines"))
    append_entries(
        export.root, copied_files.withColumn("arquivo", col("destino")), staging_path
    )
    return copied_files.select(
        "tipo", *CELL_KEY, "linhas", "sha256", "arquivo", "destino"
    )


def verify_export(spark: SparkSession, root: str) -> DataFrame:
    """Verify an export against its own manifest, without reading the original store or the sources.

    Returns one row per cell in the manifest or on disk. `status` is `lost` (manifest only), `unlogged` (disk only),
    `changed` (files or checksums differ from the manifest) or `ok`. `linhas` and the missing municipalities come from
    the manifest. `received` is the number of records read from an `ok` cell.
    """
    export = Store(spark, root)
    if not exists(f"{export.root}/{MANIFEST_FILE}"):
        raise StoreError(f"{export.root} has no manifest, so it is no complete export.")
    lines = spark.read.text(f"{export.root}/{MANIFEST_FILE}")
    lines = lines.select(lit(0), monotonically_increasing_id(), "value").toDF(
        "id_acervo", "linha", "texto"
    )
    latest_entry = max_by(
        struct("sha256", "linhas", MISSING_CODES_COLUMN), "linha"
    ).alias("logged")
    manifest_entries = parse_entries(lines).groupBy("arquivo").agg(latest_entry)
    disk_files = inventory.select_cell_files(export.files()).select("arquivo")
    disk_checksums = inspect_files(disk_files, export.root).select("arquivo", "sha256")

    files = inventory.select_cell_files(
        manifest_entries.join(disk_checksums, "arquivo", "full")
    )
    checksum_matches = col("sha256").eqNullSafe(col("logged.sha256"))
    record_count = count_file_records(
        export.root, when(checksum_matches, col("arquivo"))
    )
    status = (
        when(count("sha256") == 0, "lost")
        .when(count("logged") == 0, "unlogged")
        .when(bool_and(checksum_matches), "ok")
        .otherwise("changed")
    )
    return (
        spread(files, "arquivo")
        .withColumn("received", record_count)
        .groupBy(
            "tipo",
            "lote",
            "periodo",
            regexp_extract("arquivo", r"\A.*?\.parquet(?=/|\z)", 0).alias("arquivo"),
        )
        .agg(
            status.alias("status"),
            F.sum("logged.linhas").alias("linhas"),
            F.max(col("logged")[MISSING_CODES_COLUMN]).alias(MISSING_CODES_COLUMN),
            when(bool_and(checksum_matches), F.sum("received")).alias("received"),
        )
    )
