"""Storage for a cohort's extracted cells (period and batch partitions), with a manifest that records every write.

    dados/processado/<dataset>/execucao=<run>/periodo=<label>/lote=<batch>/part-*.snappy.parquet
    dados/controle/manifesto/
    dados/controle/manifesto_execucoes.csv

Each run writes to its own folder and then records its files in a single commit. The manifest is the source of truth:
a cell consists of its latest write plus any later appends. As a result, partial writes are never visible, replacing
a cell is atomic, and files are never modified or deleted. Named cells (stored under the cell name, as in an export or
a store with one file per cell) are adopted, i.e. registered in place. The CSV file is a human-readable log of writes.
"""

import json
import math
import warnings
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    assert_true,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    current_timestamp,
    explode,
    flatten,
    from_json,
    inline_outer,
    lit,
    max_by,
    nullif,
    regexp_extract,
    size,
    sort_array,
    split,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StringType, StructType

from recorte.datasets import CONTROL_FOLDER, DATASETS, Dataset
from recorte.errors import BatchMismatchWarning, StoreError
from recorte.frames import (
    column,
    create_empty_df,
    join_by_hash,
    rename_conflicting_columns,
    union_all,
)
from recorte.functions.codes import municipality_code
from recorte.functions.exact import conform_to_schema, union_lossless
from recorte.functions.names import parse_batch_number, cell_name, parse_period_label
from recorte.functions.parquet import decode_nanosecond_columns
from recorte.functions.periods import UNBOUNDED, Bounds
from recorte.functions.text import is_one_of, text_array
from recorte.operators.cohort import Cohort
from recorte.operators.coverage import CoverageResult
from recorte.operators.inventory import select_dataset_files, select_cell_files
from recorte.operators.placement import find_misplaced_cells
from recorte.operators.skew import (
    hot_key_condition,
    rows_per_task,
    partition_salt,
    salted_join,
)
from recorte.operators.slices import CELL_KEY
from recorte.session import observe_in_isolated_session
from recorte.sinks.parquet import write_parquet
from recorte.sinks.plain_manifest import append_entries
from recorte.sinks.reports import write_plain_report
from recorte.sinks.versioned import VersionedTable, generate_version_name
from recorte.sources.files import (
    read_file_schema_and_codes,
    list_folder_entries,
    inspect_files,
    list_files,
    get_file_size,
)
from recorte.sources.filesystem import (
    list_child_names,
    exists,
    publish_text,
    qualify_path,
)
from recorte.workspace import broadcast_if_small, fits_broadcast, materialize, spread

MANIFEST_FOLDER = f"{CONTROL_FOLDER}/manifesto"
MISPLACED_REPORT = "fora_do_lote"
RUN_COLUMN = "execucao"
MAX_FOLDERS_PER_TASK = 500
WRITTEN = "written"
APPENDED = "appended"
ADOPTED = "adopted"
RETIRED = "retired"

# One entry per file. An empty or retired cell has a single entry with no file. The trailing columns record the cell's
# lineage: its batch's codes, source row count before enrichment, estimated size, and record schema.
# Entries for adopted files also store the codes found in the file, as a JSON array.
MANIFEST_COLUMNS = {
    "timestamp_utc": "timestamp",
    RUN_COLUMN: "string",
    "evento": "string",
    "base": "string",
    "tipo": "string",
    "lote": "int",
    "periodo": "string",
    "particao": "string",
    "arquivo": "string",
    "linhas": "long",
    "tamanho_bytes": "long",
    "sha256": "string",
    "municipios_faltantes": "string",
    "municipios_faltantes_snapshot": "string",
    "lote_hash": "string",
    "municipios": "string",
    "linhas_fonte": "long",
    "gb_estimados": "string",
    "esquema": "string",
    "codigos_lidos": "string",
}
FILE_COLUMNS = ("arquivo", "linhas", "tamanho_bytes", "sha256")


class Store:
    """A manifest-backed store at `root`, which need not exist yet. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.control_folder = f"{self.root}/{CONTROL_FOLDER}"
        self.log = VersionedTable(
            spark, f"{self.root}/{MANIFEST_FOLDER}", partition_by=["tipo"]
        )

    def manifest(self) -> DataFrame:
        """Return all manifest entries, including superseded ones."""
        return _conform_to_manifest_schema(
            self.log.read(_build_manifest_schema(MANIFEST_COLUMNS))
        )

    def has_entries(self, dataset: Dataset) -> bool:
        """Return whether the manifest has any entries for this dataset."""
        return any(
            folder.endswith(f"/tipo={dataset.tipo}")
            for folder in self.log.latest().folders
        )

    def cells(self) -> DataFrame:
        """Return one row per active cell, with its latest run's metadata, `linhas`, `files` and `logged_writes`."""
        key_columns = ["tipo", *CELL_KEY]
        metadata_columns = [
            name
            for name in MANIFEST_COLUMNS
            if name not in (*key_columns, *FILE_COLUMNS)
        ]
        cells = self._entries_in_force().groupBy(*key_columns, "logged_writes")
        latest_aggs = [
            max_by(name, RUN_COLUMN).alias(name) for name in metadata_columns
        ]
        return cells.agg(
            *latest_aggs,
            F.sum("linhas").alias("linhas"),
            F.count("arquivo").alias("files"),
        )

    def logged_files(self) -> DataFrame:
        """Return the manifest entries of the active files."""
        return self._entries_in_force().filter(col("arquivo").isNotNull())

    def files(self) -> DataFrame:
        """List `arquivo` and `tamanho_bytes` for every file in the dataset folders, including untracked files."""
        return list_files(
            self.spark, self.root, [dataset.folder for dataset in DATASETS], fan_out=2
        )

    def obsolete_files(self) -> DataFrame:
        """List files from replaced cells, retired cells and failed runs. Safe to delete while no job uses the store."""
        run_files = self.files().filter(
            col("arquivo").contains(f"/{RUN_COLUMN}=") & is_data_file(col("arquivo"))
        )
        return run_files.join(self.logged_files(), "arquivo", "left_anti")

    def holdings(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's active cells, their batch hash and codes, and whether all their files are `intact`."""
        lineage_columns = [*CELL_KEY, "lote_hash", "municipios"]
        if not self.has_entries(dataset):
            return create_empty_df(
                self.spark, f"{_build_manifest_schema(lineage_columns)}, intact boolean"
            )
        cells = self._checked_entries(dataset, UNBOUNDED).groupBy(*lineage_columns)
        return materialize(cells.agg((F.count("lost") == 0).alias("intact")))

    def read(
        self,
        dataset: Dataset,
        bounds: Bounds = UNBOUNDED,
        only: DataFrame | None = None,
        municipalities: Cohort | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the records within `bounds`, with `lote` and `periodo` last. Fails if a file is missing or changed size.

        Partitions outside `bounds` are pruned, and `only` can restrict them further by `periodo` and `lote`. For a few
        `municipalities`, only their batches are scanned and, because the files are sorted, only the matching pages.

        Cell schemas may differ and are merged losslessly: missing columns are filled with nulls, and each column is
        widened to a type that represents all its values exactly. If `schema` is given, its columns are used instead,
        and reading a value that does not fit the declared type fails.
        """
        blocks = self._blocks(
            dataset,
            Bounds(*bounds),
            only,
            municipalities and municipalities.pushed_codes,
        )
        if not blocks:
            raise StoreError(f"{self.root} holds no extract of {dataset.title}.")
        if lost_paths := [block.lost for block in blocks if block.lost]:
            raise StoreError(
                f"{self.root} has lost {min(lost_paths)}; run the extract again to repair it."
            )
        scans = []
        for scan_key in dict.fromkeys(
            (block.esquema, block.adopted) for block in blocks
        ):
            scan_blocks = [
                block
                for block in blocks
                if (block.esquema, block.adopted) == scan_key and block.periods
            ]
            scan_fn = self._scan_named if scan_key[1] else self._scan_runs
            scans.append(
                scan_fn(
                    dataset, StructType.fromJson(json.loads(scan_key[0])), scan_blocks
                )
            )
        records = _union_scans(scans, schema)
        records = records.select(
            *map(column, records.drop(RUN_COLUMN, *CELL_KEY).columns), "lote", "periodo"
        )
        return municipalities.restrict(records) if municipalities else records

    def adopt(self, dataset: Dataset, cohort: Cohort) -> None:
        """Register the cohort's named cells that are not yet in the manifest.

        Their files are left in place and treated as complete, but their codes are validated (see `report_misplaced`).
        A cell with an unreadable file is skipped and therefore treated as missing.
        """
        if not self._has_named_cells(dataset):
            return
        files = select_cell_files(
            list_files(self.spark, self.root, [dataset.folder], fan_out=1)
        )
        untracked_df = (
            files.filter(
                col("arquivo").endswith(".parquet") & (col("particao") == cell_name())
            )
            .join(self.manifest(), ["tipo", *CELL_KEY], "left_anti")
            .join(cohort.batches(), "lote")
        )
        metadata_df = inspect_files(untracked_df, self.root).withColumn(
            "found", read_file_schema_and_codes(self.root, col("arquivo"))
        )
        inspected_df = metadata_df.withColumns(
            {"esquema": col("found.schema"), "codigos_lidos": to_json("found.codes")}
        )
        is_readable = bool_and(col("esquema").isNotNull()).over(
            Window.partitionBy(*CELL_KEY)
        )
        if not (
            readable_df := materialize(
                inspected_df.withColumn("is_sound", is_readable).filter("is_sound")
            )
        ).isEmpty():
            self._commit(
                readable_df.withColumn("evento", lit(ADOPTED)), dataset, self._new_run()
            )
            self.report_misplaced(dataset, cohort)

    def report_misplaced(self, dataset: Dataset, cohort: Cohort) -> int:
        """Count adopted cells with codes outside their `cohort` batch, e.g. after the municipality list was edited.

        Writes those cells and codes to `fora_do_lote_<tipo>.csv` and emits a `BatchMismatchWarning`. Run an extract
        with `refresh` to fix them. The codes were recorded in the manifest on adoption, so no data files are read.
        """
        if not (self._has_named_cells(dataset) and self.has_entries(dataset)):
            return 0
        entries = self._entries_in_force().filter(col("tipo") == dataset.tipo)
        cells = materialize(
            find_misplaced_cells(
                entries.withColumn("id_municipio", explode(_parse_found_codes())),
                cohort,
            )
        )
        report_name = f"{MISPLACED_REPORT}_{dataset.tipo}"
        write_plain_report(cells.orderBy("arquivo"), self.control_folder, report_name)
        if count := cells.count():
            message = f"{count} adopted cell(s) of {dataset.title} hold codes outside their batch; see {report_name}.csv."
            warnings.warn(message, BatchMismatchWarning, stacklevel=2)
        return count

    def write(
        self,
        dataset: Dataset,
        records: DataFrame,
        coverage: CoverageResult,
        stale_cells: DataFrame,
    ) -> str | None:
        """Write the cells in `coverage` and retire the other `stale_cells` in one commit. Return the run ID, if any.

        `records` must have `periodo` and `lote`; records from other cells are dropped. The cells in `coverage` provide
        the expected row count (`linhas`), the batch identity and the lists of missing municipalities.
        """
        if coverage.count == 0 and stale_cells.isEmpty():
            self._update_plain_manifest()
            return None
        run = self._new_run()
        written_df = self._write_files(
            dataset, run, records, coverage.cells, coverage.count, coverage.rows
        )
        retired_df = (
            stale_cells.select(*CELL_KEY)
            .join(coverage.cells, CELL_KEY, "left_anti")
            .withColumn("evento", lit(RETIRED))
        )
        self._commit(
            union_all([written_df.withColumn("evento", lit(WRITTEN)), retired_df]),
            dataset,
            run,
        )
        return run

    def append(
        self,
        dataset: Dataset,
        records: DataFrame,
        cohort: Cohort,
        delivery: int | None = None,
    ) -> None:
        """Append `records` to their cells in one commit. More may arrive, so no municipality is marked as missing."""
        cells = materialize(
            records.groupBy(*CELL_KEY)
            .agg(F.count("*").alias("linhas"))
            .join(cohort.batches(), "lote")
        )
        count, rows = cells.coalesce(1).agg(F.count("*"), F.sum("linhas")).first()
        run = self._new_run()
        appended_df = self._write_files(dataset, run, records, cells, count, rows)
        self._commit(
            appended_df.withColumn("evento", lit(APPENDED)), dataset, run, delivery
        )

    def _new_run(self) -> str:
        return generate_version_name(self.log.latest().number + 1)

    def _commit(
        self, events: DataFrame, dataset: Dataset, run: str, delivery: int | None = None
    ) -> None:
        self.log.append(_to_manifest_entries(events, dataset, run), delivery)
        self._update_plain_manifest()

    def _has_named_cells(self, dataset: Dataset) -> bool:
        return any(
            name.endswith(".parquet")
            for name in list_child_names(f"{self.root}/{dataset.folder}")
        )

    def _update_plain_manifest(self) -> None:
        """Sync writes from all commits since the last sync to the CSV, so a crash after a commit loses no entries."""
        marker_dir = f"{self.log.path}/_copied"
        latest_commit = self.log.latest().number
        last_synced = next(
            (
                number
                for number in range(latest_commit, 0, -1)
                if exists(f"{marker_dir}/{number}")
            ),
            0,
        )
        for number in range(last_synced + 1, latest_commit + 1):
            # Compaction commits rewrite entries from earlier runs, so keep only this commit's new entries.
            is_new = substring_index(RUN_COLUMN, "-", 1).cast("long") == number
            write_entries = self.log.written_by(number).filter(
                is_new & col("evento").isin(WRITTEN, APPENDED)
            )
            append_entries(self.root, write_entries, f"{self.log.path}/_lines/{number}")
            publish_text(f"{marker_dir}/{number}", "")

    def _write_files(
        self,
        dataset: Dataset,
        run: str,
        records: DataFrame,
        cells: DataFrame,
        count: int,
        rows: int,
    ) -> DataFrame:
        """Write the records of `cells` to the run's folder and return the file metadata for the manifest.

        Row counts observed during the write are reconciled against the Parquet footers of the output files. Both sets
        of metrics are collected in the final stage of a job, where Spark counts a retried task only once.
        """
        records = rename_conflicting_columns(records, [RUN_COLUMN])
        folder = f"{dataset.folder}/{RUN_COLUMN}={run}"
        cells_to_list = (
            spread(cells, *CELL_KEY) if count > MAX_FOLDERS_PER_TASK else cells
        )
        files = self._with_files(
            cells_to_list.withColumnRenamed("linhas", "linhas_fonte"), folder
        )
        if rows:
            write_metrics = Observation()
            footer_metrics = Observation()
            partitioned_df = observe_in_isolated_session(
                self._by_cell(records, cells, count, rows),
                write_metrics,
                *_count_and_checksum_aggs(lit(1)),
            )
            sorted_df = partitioned_df.sortWithinPartitions(*CELL_KEY, "id_municipio")
            write_parquet(sorted_df, f"{self.root}/{folder}", CELL_KEY, "id_municipio")
            files = materialize(
                observe_in_isolated_session(
                    files, footer_metrics, *_count_and_checksum_aggs(col("linhas"))
                )
            )
            if write_metrics.get != footer_metrics.get:
                count_summary = f"{write_metrics.get['rows']} records were written to {folder}, and its files hold {footer_metrics.get['rows']}"
                raise StoreError(
                    f"{count_summary}, or hold them in other cells. Nothing was logged."
                )
        return files.withColumn("esquema", lit(records.drop(*CELL_KEY).schema.json()))

    def _by_cell(
        self, records: DataFrame, cells: DataFrame, count: int, rows: int
    ) -> DataFrame:
        """Repartition the records of `count` cells: one task per small cell, with large cells salted across several."""
        target_rows = rows_per_task(self.spark, rows)
        splits_df = cells.filter(col("linhas") > 0).select(
            *CELL_KEY, ceil(col("linhas") / target_rows).alias("_pieces")
        )
        # For small cells, cost depends on file count rather than size, so don't let AQE choose the partition count.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            2 * math.ceil(rows / target_rows),
        )
        splits_df = broadcast_if_small(splits_df, count)
        if fits_broadcast(count):
            joined_df = join_by_hash(records, splits_df, CELL_KEY)
        else:
            joined_df = salted_join(
                records,
                splits_df,
                CELL_KEY,
                "inner",
                hot_key_condition(records, CELL_KEY),
            )
        return joined_df.repartition(
            num_partitions, *CELL_KEY, partition_salt(col("_pieces"))
        ).drop("_pieces")

    def _with_files(self, cells: DataFrame, folder: str) -> DataFrame:
        """Explode each cell into one row per data file, with that file's metadata. An empty cell keeps a single row."""
        cell_folder = concat(
            lit(f"{folder}/periodo="), "periodo", lit("/lote="), "lote"
        )
        listing_df = cells.withColumn(
            "inside", list_folder_entries(self.root, cell_folder)
        )
        data_files = F.filter("inside", lambda entry: is_data_file(entry["arquivo"]))
        inspected_df = inspect_files(
            listing_df.select(*cells.columns, inline_outer(data_files)), self.root
        )
        # Without this check, a cell whose output files are missing would be recorded as empty and treated as complete.
        is_readable_or_empty = col("linhas").isNotNull() | (col("linhas_fonte") == 0)
        error_message = concat(
            lit("The files just written cannot be read back from "), cell_folder
        )
        return inspected_df.filter(
            assert_true(is_readable_or_empty, error_message).isNull()
        )

    def _entries_in_force(self) -> DataFrame:
        return _with_entry_status(self.manifest()).filter("in_force").drop("in_force")

    def _checked_entries(
        self,
        dataset: Dataset,
        bounds: Bounds,
        only: DataFrame | None = None,
        codes: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return a dataset's active entries, with `wanted` marking those that match the filters.

        For matching entries, `lost` holds the file path if the file is missing or its size differs from the manifest.
        """
        entries = self._entries_in_force().filter(col("tipo") == dataset.tipo)
        is_selected = dataset.grain.selects(col("periodo"), bounds)
        if codes is not None:
            entry_codes = when(
                col("evento") == ADOPTED, _parse_found_codes()
            ).otherwise(split("municipios", "[|]"))
            is_selected &= coalesce(
                arrays_overlap(entry_codes, text_array(codes)), lit(True)
            )
        if only is not None:
            entries = entries.join(
                only.select(*CELL_KEY, lit(True).alias("listed")), CELL_KEY, "left"
            )
            is_selected &= col("listed").isNotNull()
        path = when(col("wanted"), col("arquivo"))
        return (
            spread(entries, *CELL_KEY, "arquivo")
            .withColumn("wanted", is_selected)
            .withColumn(
                "lost",
                when(
                    ~get_file_size(self.root, path).eqNullSafe(col("tamanho_bytes")),
                    path,
                ),
            )
        )

    def _blocks(
        self,
        dataset: Dataset,
        bounds: Bounds,
        only: DataFrame | None,
        codes: Sequence[str] | None,
    ) -> list[Row]:
        """Group the cells to read into a few blocks of `periods` by `batches`, newest run first.

        Each block reports one `lost` file, if it has any. Blocks of `adopted` cells also list their file `paths`.
        """
        should_read = col("wanted") & col("arquivo").isNotNull()
        is_adopted = col("evento") == ADOPTED
        periods_df = (
            self._checked_entries(dataset, bounds, only, codes)
            .groupBy(RUN_COLUMN, "esquema", is_adopted.alias("adopted"), "periodo")
            .agg(
                sort_array(collect_set(when(should_read, col("lote")))).alias(
                    "batches"
                ),
                collect_set(when(should_read & is_adopted, col("arquivo"))).alias(
                    "paths"
                ),
                F.min("lost").alias("lost"),
            )
        )
        blocks = periods_df.groupBy(RUN_COLUMN, "esquema", "adopted", "batches").agg(
            collect_list(when(size("batches") > 0, col("periodo"))).alias("periods"),
            flatten(collect_list("paths")).alias("paths"),
            F.min("lost").alias("lost"),
        )
        blocks = blocks.collect()
        return sorted(
            blocks,
            key=lambda block: (block[RUN_COLUMN], len(block.esquema), block.esquema),
            reverse=True,
        )

    def _scan_named(
        self, dataset: Dataset, schema: StructType, blocks: Sequence[Row]
    ) -> DataFrame:
        records = create_empty_df(self.spark, schema)
        name = lit("")
        if paths := [f"{self.root}/{path}" for block in blocks for path in block.paths]:
            records = self.spark.read.schema(schema).parquet(*paths)
            path = records.metadataColumn("_metadata")["file_path"]
            name = regexp_extract(path, f".*/{dataset.folder}/([^/]+)", 1)
        partition_columns = {
            "periodo": parse_period_label(name),
            "lote": parse_batch_number(name),
        }
        return _cast_codes_to_string(
            decode_nanosecond_columns(
                rename_conflicting_columns(
                    records, [RUN_COLUMN, *CELL_KEY]
                ).withColumns(partition_columns)
            )
        )

    def _scan_runs(
        self, dataset: Dataset, schema: StructType, blocks: Sequence[Row]
    ) -> DataFrame:
        schema.add(RUN_COLUMN, "string").add("periodo", "string").add("lote", "integer")
        if not blocks:
            return create_empty_df(self.spark, schema)
        folder = f"{self.root}/{dataset.folder}"
        paths = [
            f"{folder}/{RUN_COLUMN}={block[RUN_COLUMN]}/periodo={period}"
            for block in blocks
            for period in block.periods
        ]
        block_predicates = (
            is_one_of(RUN_COLUMN, [block[RUN_COLUMN]])
            & is_one_of("periodo", block.periods)
            & is_one_of("lote", block.batches)
            for block in blocks
        )
        partition_filter = array_contains(array(*block_predicates), True)
        reader = self.spark.read.schema(schema).options(
            basePath=folder, pathGlobFilter="part-*.snappy.parquet"
        )
        return reader.parquet(*paths).filter(partition_filter)


def _parse_found_codes() -> Column:
    return from_json("codigos_lidos", "array<string>")


def _count_and_checksum_aggs(rows: Column) -> list[Column]:
    """Return aggregates for the sum of `rows` and a checksum of their distribution across cells."""
    cell_hash = xxhash64("periodo", col("lote").cast("long")).bitwiseAND(0xFFFF)
    return [
        coalesce(F.sum(rows), lit(0)).alias("rows"),
        coalesce(F.sum(rows * cell_hash), lit(0)).alias("cells"),
    ]


def _cast_codes_to_string(records: DataFrame) -> DataFrame:
    has_codes = "id_municipio" in records.columns
    return (
        records.withColumn("id_municipio", municipality_code(records))
        if has_codes
        else records
    )


def _union_scans(
    scans: Sequence[DataFrame], schema: StructType | str | None
) -> DataFrame:
    """Union scans whose schemas may differ, conforming to `schema` if given and widening types losslessly otherwise."""
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = [field for scan in scans for field in scan.schema] + list(
        declared_schema or ()
    )
    if len({field.dataType for field in fields if field.name == "id_municipio"}) > 1:
        scans = list(map(_cast_codes_to_string, scans))
    if declared_schema is None:
        return union_lossless(scans)
    data_schema = StructType(
        [field for field in declared_schema if field.name not in CELL_KEY]
    )
    output_schema = data_schema.add("lote", IntegerType()).add("periodo", StringType())
    return union_all(conform_to_schema(scan, output_schema) for scan in scans)


def is_data_file(path: Column) -> Column:
    """Return whether a path matches the naming pattern of Spark's Parquet part files."""
    return path.rlike(r"/part-[^/]*\.snappy\.parquet\z")


def with_partition_columns_from_path(files: DataFrame) -> DataFrame:
    """Add the run, `periodo` and `lote` parsed from `arquivo`; null unless the file is directly in a cell's folder."""
    pattern = rf"/{RUN_COLUMN}=([^/]+)/periodo=([^/]+)/lote=([0-9]+)/[^/]+\z"
    run, period, batch = (
        nullif(regexp_extract("arquivo", pattern, group), lit(""))
        for group in (1, 2, 3)
    )
    return files.withColumns(
        {RUN_COLUMN: run, "periodo": period, "lote": batch.try_cast("int")}
    )


def _with_entry_status(entries: DataFrame, *store: str) -> DataFrame:
    """Add `in_force` (whether the entry is active) and `logged_writes` (how many runs wrote to its cell)."""
    cell_window = Window.partitionBy(*store, "tipo", *CELL_KEY)
    event = col("evento")
    write_count = size(
        collect_set(when(event.isin(WRITTEN, APPENDED), col(RUN_COLUMN))).over(
            cell_window
        )
    )
    base_run = coalesce(
        F.max(when(event != APPENDED, col(RUN_COLUMN))).over(cell_window), lit("")
    )
    return entries.withColumns(
        {
            "logged_writes": write_count,
            "in_force": (event != RETIRED) & (col(RUN_COLUMN) >= base_run),
        }
    )


def get_active_files(files: DataFrame, entries: DataFrame, *store: str) -> DataFrame:
    """Return a store's active `.parquet` files according to its manifest `entries`, one version per cell.

    A file is active if it is in the folder of an active run for its cell, or belongs to a named cell that has not been
    replaced or retired. `particao`, `lote` and `periodo` identify the cell; `particao` is null for a misnamed file.
    The `store` columns distinguish between multiple stores.
    """
    entries = _with_entry_status(entries, *store)
    run_files = with_partition_columns_from_path(select_dataset_files(files))
    run_files = run_files.join(
        entries.filter("in_force"), [*store, "tipo", RUN_COLUMN, *CELL_KEY], "left_semi"
    )
    run_files = run_files.withColumn(
        "particao", when(is_data_file(col("arquivo")), cell_name())
    ).drop(RUN_COLUMN)
    superseding_entries = entries.filter(col("evento").isin(WRITTEN, RETIRED))
    named_files = select_cell_files(files).filter(col("arquivo").endswith(".parquet"))
    return named_files.join(
        superseding_entries, [*store, "tipo", "particao"], "left_anti"
    ).unionByName(run_files)


def _conform_to_manifest_schema(entries: DataFrame) -> DataFrame:
    values = {
        name: col(name) if name in entries.columns else lit(None)
        for name in MANIFEST_COLUMNS
    }
    return entries.select(
        *(
            values[name].cast(data_type).alias(name)
            for name, data_type in MANIFEST_COLUMNS.items()
        )
    )


def _build_manifest_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} {MANIFEST_COLUMNS[name]}" for name in column_names)


def _to_manifest_entries(events: DataFrame, dataset: Dataset, run: str) -> DataFrame:
    entries = events.withColumns(
        {
            "timestamp_utc": current_timestamp(),
            RUN_COLUMN: lit(run),
            "base": lit(dataset.base),
            "tipo": lit(dataset.tipo),
            "linhas": coalesce("linhas", lit(0)),
        }
    ).withColumn("particao", cell_name())
    return _conform_to_manifest_schema(entries)
