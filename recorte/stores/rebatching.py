"""Reassign each store's records to (batch, period) cells by its current municipality list, without rereading the sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from recorte.datasets import DATASETS, Dataset
from recorte.frames import column, all_not_null, union_all
from recorte.functions.names import parse_batch_number, parse_period_label
from recorte.functions.text import sort_and_pipe_join
from recorte.operators.inventory import file_content, filter_valid_file_names
from recorte.operators.skew import join_lookup, join_materialized
from recorte.operators.slices import CELL_KEY
from recorte.sinks.versioned import VersionedTable
from recorte.stores import decoding
from recorte.stores.fleet import explode_store_members, get_valid_stores
from recorte.workspace import (
    run_concurrently,
    with_join_hint,
    materialize,
    repartition_if_few_splits,
    stage,
)

FILE_KEY = ["id_acervo", "arquivo"]
LINEAGE_COLUMNS = [*FILE_KEY, "particao", "modificado_em", *CELL_KEY]
PERIOD_TYPES = {"ano": "long", "mes": "long", "data": "date"}


class Rebatching:
    """Manage the rebatched tables under `target`: one per dataset, covering all stores, plus two quarantine tables.

    Dataset tables are partitioned by `periodo`. Each record's store, current `lote` and source file precede its data
    columns.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.tables = {
            dataset: VersionedTable(spark, f"{target}/{dataset.tipo}", ["periodo"])
            for dataset in DATASETS
        }
        self.rejected_records = VersionedTable(spark, f"{target}/rejected_records")
        self.unreadable_files = VersionedTable(spark, f"{target}/unreadable_files")

    def move(self, stores: DataFrame, files: DataFrame) -> None:
        """Rebuild all tables from the validly named files of the valid stores.

        Records are routed by their own municipality code and period, regardless of file name. For each store, period
        and code, only the records from the most recently modified source cell that has any are kept. Rejected records
        are stored as JSON with a `reason` of `no_period`, `no_code` or `not_in_cohort`.
        """
        members = materialize(
            explode_store_members(get_valid_stores(stores)).select(
                "id_acervo", "id_municipio", "lote"
            )
        )
        input_files = filter_valid_file_names(files).select(
            *LINEAGE_COLUMNS, "tipo", file_content(files).alias("content")
        )
        input_files = input_files.join(
            with_join_hint(members.select("id_acervo").distinct()),
            "id_acervo",
            "left_semi",
        )
        summarized = repartition_if_few_splits(input_files, *FILE_KEY).withColumn(
            "summary", decoding.summary(col("content"))
        )
        staged = stage(summarized, partition_by=["tipo"])
        schemas = decoding.infer_dataset_schemas(staged)

        def rebatch_dataset(dataset: Dataset) -> DataFrame:
            dataset_files = staged.filter(
                (col("tipo") == dataset.tipo) & all_not_null("summary")
            ).drop("summary")
            records = stage(
                _with_record_period(
                    decoding.decode(
                        dataset_files, LINEAGE_COLUMNS, schemas[dataset.tipo]
                    ),
                    dataset,
                )
            )
            routed = join_materialized(
                records, members, ["id_acervo", "id_municipio"], "left"
            )
            latest_records = _filter_latest_cells(
                routed.filter(all_not_null(*CELL_KEY))
            )
            self.tables[dataset].replace(
                latest_records.select(
                    "id_acervo", "lote", "periodo", "arquivo", "particao", "record.*"
                )
            )
            return _to_rejected_records(
                routed.filter(~all_not_null(*CELL_KEY)), dataset
            )

        rejected_dfs = run_concurrently(
            self.spark, [partial(rebatch_dataset, dataset) for dataset in DATASETS]
        )
        self.rejected_records.replace(union_all(rejected_dfs))
        unreadable = staged.filter(~all_not_null("summary")).select(
            *FILE_KEY, "tipo", lit("unreadable").alias("reason")
        )
        self.unreadable_files.replace(unreadable)

    def cells(self, stores: DataFrame) -> DataFrame:
        """Summarize each stored cell: its row count (`linhas`), rows `moved` from other cells, and missing codes."""
        is_moved = (parse_batch_number(col("particao")) != col("lote")) | (
            parse_period_label(col("particao")) != col("periodo")
        )
        records = union_all(
            table.read().select(
                "id_acervo",
                lit(dataset.tipo).alias("tipo"),
                *CELL_KEY,
                "id_municipio",
                "particao",
            )
            for dataset, table in self.tables.items()
        )
        batch_key = ["id_acervo", "lote"]
        group_key = ["id_acervo", "tipo", "lote", "periodo"]
        cell_stats = records.groupBy(*group_key).agg(
            count("*").alias("linhas"),
            count_if(is_moved).alias("moved"),
            collect_set("id_municipio").alias("found"),
        )
        expected_codes = (
            explode_store_members(get_valid_stores(stores))
            .groupBy(*batch_key)
            .agg(collect_list("id_municipio").alias("codes"))
        )
        missing_codes = sort_and_pipe_join(array_except("codes", "found")).alias(
            "municipios_faltantes"
        )
        return cell_stats.join(expected_codes, batch_key).select(
            *group_key, "linhas", "moved", missing_codes
        )


def _with_record_period(decoded: DataFrame, dataset: Dataset) -> DataFrame:
    """Pack each row into a `record` struct, keeping its source file and code and deriving `periodo` from its own columns."""
    record = struct(*map(column, decoded.columns[len(LINEAGE_COLUMNS) :])).alias(
        "record"
    )
    period_columns = [
        (col(name) if name in decoded.columns else lit(None))
        .try_cast(PERIOD_TYPES[name])
        .alias(name)
        for name in dataset.grain.columns
    ]
    with_period = decoded.select(
        *FILE_KEY, "particao", "modificado_em", "id_municipio", record, *period_columns
    )
    return with_period.withColumn("periodo", dataset.grain.label()).drop(
        *dataset.grain.columns
    )


def _filter_latest_cells(records: DataFrame) -> DataFrame:
    key = ["id_acervo", "periodo", "id_municipio"]
    latest_cells = records.groupBy(*key).agg(
        max_by("particao", struct("modificado_em", "particao")).alias("particao")
    )
    return join_lookup(records, latest_cells, [*key, "particao"])


def _to_rejected_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    reason = (
        when(~all_not_null("periodo"), "no_period")
        .when(~all_not_null("id_municipio"), "no_code")
        .otherwise("not_in_cohort")
    )
    tipo = lit(dataset.tipo).alias("tipo")
    record = to_json("record").alias("record")
    return records.select(*FILE_KEY, tipo, reason.alias("reason"), record)
