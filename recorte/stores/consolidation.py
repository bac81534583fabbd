"""Compact and deduplicate the small, overlapping files of all stores into one table per dataset.

A first pass summarizes the municipalities and columns in each file, and deduplication runs on those summaries alone.
Only files that contribute records are then decoded again, so superseded records are never shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    struct,
    to_json,
)

from recorte.datasets import DATASETS, Dataset
from recorte.frames import column, union_all
from recorte.operators.inventory import file_content, filter_valid_file_names
from recorte.operators.skew import join_lookup
from recorte.sinks.versioned import VersionedTable
from recorte.stores import decoding
from recorte.workspace import (
    run_concurrently,
    is_broadcastable,
    with_join_hint,
    materialize,
    repartition_if_few_splits,
    stage,
)

FILE_KEY = ["id_acervo", "arquivo"]
LINEAGE_COLUMNS = ["periodo", *FILE_KEY]


class Consolidation:
    """The merged tables under `target`, plus quarantine tables for rejected records and unreadable files."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.tables = {
            dataset: VersionedTable(spark, f"{target}/{dataset.tipo}", ["periodo"])
            for dataset in DATASETS
        }
        self.rejected_records = VersionedTable(spark, f"{target}/rejected_records")
        self.unreadable_files = VersionedTable(spark, f"{target}/unreadable_files")

    def merge(self, files_df: DataFrame) -> None:
        """Overwrite all tables from the files in `files_df` that have valid names.

        For each dataset, period and municipality, keep only the records from the latest stored cell that has any, even
        if that cell spans several files. Each table has the lineage columns (period, store and path), followed by the
        union of the columns in its dataset's files. Records without a municipality are quarantined as JSON.
        """
        metadata_columns = [*FILE_KEY, "tipo", "periodo", "particao", "modificado_em"]
        valid_files_df = repartition_if_few_splits(
            filter_valid_file_names(files_df).select(
                *metadata_columns, file_content(files_df).alias("content")
            ),
            *FILE_KEY,
        )
        summaries_df = materialize(
            valid_files_df.select(
                *metadata_columns, decoding.summary(col("content")).alias("summary")
            )
        )

        codes_to_keep_df = materialize(_get_codes_to_keep(summaries_df))
        if is_broadcastable(codes_to_keep_df):
            selected_df = valid_files_df.join(broadcast(codes_to_keep_df), FILE_KEY)
        else:
            # The file keys alone may be small enough to broadcast, dropping superseded files before the shuffle.
            prefiltered_df = valid_files_df.join(
                with_join_hint(codes_to_keep_df.select(*FILE_KEY)),
                FILE_KEY,
                "left_semi",
            )
            selected_df = prefiltered_df.join(
                codes_to_keep_df.hint("shuffle_merge"), FILE_KEY
            )
        # Partition the staged data by dataset so the writes below do not each scan the contents of every file.
        staged_df = stage(
            selected_df.select(*LINEAGE_COLUMNS, "keep", "content", "tipo"),
            partition_by=["tipo"],
        )

        schemas = decoding.infer_dataset_schemas(summaries_df)
        has_code = col("id_municipio").isNotNull()
        write_tasks, rejected_dfs = [], []
        for dataset, table in self.tables.items():
            dataset_files_df = staged_df.filter(col("tipo") == dataset.tipo)
            decode = partial(
                decoding.decode, origin=LINEAGE_COLUMNS, columns=schemas[dataset.tipo]
            )
            write_tasks.append(
                partial(table.replace, decode(dataset_files_df).filter(has_code))
            )
            files_with_rejects_df = dataset_files_df.filter(
                exists("keep", lambda code: code.isNull())
            )
            rejected_dfs.append(
                _to_json_records(
                    decode(files_with_rejects_df).filter(~has_code), dataset
                )
            )
        unreadable_df = summaries_df.filter(col("summary").isNull()).drop("summary")
        write_tasks += [
            partial(self.rejected_records.replace, union_all(rejected_dfs)),
            partial(self.unreadable_files.replace, unreadable_df),
        ]
        run_concurrently(self.spark, write_tasks)

    def origins(self) -> DataFrame:
        """Return the merged tables' lineage: source file and row count per dataset, period and municipality."""
        group_columns = ["tipo", "periodo", "id_municipio", *FILE_KEY]
        merged_dfs = (
            table.read().withColumn("tipo", lit(dataset.tipo))
            for dataset, table in self.tables.items()
        )
        return (
            union_all(df.select(*group_columns) for df in merged_dfs)
            .groupBy(*group_columns)
            .agg(count("*").alias("linhas"))
        )


def _get_codes_to_keep(summaries_df: DataFrame) -> DataFrame:
    """Return each file's municipality codes for which its cell is the latest, plus null if it has records to reject."""
    codes_df = summaries_df.withColumn("code", explode("summary.codes")).drop("summary")
    latest_cells_df = (
        codes_df.filter(col("code").isNotNull())
        .groupBy("tipo", "periodo", "code")
        .agg(F.max(struct("modificado_em", "id_acervo", "particao")).alias("newest"))
        .select("tipo", "code", "newest.id_acervo", "newest.particao")
    )
    retained_df = join_lookup(
        codes_df, latest_cells_df, latest_cells_df.columns
    ).unionByName(codes_df.filter(col("code").isNull()))
    return retained_df.groupBy(*FILE_KEY).agg(
        collect_list(struct("code"))["code"].alias("keep")
    )


def _to_json_records(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    payload = struct(
        *(column(name) for name in records_df.columns if name not in LINEAGE_COLUMNS)
    )
    return records_df.select(
        lit(dataset.tipo).alias("tipo"),
        *LINEAGE_COLUMNS,
        to_json(payload).alias("record"),
    )
