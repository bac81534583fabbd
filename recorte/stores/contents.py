"""Check that stored files contain the batch and period in their names and have compatible schemas."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    forall,
    inline,
    lit,
    substring,
    when,
)

from recorte.datasets import Dataset, map_by_dataset
from recorte.functions.names import period_fields
from recorte.functions.parquet import CORRUPT_FILE_ERRORS, make_arrow_udf, footer_leaves
from recorte.operators.inventory import (
    file_content,
    has_inline_content,
    filter_valid_file_names,
)
from recorte.sources.files import leaves_at
from recorte.stores.fleet import explode_store_members, get_valid_stores
from recorte.stores.records import (
    get_municipality_codes,
    iter_record_batches,
    get_string_column,
)
from recorte.workspace import prepare_lookup, materialize, repartition_if_few_splits

FILE_KEY = ["id_acervo", "arquivo"]
PERIOD_COLUMNS = ("ano", "mes", "data")
RECORD_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            **dict.fromkeys(("id_municipio", *PERIOD_COLUMNS), pa.string()),
            "count_all": pa.int64(),
        }
    )
)


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Count files per dataset, leaf column and physical type, along with files missing the column, and flag conflicts.

    Only footers are read. Files are pre-aggregated by their full schema, since there are few distinct schemas.
    """
    leaf_columns = (footer_leaves if has_inline_content(files_df) else leaves_at)(
        file_content(files_df)
    )
    file_schemas_df = filter_valid_file_names(files_df).select(
        "tipo", array_distinct(leaf_columns).alias("leaves")
    )
    schema_counts_df = materialize(
        file_schemas_df.dropna()
        .groupBy("tipo", "leaves")
        .agg(count("*").alias("files"))
    )
    dataset_counts_df = schema_counts_df.groupBy("tipo").agg(
        F.sum("files").alias("all_files")
    )
    column_counts_df = (
        schema_counts_df.withColumn(
            "column_name", explode(array_distinct("leaves.column_name"))
        )
        .groupBy("tipo", "column_name")
        .agg(F.sum("files").alias("files_with"))
    )
    return (
        schema_counts_df.select("tipo", "files", inline("leaves"))
        .groupBy("tipo", "column_name", "physical_type")
        .agg(F.sum("files").alias("files"))
        .join(column_counts_df, ["tipo", "column_name"])
        .join(dataset_counts_df, "tipo")
        .select(
            "tipo",
            "column_name",
            "physical_type",
            "files",
            (col("all_files") - col("files_with")).alias("files_without"),
            (count("*").over(Window.partitionBy("tipo", "column_name")) > 1).alias(
                "conflict"
            ),
        )
    )


def _count_file_records(content: pa.Scalar) -> list[dict] | None:
    """Count a file's records by municipality and period, so only the counts are sent back to the JVM."""
    counts = []
    try:
        for batch in iter_record_batches(content, ("id_municipio", *PERIOD_COLUMNS)):
            keys = {"id_municipio": get_municipality_codes(batch)}
            keys |= {name: get_string_column(batch, name) for name in PERIOD_COLUMNS}
            counts += (
                pa.table(keys)
                .group_by(list(keys), use_threads=False)
                .aggregate([([], "count_all")])
                .to_pylist()
            )
    except CORRUPT_FILE_ERRORS:
        return None
    return counts


def with_record_counts(files_df: DataFrame) -> DataFrame:
    """Count the `records` in each readable, validly named file by `id_municipio` and period columns (all strings)."""
    record_counts = make_arrow_udf(_count_file_records, RECORD_COUNTS_TYPE)(
        file_content(files_df)
    )
    counts_df = repartition_if_few_splits(
        filter_valid_file_names(files_df), *FILE_KEY
    ).withColumn("tally", record_counts)
    return counts_df.select(
        *FILE_KEY, "tipo", "lote", "periodo", inline("tally")
    ).withColumnRenamed("count_all", "records")


def _matches_filename_period(dataset: Dataset) -> Column:
    filename_period = period_fields()
    conditions = {
        "ano": col("ano").try_cast("long") == filename_period["ano"],
        "mes": col("mes").try_cast("long") == filename_period["mes"],
        "data": substring("data", 1, 10) == filename_period["snapshot"],
    }
    return forall(
        array(*(conditions[name] for name in dataset.grain.columns)),
        lambda matches: matches.eqNullSafe(True),
    )


def misplaced_records(stores_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the files of valid stores that have records outside the batch or period in their name, with both counts.

    Batches come from each store's current municipality list, so this detects files made stale by edits to the list.
    """
    valid_stores_df = get_valid_stores(stores_df)
    members_df = explode_store_members(valid_stores_df).select(
        "id_acervo", "lote", "id_municipio", lit(True).alias("in_batch")
    )
    record_count = col("records")
    return (
        with_record_counts(files_df)
        .join(prepare_lookup(members_df), ["id_acervo", "lote", "id_municipio"], "left")
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(record_count).alias("linhas"),
            F.sum(when(col("in_batch"), 0).otherwise(record_count)).alias(
                "wrong_batch"
            ),
            F.sum(
                when(map_by_dataset(_matches_filename_period), 0).otherwise(
                    record_count
                )
            ).alias("wrong_period"),
        )
        .filter((col("wrong_batch") > 0) | (col("wrong_period") > 0))
        .join(valid_stores_df, "id_acervo", "left_semi")
    )
