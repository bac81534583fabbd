"""Inspect file-based tables through their directory layout and file footers, without reading any records."""

import json
from collections.abc import Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from recorte.session import create_isolated_session
from recorte.sources.filesystem import qualify_path

# Only DataSource V2 file sources can push a count down to the file footers.
AGGREGATE_PUSHDOWN_OPTIONS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.orc.aggregatePushdown": "true",
}
FORMATS_WITH_FOOTERS = ("parquet", "orc")


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the Hive-style partition columns of a file-based table."""
    # `DataFrame.inputFiles()` would make a separate JVM call for every path.
    paths = df._jdf.inputFiles()
    first_path = paths[0] if len(paths) else ""
    return [name for name in df.columns if f"/{name}=" in first_path]


def get_input_files(df: DataFrame) -> list[str]:
    """Return the URLs of a DataFrame's input files, fetched from the JVM in one call."""
    return df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    ).splitlines()


def get_partition_load_args(df: DataFrame, table_name: str) -> Mapping[str, Any] | None:
    """Return the `spark.read.load` arguments for the partitions of `df`, the catalog table `table_name`.

    Unregistered and dropped partitions are excluded. Returns None when directory names cannot substitute for the
    catalog metadata: for a view, a format without footers, or a partition that was moved or renamed.
    """
    spark = df.sparkSession
    sql_args = {"name": table_name}
    metadata = json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", sql_args
        ).first()[0]
    )
    file_format = metadata.get("provider", "").lower()
    if (
        file_format not in FORMATS_WITH_FOOTERS
        or metadata.get("partition_provider") != "Catalog"
    ):
        return None
    root = qualify_path(spark, metadata["location"])
    partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", sql_args).collect()
    files = get_input_files(df)
    folders = {
        qualify_path(spark, unquote(folder))
        for folder in {file.rpartition("/")[0] for file in files}
    }
    if not folders or not folders <= {f"{root}/{row.partition}" for row in partitions}:
        return None
    return {"format": file_format, "path": sorted(folders), "basePath": root}


def get_non_empty_partitions(df: DataFrame, load_args: Mapping[str, Any]) -> DataFrame:
    """Return the partition columns and row count (`linhas`) of each non-empty partition of `df`.

    The files are reloaded with `load_args`, and the executors read only their footers.
    """
    session = create_isolated_session(df.sparkSession, AGGREGATE_PUSHDOWN_OPTIONS)
    by_partition = (
        session.read.schema(df.schema)
        .load(**load_args)
        .groupBy(*get_partition_columns(df))
    )
    return by_partition.agg(F.count("*").alias("linhas")).filter(col("linhas") > 0)


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes whenever a file at or under `path` is added, deleted or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
