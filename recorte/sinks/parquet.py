"""Shared Parquet writers and write options."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, regexp_extract, spark_partition_id

from recorte.sinks.ranges import repartition_by_key_range

ROWS_PER_FILE = 2_000_000

WRITE_OPTIONS = {
    "compression": "snappy",
    "maxRecordsPerFile": ROWS_PER_FILE,
    # Stop Hadoop from writing a hidden .crc file next to each file on a mounted disk. Parquet has its own page checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Readers skip whole row groups and pages, so keep both small in files that are filtered by key.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": 100_000,
    "parquet.page.row.count.limit": 5_000,
}
# Maximum expected number of distinct values per row group for each key, used to size its Bloom filter.
KEY_CARDINALITIES = {"id_municipio": 1_000, "cnpj_basico": 100_000}


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), key: str | None = None
) -> None:
    """Write `df` as Snappy-compressed Parquet files of bounded size. `folder` must not exist yet.

    If `df` is sorted by `key`, filters on that column read only the pages whose min/max range matches. A Bloom filter
    per row group also rules out values that are within the range but absent.
    """
    options = WRITE_OPTIONS
    if key:
        options = WRITE_OPTIONS | DATA_SKIPPING_OPTIONS
        options[f"parquet.bloom.filter.enabled#{key}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{key}"] = KEY_CARDINALITIES[key]
        # Dictionary-encoded columns get no Bloom filter, and many readers do not support dictionary filtering.
        options[f"parquet.enable.dictionary#{key}"] = False
    df.write.partitionBy(*partition_by).options(**options).parquet(folder)


def write_clustered(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    key: str,
    sort_key: Column,
    row_counts: Mapping[str, int] | None = None,
) -> None:
    """Write Parquet clustered by `key`: each file in a partition holds one key range, sorted by `sort_key`.

    Ranges are balanced by row count. A hot key is split across several ranges by input partition ID.

    For a materialized table with at most one partition column, pass the row count per partition value as `row_counts`,
    or the total under any single key if unpartitioned. The table is then decoded once instead of twice, and the range
    size is bounded.
    """
    if row_counts:
        partitioned_df = repartition_by_key_range(
            df,
            col(*partition_by) if partition_by else lit(*row_counts),
            sort_key,
            row_counts,
        )
    else:
        partitioned_df = df.repartitionByRange(
            *map(col, partition_by), sort_key, spark_partition_id()
        )
    write_parquet(
        partitioned_df.sortWithinPartitions(*partition_by, sort_key),
        folder,
        partition_by,
        key,
    )


def file_sort_key(file_name: Column) -> Column:
    """Parse the task and file numbers from `file_name`, to sort the files of one write and partition in row order."""
    return array(
        *(
            regexp_extract(file_name, r"^part-([0-9]+)-.*c([0-9]+)\.", group).cast(
                "int"
            )
            for group in (1, 2)
        )
    )
