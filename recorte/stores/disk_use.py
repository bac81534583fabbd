"""Report disk usage per store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unhex

from recorte.operators.inventory import file_checksum, file_size


def compute_disk_usage(files_df: DataFrame) -> DataFrame:
    """Return file and byte counts per store: in total, in leftover `.tmp` files, and reclaimable by deduplication.

    Duplicates are identified by their SHA-256 checksum, so file contents are never shuffled.
    """
    size = file_size(files_df)
    digest = unhex(file_checksum(files_df))
    by_checksum_df = files_df.groupBy("id_acervo", size.alias("size"), digest).agg(
        count("*").alias("copies"),
        count_if(col("arquivo").endswith(".tmp")).alias("temporary"),
        F.max("modificado_em").alias("last_modified"),
    )
    redundant_copies = col("copies") - 1
    return by_checksum_df.groupBy("id_acervo").agg(
        F.sum("copies").alias("files"),
        F.sum(col("copies") * col("size")).alias("total_bytes"),
        F.sum("temporary").alias("temp_files"),
        F.sum(col("temporary") * col("size")).alias("temp_bytes"),
        F.sum(redundant_copies).alias("redundant_files"),
        F.sum(redundant_copies * col("size")).alias("redundant_bytes"),
        F.max("last_modified").alias("last_modified"),
    )
