"""Parse and audit the stores' CSV manifests.

Manifests are append-only logs that may contain repeated headers and partially written lines. The last field is optional.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, max_by, split, translate, when

from recorte.functions.text import full_match
from recorte.operators.inventory import file_checksum, has_inline_content
from recorte.sinks.plain_manifest import MANIFEST_FIELDS
from recorte.sinks.store import MANIFEST_FOLDER
from recorte.sinks.versioned import VersionedTable
from recorte.workspace import run_concurrently

FIELD_PATTERNS = {
    "lote": "[0-9]{1,9}",
    "linhas": "[0-9]{1,9}",
    "sha256": "[0-9a-f]{64}",
}
ANY_FIELD_PATTERN = "[^,]*+"
ENTRY_PATTERN = (
    ",".join(
        FIELD_PATTERNS.get(name, ANY_FIELD_PATTERN) for name in MANIFEST_FIELDS[:-1]
    )
    + f"(?:,{ANY_FIELD_PATTERN})?"
)
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)

FILE_KEY = ["id_acervo", "arquivo"]


def _is_valid_entry() -> Column:
    return full_match("texto", ENTRY_PATTERN)


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed columns following `id_acervo` and `linha`, normalizing paths to forward slashes.

    A line whose leading timestamp is truncated or merged with an earlier partial write is kept, with a null timestamp.
    """
    fields = {name: get("fields", index) for index, name in enumerate(MANIFEST_FIELDS)}
    raw_timestamp = fields["timestamp_utc"]
    fields |= {
        "timestamp_utc": when(
            full_match(raw_timestamp, ISO_TIMESTAMP_PATTERN),
            raw_timestamp.try_cast("timestamp"),
        ),
        "lote": fields["lote"].try_cast("int"),
        "arquivo": translate(fields["arquivo"], "\\", "/"),
        "linhas": fields["linhas"].try_cast("long"),
    }
    entries = lines.filter(_is_valid_entry()).withColumn("fields", split("texto", ","))
    return entries.select(
        "id_acervo", "linha", *(value.alias(name) for name, value in fields.items())
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, ignoring headers and empty lines."""
    text = col("texto")
    return lines.filter(
        ~_is_valid_entry() & (text != "") & ~text.startswith(f"{MANIFEST_FIELDS[0]},")
    )


def import_manifests(lines: DataFrame, target: str) -> DataFrame:
    """Overwrite the `<target>/entries` and `<target>/rejected_lines` tables, and return the entries."""
    spark = lines.sparkSession
    entries_table = VersionedTable(spark, f"{target}/entries", rebalance=False)
    rejected_table = VersionedTable(spark, f"{target}/rejected_lines")
    writes = [
        partial(entries_table.replace, parse_entries(lines)),
        partial(rejected_table.replace, rejected_lines(lines)),
    ]
    run_concurrently(spark, writes)
    return entries_table.read()


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return each file's `sha256` checksum in lowercase hex, the format used in the manifests."""
    return files.select(*FILE_KEY, file_checksum(files).alias("sha256"))


def audit_files(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each logged path and each `.parquet` file as `ok`, `changed`, `lost` or `unlogged`.

    The latest entry for a path is chosen by line number rather than timestamp because of clock skew between runs.
    For stores loaded from disk, the Parquet files of the run manifest are metadata and are excluded.
    """
    if not has_inline_content(files):
        files = files.filter(~col("arquivo").startswith(f"{MANIFEST_FOLDER}/"))
    logged = entries.groupBy(*FILE_KEY).agg(
        max_by("sha256", "linha").alias("logged_sha256")
    )
    actual = compute_checksums(files).withColumnRenamed("sha256", "actual_sha256")
    status = (
        when(col("actual_sha256").isNull(), "lost")
        .when(col("logged_sha256").isNull(), "unlogged")
        .when(col("logged_sha256") == col("actual_sha256"), "ok")
        .otherwise("changed")
    )
    return (
        logged.join(actual, FILE_KEY, "full")
        .filter(col("logged_sha256").isNotNull() | col("arquivo").endswith(".parquet"))
        .select(*FILE_KEY, status.alias("status"), "logged_sha256", "actual_sha256")
    )
