"""Versioned history of company attributes, stored as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, lead, lit, row_number, struct

from recorte.frames import all_not_null, union_all
from recorte.sinks.versioned import VersionedTable

TRACKED_COLUMNS = ["capital_social", "porte", "natureza_juridica", "razao_social"]


class CompanyHistory:
    """SCD2 table of company attributes stored at `path`.

    The table is partitioned by `valid_to`. Closed versions are immutable, so a merge reads and rewrites only the open
    versions, and adds a partition for each new `valid_to` date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, partition_by=["valid_to"], rebalance=False
        )

    def versions(self) -> DataFrame:
        """Return one row per company and `version`, valid from `valid_from` until `valid_to` (null if current)."""
        return self._table.read().select(
            "cnpj_basico", "version", "valid_from", "valid_to", *TRACKED_COLUMNS
        )

    def merge(self, companies: DataFrame) -> None:
        """Merge full snapshots newer than the last one merged. Others are ignored, so the merge is idempotent.

        A new version starts when a tracked attribute differs from the company's previous record, even if it reverts to
        an earlier value. A company missing from a snapshot keeps its open version. Rows for the same company and date
        are deduplicated by keeping the one that sorts highest on the tracked columns.
        """
        attributes = struct(*TRACKED_COLUMNS)
        incoming = companies.filter(all_not_null("cnpj_basico", "data"))
        existing_states = []
        if self._table.latest().folders:
            current = self._table.read().filter(col("valid_to").isNull())
            incoming = incoming.filter(
                col("data") > current.agg(F.max("last_seen").cast("string")).first()[0]
            )
            if incoming.isEmpty():
                return
            existing_states = [
                current.select(
                    "cnpj_basico",
                    "version",
                    "valid_from",
                    "last_seen",
                    attributes.alias("values"),
                )
            ]
        incoming_states = (
            incoming.groupBy("cnpj_basico", col("data").alias("valid_from"))
            .agg(F.max(attributes).alias("values"))
            .withColumns({"version": lit(1), "last_seen": col("valid_from")})
        )
        self._table.replace_partitions(
            _build_scd2_versions(union_all([*existing_states, incoming_states]))
        )


def _build_scd2_versions(states: DataFrame) -> DataFrame:
    """Collapse each company's consecutive identical states into SCD2 versions.

    Expects at most one state per company and snapshot. Numbering starts at the `version` of the earliest state.
    """
    company_window = Window.partitionBy("cnpj_basico").orderBy("valid_from")
    flagged_states = states.withColumns(
        {
            "starts": ~col("values").eqNullSafe(lag("values").over(company_window)),
            "last_seen": F.max("last_seen").over(
                company_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
            ),
        }
    )
    return flagged_states.filter("starts").select(
        "cnpj_basico",
        (
            first("version").over(company_window)
            + row_number().over(company_window)
            - 1
        ).alias("version"),
        "valid_from",
        lead("valid_from").over(company_window).alias("valid_to"),
        "last_seen",
        "values.*",
    )
