"""Determine which cells (batch and period pairs) a store should contain and which a run must write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split

from recorte.operators.cohort import Cohort
from recorte.operators.fingerprints import row_digest
from recorte.operators.periods import explode_periods
from recorte.operators.slices import CELL_KEY


def build_expected_cells(cohort: Cohort, period_labels: Sequence[str]) -> DataFrame:
    """Return `lote`, `lote_hash` and `periodo` for every combination of batch and period."""
    return explode_periods(cohort.batches().drop("municipios"), period_labels)


def find_incomplete_cells(
    expected_cells: DataFrame, stored_cells: DataFrame
) -> DataFrame:
    """Return the expected cells that are not stored, have missing files, or were written for other municipalities."""
    return expected_cells.join(
        stored_cells.filter("intact"), [*CELL_KEY, "lote_hash"], "left_anti"
    )


def find_changed_cells(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the cells whose records differ between two tables, in any value or in the number of duplicates.

    Each cell is compared by an order-independent fingerprint (row count and sum of row hashes), so only the
    fingerprints are shuffled. A column missing from one table is treated as null in that table.
    """

    def to_signed_digests(records: DataFrame, sign: int) -> DataFrame:
        return records.select(
            *CELL_KEY,
            lit(sign).alias("count"),
            (row_digest(records) * sign).alias("digest")
        )

    digests = to_signed_digests(stored_df, -1).union(to_signed_digests(incoming_df, 1))
    deltas = digests.groupBy(*CELL_KEY).agg(
        F.sum("count").alias("count"), F.sum("digest").alias("digest")
    )
    return deltas.filter((col("count") != 0) | (col("digest") != 0)).select(*CELL_KEY)


def find_stale_cells(stored_cells: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the stored cells, across all periods, whose batch has changed membership or no longer exists."""
    return stored_cells.join(cohort.batches(), ["lote", "lote_hash"], "left_anti")


def find_overlapping_cells(
    stale_cells: DataFrame, written_cells: DataFrame
) -> DataFrame:
    """Return the stale cells that share a period and a municipality with a written cell.

    A stale cell with no recorded municipality codes is assumed to overlap any written cell in the same period.
    """

    def explode_codes(cells: DataFrame) -> DataFrame:
        return cells.withColumn("code", explode(split("municipios", "[|]")))

    overlapping = (
        explode_codes(stale_cells)
        .join(explode_codes(written_cells), ["periodo", "code"], "left_semi")
        .drop("code")
        .distinct()
    )
    possibly_overlapping = stale_cells.filter(col("municipios").isNull()).join(
        written_cells, "periodo", "left_semi"
    )
    return overlapping.unionByName(possibly_overlapping)
