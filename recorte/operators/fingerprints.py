"""Fingerprints for change detection, computed without storing or shuffling the full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, to_json, when, xxhash64

from recorte.frames import column, is_hashable_type

# Sum hashes in three limbs, since longs add much faster than decimals. This is exact for up to 2^41 rows per period.
LIMB_BITS = 22


def row_digest(df: DataFrame) -> Column:
    """Return a row hash that can be summed without overflow. A null value hashes the same as a missing column."""
    return _row_hash(df).cast("decimal(20, 0)")


def _row_hash(df: DataFrame) -> Column:
    field_hashes = []
    for name, dtype in sorted(df.dtypes):
        value = column(name) if is_hashable_type(dtype) else to_json(column(name))
        field_hashes.append(when(value.isNotNull(), xxhash64(lit(name), value)))
    return xxhash64(*field_hashes)


def compute_period_fingerprints(
    df: DataFrame, period: Column, columns: Sequence[str]
) -> dict[str, list[int]]:
    """Return an order-independent fingerprint for each `period`: its row count and the sum of its row digests.

    Rows are first grouped by the `columns` that define the period, to avoid formatting its label for every row.
    """
    digest = col("_digest")
    mask = (1 << LIMB_BITS) - 1
    measures = {
        "_rows": lit(1),
        "_low": digest.bitwiseAND(mask),
        "_middle": shiftright(digest, LIMB_BITS).bitwiseAND(mask),
        "_high": shiftright(digest, 2 * LIMB_BITS),
    }
    grouped = df.select(*columns, _row_hash(df).alias("_digest")).groupBy(*columns)
    sums_df = grouped.agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    ).filter(col("_rows") > 0)
    return {
        label: [count, low + (middle << LIMB_BITS) + (high << 2 * LIMB_BITS)]
        for label, count, low, middle, high in sums_df.groupBy(period)
        .sum(*measures)
        .collect()
    }


def reuse_unchanged_periods(
    fingerprints: dict[str, list[int]], previous: dict[str, dict], folder: str
) -> dict[str, dict]:
    """Map each period to its `fingerprint` and `folder`, reusing the `previous` entry if the period is unchanged."""
    return {
        label: (
            previous[label]
            if previous.get(label, {}).get("fingerprint") == fingerprint
            else {"fingerprint": fingerprint, "folder": folder}
        )
        for label, fingerprint in sorted(fingerprints.items())
    }
