"""Approximate distinct counts of active companies, using HyperLogLog sketches mergeable across states and snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from recorte.frames import all_not_null
from recorte.functions.codes import is_active_establishment
from recorte.sinks.versioned import VersionedTable

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def store_company_sketches(establishments: DataFrame, table: VersionedTable) -> None:
    """Write one HyperLogLog sketch per snapshot and state to `table`, which is partitioned by `data`.

    Only partitions for the snapshots in `establishments` are overwritten, so a new snapshot can be added incrementally
    without reading earlier ones.
    """
    # Hash the key first because hll_sketch_agg ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("cnpj_basico"), REGISTER_BITS)
    active = establishments.filter(
        is_active_establishment() & all_not_null("data", "sigla_uf", "cnpj_basico")
    )
    sketches = active.groupBy("data", "sigla_uf").agg(
        count("*").alias("linhas"), sketch.alias("sketch")
    )
    table.replace_partitions(sketches)


def estimate_distinct_companies(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct companies in a cube of snapshot and state. Null keys mark totals."""
    company_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("data", "sigla_uf").agg(
        F.sum("linhas").alias("linhas"), company_estimate.alias("companies")
    )
