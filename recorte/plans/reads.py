"""Estimate per-batch reads for every store in a fleet, assuming the sources are sorted by municipality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    least,
    lit,
    sequence,
    size,
    when,
)

from recorte.datasets import DATASETS, REGISTRY
from recorte.functions.sizes import prorate_size, sum_if_all_known
from recorte.functions.text import text_array
from recorte.operators.periods import collect_time_axes
from recorte.operators.skew import join_materialized
from recorte.operators.zones import BLOCK_ROWS, find_scanned_zones, build_zone_map
from recorte.plans.fleet import BOUND_COLUMNS, is_selected, explode_store_periods
from recorte.plans.sizing import estimate_bytes_by_period
from recorte.sources.tables import COMPANIES_TABLE, TAX_REGIMES_TABLE
from recorte.stores.fleet import get_valid_stores
from recorte.workspace import materialize

PERIOD_KEY = ["tipo", "periodo"]
BATCH_KEY = ["id_acervo", "tipo", "lote"]


def build_source_zone_map(
    source_census: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build the zone map of an existing or hypothetical mirror of the sources, using only their census row counts."""
    return build_zone_map(
        source_census.withColumnRenamed("id_municipio", "key"),
        [*PERIOD_KEY, "ordinal"],
        block_rows,
    )


def estimate_batch_reads(
    stores: DataFrame, zones: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Estimate the reads (`consultas`) and the `blocks`, `linhas` and bytes scanned per valid store, dataset and batch.

    A batch is read once per period within the store's bounds. The registry is read for the whole cohort, so its `lote`
    is null. A read scans the `zones` whose range contains one of its codes; its bytes are the period's size in the
    `blocks` catalog, prorated by the rows scanned. A registry read also includes the matching companies snapshot and
    all tax regimes. Any unknown size makes `bytes_estimados` null, even if no block of that period is scanned.
    """
    zones = materialize(zones)
    periods = materialize(_estimate_period_bytes(zones, blocks))
    valid_stores = get_valid_stores(stores)
    selected_periods = join_materialized(
        explode_store_periods(valid_stores, collect_time_axes(periods), "lotes"),
        periods,
        PERIOD_KEY,
    )
    fixed_costs = selected_periods.groupBy("id_acervo", "tipo", "lotes").agg(
        count("*").alias("consultas"),
        sum_if_all_known(when(col("own_bytes").isNotNull(), col("lookup_bytes"))).alias(
            "lookup_bytes"
        ),
    )

    sized_zones = join_materialized(
        zones.select(*PERIOD_KEY, "min_key", "max_key", "linhas"), periods, PERIOD_KEY
    )
    scan_totals = (
        find_scanned_zones(
            _build_batch_reads(valid_stores),
            sized_zones.drop("ordinal", "lookup_bytes"),
            ["linhas"],
            on=["tipo"],
        )
        .filter(is_selected())
        .groupBy(*BATCH_KEY, "periodo", "own_bytes", "period_rows")
        .agg(F.sum("blocks").alias("blocks"), F.sum("linhas").alias("linhas"))
        .withColumn(
            "bytes", prorate_size(col("own_bytes"), col("linhas"), col("period_rows"))
        )
        .groupBy(*BATCH_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("blocks", "linhas", "bytes")))
    )
    batches = fixed_costs.withColumn("lote", _explode_batch_numbers()).withColumn(
        "number", coalesce("lote", lit(0))
    )
    scan_totals = scan_totals.withColumn("number", coalesce("lote", lit(0))).drop(
        "lote"
    )
    joined = batches.join(scan_totals, ["id_acervo", "tipo", "number"], "left").fillna(
        0, ["blocks", "linhas", "bytes"]
    )
    estimated_bytes = (col("bytes") + col("lookup_bytes")).alias("bytes_estimados")
    return joined.select(*BATCH_KEY, "consultas", "blocks", "linhas", estimated_bytes)


def _explode_batch_numbers() -> Column:
    return explode_outer(when(col("tipo") != REGISTRY.tipo, sequence(lit(1), "lotes")))


def _build_batch_reads(valid_stores: DataFrame) -> DataFrame:
    """Return one row per store, dataset and batch, with the batch's codes as `keys` and the store's bounds."""
    store_datasets = valid_stores.withColumn(
        "tipo", explode(text_array([dataset.tipo for dataset in DATASETS]))
    )
    batch_codes = F.slice(
        "cohort",
        (col("lote") - 1) * col("batch_size") + 1,
        least("batch_size", size("cohort")),
    )
    keys = coalesce(batch_codes, "cohort").alias("keys")
    return store_datasets.withColumn("lote", _explode_batch_numbers()).select(
        *BATCH_KEY, *BOUND_COLUMNS, keys
    )


def _estimate_period_bytes(zones: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each period's row count, `own_bytes`, and the `lookup_bytes` of its enrichment tables. Null means unknown."""
    periods = zones.groupBy(*PERIOD_KEY, "ordinal").agg(
        F.sum("linhas").alias("period_rows")
    )
    sized_periods = periods
    is_lookup = col("tabela").isin(COMPANIES_TABLE, TAX_REGIMES_TABLE)
    for name, block_filter in {
        "own_bytes": ~is_lookup,
        "lookup_bytes": is_lookup,
    }.items():
        sizes = estimate_bytes_by_period(periods, blocks.filter(block_filter))
        sized_periods = sized_periods.join(
            sizes.select(*PERIOD_KEY, col("bytes_estimados").alias(name)), PERIOD_KEY
        )
    return sized_periods
