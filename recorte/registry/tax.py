"""Point-in-time lookup of a company's tax regime, which may differ from its current regime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    lit,
    size,
    struct,
    when,
)

from recorte.datasets import REGISTRY
from recorte.frames import all_not_null
from recorte.functions.codes import is_active_establishment
from recorte.functions.text import text_array
from recorte.operators.enrichment import COMPANY_KEY, TAX_KEY
from recorte.operators.periods import collect_time_axis

# If a company is in both special regimes, the first takes precedence.
SPECIAL_REGIMES = ("mei", "simples")
GENERAL_REGIME = "general"


def build_regime_intervals(
    tax_regimes: DataFrame, snapshots: Sequence[str]
) -> DataFrame:
    """Return one row per company that was in a special regime at any snapshot, with its `mei` and `simples` intervals.

    Interval endpoints are rounded up to the next snapshot date and the intervals are deduplicated. The number of
    intervals per company is therefore bounded by the snapshot dates rather than its row count, and rows are not
    exploded per snapshot.
    """
    snapshot_dates = text_array(snapshots).cast("array<date>")

    def round_up_to_snapshot(date_col: str) -> Column:
        return array_min(F.filter(snapshot_dates, lambda date: date >= col(date_col)))

    def build_interval(regime: str) -> Column:
        since = round_up_to_snapshot(f"data_opcao_{regime}")
        until = round_up_to_snapshot(f"data_exclusao_{regime}")
        return struct(since.alias("since"), until.alias("until")).alias(regime)

    def null_if_empty(regime: str) -> Column:
        return when(_interval_contains(col(regime), col(regime)["since"]), col(regime))

    grouped_intervals = tax_regimes.select(
        *TAX_KEY, *map(build_interval, SPECIAL_REGIMES)
    ).groupBy(*TAX_KEY)
    interval_sets = grouped_intervals.agg(
        *(
            collect_set(null_if_empty(regime)).alias(regime)
            for regime in SPECIAL_REGIMES
        )
    )
    return interval_sets.filter(size(concat(*SPECIAL_REGIMES)) > 0)


def _interval_contains(interval: Column, date: Column) -> Column:
    return (interval["since"] <= date) & (
        interval["until"].isNull() | (interval["until"] > date)
    )


def regime_at_snapshot(snapshot: Column) -> Column:
    """Return the tax regime as of `snapshot` for rows left-joined to the output of `build_regime_intervals`."""
    regime_matches = [
        when(
            exists(regime, lambda interval: _interval_contains(interval, snapshot)),
            regime,
        )
        for regime in SPECIAL_REGIMES
    ]
    return coalesce(*regime_matches, lit(GENERAL_REGIME))


def count_companies_by_regime(
    establishments: DataFrame, tax_regimes: DataFrame
) -> DataFrame:
    """Count companies with an active establishment per snapshot, municipality and tax regime."""
    key_cols = [*COMPANY_KEY, "id_municipio"]
    active_companies = (
        establishments.filter(is_active_establishment() & all_not_null(*key_cols))
        .select(*key_cols)
        .distinct()
    )
    return (
        active_companies.join(
            build_regime_intervals(
                tax_regimes, collect_time_axis(establishments, REGISTRY)
            ),
            TAX_KEY,
            "left",
        )
        .groupBy(
            "data", "id_municipio", regime_at_snapshot(col("data")).alias("regime")
        )
        .agg(count("*").alias("companies"))
    )
