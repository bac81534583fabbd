"""Entry points for running registry analyses on a folder of source tables. Writes go to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from recorte.datasets import REGISTRY
from recorte.operators.bloom import bloom_semi_join, semi_join
from recorte.operators.cohort import Cohort
from recorte.operators.enrichment import COMPANY_KEY, TAX_KEY, get_company_keys
from recorte.operators.periods import collect_time_axis
from recorte.registry import (
    activities,
    demography,
    ownership,
    sketches,
    succession,
    tax,
)
from recorte.registry.current import upsert_establishments
from recorte.registry.history import CompanyHistory
from recorte.sinks.versioned import VersionedTable
from recorte.sources.tables import Sources
from recorte.workspace import materialize, new_scratch_path


def _get_cohort_keys(sources: Sources, key_cols: list[str]) -> DataFrame:
    company_keys = get_company_keys(
        Cohort.from_list(sources.municipalities).restrict(sources.establishments)
    )
    return materialize(company_keys.select(*key_cols).distinct())


def cohort_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of companies that own an establishment in the cohort in the same snapshot."""
    sources = Sources(spark, folder)
    return semi_join(sources.companies, _get_cohort_keys(sources, COMPANY_KEY))


def cohort_tax_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tax regime records of companies that had an establishment in the cohort in any snapshot."""
    sources = Sources(spark, folder)
    return semi_join(sources.tax_regimes, _get_cohort_keys(sources, TAX_KEY))


def company_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's company records via a Bloom filter and an exact semi-join, for any cohort size."""
    sources = Sources(spark, folder)
    return bloom_semi_join(sources.companies, _get_cohort_keys(sources, COMPANY_KEY))


def tax_regime_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's tax regime records via a Bloom filter and an exact semi-join, for any cohort size."""
    sources = Sources(spark, folder)
    return bloom_semi_join(sources.tax_regimes, _get_cohort_keys(sources, TAX_KEY))


def tax_regime_at_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count active companies by their tax regime as of each snapshot date."""
    sources = Sources(spark, folder)
    return tax.count_companies_by_regime(sources.establishments, sources.tax_regimes)


def registry_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishment entries, exits and relocations per municipality between snapshots."""
    return demography.compute_snapshot_changes(Sources(spark, folder).establishments)


def business_demography(spark: SparkSession, folder: str) -> DataFrame:
    """Count openings, closings and open establishments per municipality and year."""
    return demography.compute_business_demography(Sources(spark, folder).establishments)


def establishment_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate establishment survival rates per division and year of age."""
    return demography.survival(Sources(spark, folder).establishments)


def establishment_successions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each establishment with its closed predecessor, if any, and the origin of its succession chain."""
    return succession.find_successions(Sources(spark, folder).establishments)


def activity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of activities that co-occur in the same establishments."""
    return activities.compute_activity_cooccurrence(
        Sources(spark, folder).establishments
    )


def outside_control(spark: SparkSession, folder: str) -> DataFrame:
    """Count each municipality's establishments that belong to companies headquartered elsewhere."""
    return ownership.compute_outside_control(Sources(spark, folder).establishments)


def municipal_command_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank municipalities by PageRank in the branch-to-head-office graph."""
    return ownership.compute_municipality_pagerank(
        Sources(spark, folder).establishments
    )


def business_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of companies connected through shared contacts."""
    return ownership.find_business_groups(Sources(spark, folder).establishments)


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Store a HyperLogLog sketch per snapshot and state, then estimate distinct active companies from the sketches."""
    table = VersionedTable(
        spark, new_scratch_path(spark, "company-sketches"), partition_by=["data"]
    )
    sketches.store_company_sketches(Sources(spark, folder).establishments, table)
    return sketches.estimate_distinct_companies(table.read())


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new SCD2 table from the earlier snapshots, merge the latest snapshot, and return all versions."""
    companies = Sources(spark, folder).companies
    snapshots = collect_time_axis(companies, REGISTRY)
    history = CompanyHistory(spark, new_scratch_path(spark, "company-history"))
    for batch in (snapshots[:-1], snapshots[-1:]):
        history.merge(companies.filter(REGISTRY.grain.among(batch)))
    return history.versions()


def registry_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new table from the older snapshots, upsert the last two in reverse order, and return its contents."""
    establishments = Sources(spark, folder).establishments
    snapshots = collect_time_axis(establishments, REGISTRY)
    table = VersionedTable(
        spark, new_scratch_path(spark, "current-establishments"), rebalance=False
    )
    for batch in (snapshots[:-2], snapshots[-1:], snapshots[-2:-1]):
        upsert_establishments(table, establishments.filter(REGISTRY.grain.among(batch)))
    return table.read()
