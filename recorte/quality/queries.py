"""Entry points for running data quality checks on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from recorte.operators.cohort import Cohort
from recorte.operators.periods import census
from recorte.quality import gaps, joins, places, profile, reconciliation
from recorte.sources.tables import Sources
from recorte.workspace import new_scratch_path


def missing_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort municipalities that have no records for a dataset and period, with the corresponding gap."""
    sources = Sources(spark, folder)
    return gaps.missing_municipalities(
        sources.each(census), Cohort.from_list(sources.municipalities)
    )


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's monthly volumes with outliers flagged."""
    sources = Sources(spark, folder)
    return gaps.detect_volume_anomalies(
        sources.movements, Cohort.from_list(sources.municipalities)
    )


def unroutable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine source rows that cannot be routed to any extract and return row counts by reason."""
    return profile.quarantine_unroutable(
        Sources(spark, folder), new_scratch_path(spark, "quarantine")
    )


def recoverable_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each malformed municipality code in the sources, with the matching valid code if it is unambiguous."""
    return places.find_recoverable_codes(
        Sources(spark, folder).each(places.rows_by_place)
    )


def state_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count source rows whose state differs from their municipality's most frequent state."""
    return places.find_state_conflicts(
        Sources(spark, folder).each(places.rows_by_place)
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, blanks and distinct values per source column and period."""
    return Sources(spark, folder).each(profile.column_profile)


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicate rows per source and period."""
    return Sources(spark, folder).each(profile.repeated_records)


def registry_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments per snapshot that match zero or multiple company or tax records."""
    sources = Sources(spark, folder)
    return joins.audit_registry_joins(
        sources.establishments, sources.companies, sources.tax_regimes
    )


def registry_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate establishment and company keys per snapshot, with identical or conflicting values."""
    sources = Sources(spark, folder)
    establishment_conflicts = joins.count_key_conflicts(sources.establishments, "cnpj")
    return establishment_conflicts.unionByName(
        joins.count_key_conflicts(sources.companies, "cnpj_basico")
    )


def late_movement_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how late-arriving rows revise each month's net job change."""
    return reconciliation.summarize_late_revisions(Sources(spark, folder).movements)


def annual_sources_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile recorded employment links with the totals declared by employers."""
    sources = Sources(spark, folder)
    return reconciliation.reconcile_annual_sources(sources.links, sources.employers)


def stock_flow_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each year's monthly job flows with the change in the annual employment stock."""
    sources = Sources(spark, folder)
    return reconciliation.reconcile_stock_and_flows(sources.links, sources.movements)
