"""The individual steps of an extract, as standalone queries over a folder of tables. None of them writes to a store.

Use them to debug a run step by step, or to get a slice of the data without creating a store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recorte.datasets import EMPLOYERS, EMPLOYMENT_LINKS, MOVEMENTS, REGISTRY, Dataset
from recorte.frames import union_all
from recorte.functions.names import cell_name, cell_path
from recorte.operators import enrichment
from recorte.operators.cells import build_expected_cells
from recorte.operators.cohort import Cohort
from recorte.operators.coverage import (
    MISSING_CODES_COLUMN,
    SNAPSHOT_MISSING_CODES_COLUMN,
    compute_cell_coverage,
    count_member_rows,
)
from recorte.operators.periods import (
    get_available_periods,
    census,
    count_by_period,
    collect_time_axes,
    collect_time_axis,
)
from recorte.operators.slices import CELL_KEY, assign_cells, select_slice, tag_regime
from recorte.sinks.company_buckets import CompanyBuckets
from recorte.sources.tables import Sources
from recorte.workspace import new_scratch_path


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full employer declarations source with all its columns, validating that the required ones exist."""
    return Sources(spark, folder).records(EMPLOYERS)


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct years in each annual source."""
    return get_available_periods(
        Sources(spark, folder), [EMPLOYMENT_LINKS, EMPLOYERS]
    ).select("tipo", "periodo")


def distinct_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct months in the movements source."""
    return get_available_periods(Sources(spark, folder), [MOVEMENTS]).select("periodo")


def distinct_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct snapshots in the establishments source."""
    return get_available_periods(Sources(spark, folder), [REGISTRY]).select("periodo")


def _summarize_period_labels(sources: Sources, dataset: Dataset) -> DataFrame:
    counts_df = count_by_period(sources.records(dataset), dataset)
    return counts_df.select("periodo", *dataset.grain.parse(col("periodo")), "linhas")


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's label, the year and month parsed from it, and its row count."""
    return _summarize_period_labels(Sources(spark, folder), MOVEMENTS)


def snapshot_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's label, the date parsed from it, and its row count."""
    return _summarize_period_labels(Sources(spark, folder), REGISTRY)


def dataset_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the row counts per period and municipality of all four datasets."""
    return Sources(spark, folder).each(census).drop("ordinal")


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter employment links to the cohort's municipalities, keeping those without a year."""
    sources = Sources(spark, folder)
    return Cohort.from_list(sources.municipalities).restrict(sources.links)


def _select_cohort_slice(sources: Sources, dataset: Dataset) -> DataFrame:
    records = sources.records(dataset)
    return select_slice(
        records,
        dataset,
        Cohort.from_list(sources.municipalities),
        collect_time_axis(records, dataset),
    )


def annual_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's employment links for all years."""
    return _select_cohort_slice(Sources(spark, folder), EMPLOYMENT_LINKS)


def monthly_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's movements for all months."""
    return _select_cohort_slice(Sources(spark, folder), MOVEMENTS)


def snapshot_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's establishments for all snapshots."""
    return _select_cohort_slice(Sources(spark, folder), REGISTRY)


def regime_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return all movements, tagged with their statistical regime."""
    return tag_regime(Sources(spark, folder).movements)


def batch_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's establishments, each with the batch and period of its cell."""
    sources = Sources(spark, folder)
    return assign_cells(
        sources.establishments, REGISTRY, Cohort.from_list(sources.municipalities)
    )


def distinct_company_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct keys, per snapshot, of companies with an establishment in any municipality."""
    return enrichment.get_company_keys(Sources(spark, folder).establishments)


def _enrich_from_buckets(sources: Sources, lookup: enrichment.LookupSpec) -> DataFrame:
    buckets = CompanyBuckets(sources.spark, new_scratch_path(sources.spark, "buckets"))
    return buckets.refresh(sources, [lookup]).enrich(sources.establishments, [lookup])


def company_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join all establishments nationwide to the bucketed company attributes from the same snapshot."""
    return _enrich_from_buckets(Sources(spark, folder), enrichment.COMPANY_LOOKUP)


def tax_regime_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join all establishments nationwide to the bucketed company tax options."""
    return _enrich_from_buckets(Sources(spark, folder), enrichment.TAX_LOOKUP)


def registry_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's establishments for all snapshots, enriched with company and tax-regime attributes."""
    sources = Sources(spark, folder)
    return enrichment.enrich(
        _select_cohort_slice(sources, REGISTRY), sources.companies, sources.tax_regimes
    )


def partition_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name of each cohort cell and its path in a store with one file per cell."""
    sources = Sources(spark, folder)
    cohort = Cohort.from_list(sources.municipalities)
    axes = collect_time_axes(get_available_periods(sources))
    cells_df = union_all(
        build_expected_cells(cohort, labels).withColumn("tipo", lit(dataset.tipo))
        for dataset, labels in axes.items()
    )
    return cells_df.select(
        "tipo", *CELL_KEY, cell_name().alias("particao"), cell_path().alias("arquivo")
    )


def _compute_coverage(sources: Sources, dataset: Dataset) -> DataFrame:
    records = sources.records(dataset)
    cohort = Cohort.from_list(sources.municipalities)
    return compute_cell_coverage(
        count_member_rows(
            records, dataset, cohort, collect_time_axis(records, dataset)
        ),
        dataset,
    )


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the employment links in each cohort cell, returning 0 for empty cells."""
    return _compute_coverage(Sources(spark, folder), EMPLOYMENT_LINKS).select(
        *CELL_KEY, "linhas"
    )


def missing_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the municipalities with no movements in each monthly cohort cell, in the manifest's format."""
    return _compute_coverage(Sources(spark, folder), MOVEMENTS).select(
        *CELL_KEY, MISSING_CODES_COLUMN
    )


def snapshot_coverage_gate(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the cohort's registry cells, list the municipalities missing from its batch and its whole snapshot."""
    return _compute_coverage(Sources(spark, folder), REGISTRY).select(
        *CELL_KEY, MISSING_CODES_COLUMN, SNAPSHOT_MISSING_CODES_COLUMN
    )
