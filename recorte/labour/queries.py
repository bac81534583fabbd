"""Entry points that compute labour-market statistics from a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from recorte.labour import areas, flows, industry, panel, pay, stock
from recorte.operators.cohort import Cohort
from recorte.operators.sampling import stratified_sample
from recorte.sources.tables import Sources


def municipal_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cohort's yearly panel from all four datasets."""
    sources = Sources(spark, folder)
    return panel.municipal_panel(sources, Cohort.from_list(sources.municipalities))


def employment_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-end jobs, pay and year-over-year change at municipality, state and country level."""
    return stock.employment_stock(Sources(spark, folder).links)


def month_end_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each municipality's month-end job counts from the links' hire and separation months."""
    return stock.month_end_employment(Sources(spark, folder).links)


def jobs_by_workplace(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs by the municipality where the work is performed."""
    return stock.jobs_by_workplace(Sources(spark, folder).links)


def monthly_job_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute admissions, separations and net job creation by municipality and month."""
    return flows.monthly_job_balance(Sources(spark, folder).movements)


def top_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five occupations that created the most jobs in each municipality and year."""
    return flows.top_occupations(Sources(spark, folder).movements)


def approx_frequent_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent combinations of activity and occupation among each year's hires."""
    return flows.frequent_jobs(Sources(spark, folder).movements)


def pay_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact pay percentiles and the Gini coefficient by municipality and year."""
    return pay.pay_inequality(Sources(spark, folder).links)


def approx_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate pay quantiles for each state and the country."""
    return pay.pay_quantiles(Sources(spark, folder).links)


def pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of women's to men's hourly pay by state and year."""
    return pay.pay_gap(Sources(spark, folder).links)


def sector_location_quotients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute location quotients and flag the divisions in which each municipality is specialised."""
    return industry.location_quotients(Sources(spark, folder).links)


def shift_share(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each municipality's job growth into national trend, industry mix and local performance."""
    return industry.shift_share(Sources(spark, folder).links)


def employer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure employer concentration in each local industry."""
    return industry.employer_concentration(Sources(spark, folder).employers)


def economic_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the diversity and complexity of each municipality's economy."""
    return industry.economic_complexity(Sources(spark, folder).links)


def labour_market_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Group municipalities by their dominant workplace flows."""
    return areas.labour_market_areas(Sources(spark, folder).links)


def stratified_link_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible, weighted 1% sample of links, stratified by year and state, for single-machine use."""
    return stratified_sample(Sources(spark, folder).links, ["ano", "sigla_uf"])
