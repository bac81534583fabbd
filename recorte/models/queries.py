"""Entry points that run each model on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from recorte.models import (
    closure,
    clusters,
    earnings,
    forecast,
    imputation,
    premium,
    seasonal,
    trade_names,
)
from recorte.sources.tables import Sources


def pay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an earnings regression for each year."""
    return earnings.fit_pay_regression(Sources(spark, folder).links)


def municipal_pay_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each municipality's pay premium by year, controlling for occupation."""
    return premium.estimate_pay_premiums(Sources(spark, folder).links)


def pay_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest year's employment links with missing pay imputed."""
    return imputation.impute_pay(Sources(spark, folder).links)


def closure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each active establishment's closure risk, alongside its outcome in the latest snapshot."""
    sources = Sources(spark, folder)
    return closure.predict_closure_risk(
        sources.establishments, sources.companies, sources.tax_regimes
    )


def municipality_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster municipalities into six groups by industry mix."""
    return clusters.cluster_municipalities(Sources(spark, folder).links)


def admissions_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast six months of admissions for each division, alongside the actual values."""
    return forecast.forecast_admissions(Sources(spark, folder).movements)


def activity_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Predict economic divisions from trade names."""
    return trade_names.predict_divisions_from_names(
        Sources(spark, folder).establishments
    )


def seasonally_adjusted_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipality's monthly job balance, adjusted for seasonality and reporting faults."""
    return seasonal.seasonally_adjusted_balance(Sources(spark, folder).movements)
