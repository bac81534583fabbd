"""SparkSession helpers with defaults tuned for these jobs. The jobs also run on any other session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single municipality, chain or store can account for a third of the rows. Split skewed join partitions even
    # if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An extract repeats many short queries for every dataset; the default cache size of 100 would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression takes longer than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one on `master`, which defaults to the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("recorte").config(
        map={**DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the current config of `spark` plus `options`, without affecting other sessions."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **(options or {})}.items():
        if inherited_conf.get(key) != value and (
            session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    return session


def observe_in_isolated_session(
    df: DataFrame, observation: Observation, *metrics: Column
) -> DataFrame:
    """Apply `df.observe` in a session from `create_isolated_session`.

    In Spark 4.1, calling `observe` makes a session non-serializable, which breaks any model later fitted in it.
    """
    spark = df.sparkSession
    view_name = f"observed_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        isolated_df = create_isolated_session(spark).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return isolated_df.observe(observation, *metrics)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
