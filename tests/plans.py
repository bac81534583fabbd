"""Helpers for inspecting Spark physical plans and execution metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_executed_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return the nodes of its final physical plan in pre-order."""
    df.toArrow()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def walk_plan(node) -> Iterator:
    """Yield a plan node and its descendants, including those inside adaptive query execution (AQE) stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from walk_plan(node.children().apply(index))


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows decoded by the DataFrame's file scans, before any filter."""
    scans = [
        node
        for node in get_executed_nodes(df)
        if node.nodeName().startswith(("Scan parquet", "BatchScan"))
    ]
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame, column_name: str) -> list[int]:
    """Return the number of rows shuffled by each exchange whose schema contains `column_name`."""
    exchanges = [
        node for node in get_executed_nodes(df) if node.nodeName() == "Exchange"
    ]
    matching_exchanges = [
        node for node in exchanges if column_name in node.schema().fieldNames()
    ]
    return [
        node.longMetric("shuffleRecordsWritten").value() for node in matching_exchanges
    ]


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the final-stage task count of each Spark job run in the block.

    The counts are sorted ascending because AQE submits independent stages in a nondeterministic order.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    last_stages = (
        max(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup(job_group)
    )
    task_counts.extend(
        sorted(tracker.getStageInfo(stage).numTasks for stage in last_stages)
    )


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write row count of each stage of the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    row_counts.extend(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
