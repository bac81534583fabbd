import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from recorte.errors import SettingsError
from recorte.llm.restart import run_restartable


class StubPipeline:
    """Three-stage pipeline that records which stages run. The second stage can be set to fail inside a Spark task."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, str(root)

    def run(self, rows: int, failing: bool = False):
        executed_stages = []

        def track_stage(name, transform):
            return name, lambda df: executed_stages.append(name) or transform(df)

        factor = when(
            (col("id") == 4) & lit(failing), raise_error("stopped")
        ).otherwise(10)
        stages = [
            track_stage("even", lambda df: df.filter("id % 2 = 0")),
            track_stage("scaled", lambda df: df.withColumn("id", col("id") * factor)),
            track_stage("shifted", lambda df: df.withColumn("id", col("id") + 1)),
        ]
        result_df = run_restartable(
            self.spark.range(rows, numPartitions=2), stages, self.root, inputs=str(rows)
        )
        return executed_stages, sorted(row.id for row in result_df.collect())


def test_resumes_from_failed_stage_or_incomplete_checkpoint(spark, tmp_path):
    pipeline = StubPipeline(spark, tmp_path)
    with pytest.raises(Exception, match="stopped"):
        pipeline.run(6, failing=True)
    assert pipeline.run(6) == (["scaled", "shifted"], [1, 21, 41])
    assert pipeline.run(6) == ([], [1, 21, 41])
    next(tmp_path.glob("even/*/part-*.parquet")).unlink()
    assert pipeline.run(6) == (["even", "scaled", "shifted"], [1, 21, 41])


def test_empty_result_is_checkpointed_and_new_input_reruns_all_stages(spark, tmp_path):
    pipeline = StubPipeline(spark, tmp_path)
    assert pipeline.run(0) == (["even", "scaled", "shifted"], [])
    assert pipeline.run(0) == ([], [])
    assert pipeline.run(3) == (["even", "scaled", "shifted"], [1, 21])


def test_rejects_duplicate_stage_names(spark, tmp_path):
    with pytest.raises(SettingsError):
        run_restartable(
            spark.range(1), [("same", lambda df: df)] * 2, str(tmp_path), ""
        )
