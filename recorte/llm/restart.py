"""Checkpointed pipelines that resume from the last completed stage after a failure.

    <stage>/_stage/<edition>.json    manifest with the stage's input, output schema and file listing digest
    <stage>/<edition>/part-*.snappy.parquet

A checkpoint is committed only when its manifest is published, so partial output from a failed stage is never read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recorte.errors import SettingsError
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import write_parquet
from recorte.sources.filesystem import has_entry
from recorte.sources.partitions import compute_listing_digest

type Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_restartable(
    docs: DataFrame, stages: Sequence[Stage], root: str, inputs: str
) -> DataFrame:
    """Run the named `stages` in order, checkpoint each result under `root`, and return the last checkpoint.

    `inputs` is a cache key: any string that changes whenever `docs` or another dependency of the stages changes. A
    checkpoint is reused if it was built from the same input and no files are missing. Otherwise that stage and all
    downstream stages are rerun. Old checkpoints are never deleted. Rows are not inspected, and empty results are
    checkpointed too.
    """
    if len({name for name, _ in stages}) < len(stages):
        raise SettingsError("Each stage needs a name of its own.")
    spark = docs.sparkSession
    for name, transform in stages:
        store = EditionStore(spark, f"{root}/{name}", "stage")
        if not _is_checkpoint_current(spark, store, inputs):
            result, (version, folder) = transform(docs), store.draft()
            write_parquet(result, f"{store.root}/{folder}")
            output_metadata = {
                "schema": result.schema.jsonValue(),
                "files": compute_listing_digest(spark, f"{store.root}/{folder}"),
            }
            store.publish(
                version, {"folder": folder, "inputs": inputs, **output_metadata}
            )
        manifest = store.description()
        inputs = f"{store.root}/{manifest['folder']}"
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            inputs
        )
    return docs


def _is_checkpoint_current(
    spark: SparkSession, store: EditionStore, inputs: str
) -> bool:
    if not store.latest():
        return False
    manifest = store.description()
    if manifest["inputs"] != inputs or not has_entry(
        spark, store.root, manifest["folder"]
    ):
        return False
    return manifest["files"] == compute_listing_digest(
        spark, f"{store.root}/{manifest['folder']}"
    )
