"""A partitioned Parquet table with atomic commits.

Spark's built-in overwrite deletes a partition before moving its replacement in, and its append is not idempotent on
retry. Instead, each change is written to a new folder and then committed with a small JSON file that lists the active
partition folders. Nothing is ever deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from recorte.errors import StoreError
from recorte.frames import column, create_empty_df
from recorte.sinks.parquet import write_parquet
from recorte.sources.filesystem import (
    list_child_names,
    publish_text,
    qualify_path,
    read_text,
)
from recorte.workspace import materialize


def generate_version_name(number: int) -> str:
    """Return a folder name that sorts by `number`, with a random suffix to avoid collisions with failed attempts."""
    return f"{number:08d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table after one change. `delivery` is the ID of the last committed streaming micro-batch."""

    number: int = 0
    delivery: int = -1
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


class VersionedTable:
    """A versioned table at `path`. The first `partition_by` column defines partitions; the rest define subpartitions.

    With `rebalance`, rows are shuffled before each write, so a small partition gets one file and a large one is split
    across many tasks. The shuffle is unnecessary if each task already holds a large share of a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.partition_by = partition_by
        self.rebalance = rebalance

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        commit_files = [
            name
            for name in list_child_names(f"{self.path}/_commits")
            if name.endswith(".json")
        ]
        return (
            Commit(**json.loads(read_text(f"{self.path}/_commits/{commit_files[-1]}")))
            if commit_files
            else Commit()
        )

    def read(self, default_schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._rows(self.latest(), default_schema)

    def written_by(self, number: int) -> DataFrame:
        """Read the rows written by one commit. Only its folders are listed, so cost is independent of table size."""
        commit = Commit(
            **json.loads(read_text(f"{self.path}/_commits/{number:012d}.json"))
        )
        added_folders = [
            folder
            for folder in commit.folders
            if folder.startswith(f"versao={number:08d}-")
        ]
        return self._rows(replace(commit, folders=added_folders))

    def _rows(
        self, commit: Commit, default_schema: StructType | str | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema) if commit.schema else default_schema
        if schema is None:
            raise StoreError(f"Nothing was written to {self.path} yet.")
        if not commit.folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in commit.folders]
        return reader.parquet(*paths).select(*map(column, schema.names))

    def append(self, rows: DataFrame, delivery: int | None = None) -> None:
        """Append `rows`. Columns missing from either side are filled with nulls; type mismatches are rejected."""
        self._commit(
            self._with_stored_columns(rows), delivery, lambda old, new: old + new
        )

    def replace(self, rows: DataFrame, delivery: int | None = None) -> None:
        """Overwrite the whole table with `rows`, which may be derived from the table itself."""
        self._commit(rows, delivery, lambda old, new: new)

    def replace_partitions(self, rows: DataFrame, delivery: int | None = None) -> None:
        """Overwrite only the partitions present in `rows`. Schema evolution works as in `append`."""

        def merge_folders(old: list[str], new: list[str]) -> list[str]:
            replaced_partitions = set(map(_parse_partition, new))
            return [
                folder
                for folder in old
                if _parse_partition(folder) not in replaced_partitions
            ] + new

        self._commit(self._with_stored_columns(rows), delivery, merge_folders)

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        delivery: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by `changes` as `merge_fn(existing rows, changes)`; others are not read.

        A key must always map to the same partition.
        """
        existing_df = self.read(changes.schema)
        if self.partition_by and self.latest().folders:
            changes = materialize(changes)
            partition_value = coalesce(
                col(self.partition_by[0]).cast("string"), lit("")
            )
            existing_df = existing_df.filter(
                partition_value.isin(
                    changes.agg(collect_set(partition_value)).first()[0]
                )
            )
        self.replace_partitions(merge_fn(existing_df, changes), delivery)

    def compact(self) -> None:
        """Compact the small files produced by appends into fewer, larger files."""
        self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List version folders not referenced by the latest commit. Safe to delete while no job uses the table."""
        active_versions = {folder.partition("/")[0] for folder in self.latest().folders}
        versions = (
            name for name in list_child_names(self.path) if name.startswith("versao=")
        )
        return [
            f"{self.path}/{name}" for name in versions if name not in active_versions
        ]

    def _with_stored_columns(self, rows: DataFrame) -> DataFrame:
        commit = self.latest()
        if not commit.folders:
            return rows
        stored_schema = StructType.fromJson(commit.schema)
        input_types = {
            field.name.lower(): field.dataType.simpleString() for field in rows.schema
        }
        for stored_field in stored_schema:
            if input_types.get(stored_field.name.lower()) not in (
                None,
                stored_type := stored_field.dataType.simpleString(),
            ):
                raise StoreError(
                    f"{self.path} holds {stored_field.name} as {stored_type}, not as {input_types[stored_field.name.lower()]}."
                )
        missing_columns = [
            lit(None).cast(stored_field.dataType).alias(stored_field.name)
            for stored_field in stored_schema
            if stored_field.name.lower() not in input_types
        ]
        new_columns = rows.drop(*stored_schema.names).columns
        return rows.select("*", *missing_columns).select(
            *map(column, [*stored_schema.names, *new_columns])
        )

    def _commit(
        self,
        rows: DataFrame,
        delivery: int | None,
        merge_folders: Callable[[list, list], list],
    ) -> None:
        previous_commit = self.latest()
        new_folders = self._write(
            rows, f"versao={generate_version_name(previous_commit.number + 1)}"
        )
        new_commit = Commit(
            number=previous_commit.number + 1,
            delivery=previous_commit.delivery if delivery is None else delivery,
            schema=rows.schema.jsonValue(),
            folders=merge_folders(previous_commit.folders, new_folders),
        )
        try:
            publish_text(
                f"{self.path}/_commits/{new_commit.number:012d}.json",
                json.dumps(asdict(new_commit)),
            )
        except FileExistsError:
            raise StoreError(
                f"Another job changed {self.path} meanwhile, so this change was not applied."
            ) from None

    def _write(self, rows: DataFrame, version: str) -> list[str]:
        partition_keys = self.partition_by
        write_parquet(
            rows.hint("rebalance", *partition_keys) if self.rebalance else rows,
            f"{self.path}/{version}",
            partition_keys,
        )
        if not partition_keys:
            return [version]
        return [
            f"{version}/{name}"
            for name in list_child_names(f"{self.path}/{version}")
            if "=" in name
        ]
