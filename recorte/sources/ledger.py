"""A persistent file-level index (ledger) for sources that are neither partitioned nor mirrored.

    <table>/_ledger/<edition>.json
    <table>/<edition>/part-*.snappy.parquet    row count and municipality code range per file and period

A release usually adds a few files and leaves the rest unchanged. With a ledger, period discovery scans only the new
files, and an extract skips files that cannot contain its periods and municipalities. No records are copied.
"""

import contextlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    md5,
    regexp_replace,
    unix_micros,
)

from recorte.datasets import DATASETS, Dataset
from recorte.errors import StoreError
from recorte.frames import create_empty_df, unique_column_name, create_local_df
from recorte.functions.codes import municipality_code
from recorte.functions.text import is_one_of
from recorte.operators.zones import range_join_zones
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import write_parquet
from recorte.sources.filesystem import has_entry
from recorte.sources.partitions import get_input_files, compute_listing_digest
from recorte.sources.tables import Location, Sources
from recorte.workspace import materialize

FILE_VERSION_COLUMNS = ["file", "tamanho_bytes", "modified"]
LEDGER_SCHEMA = "file string, tamanho_bytes long, modified long, periodo string, linhas long, min_key string, max_key string"


def update_ledger(
    records_df: DataFrame, dataset: Dataset, location: Mapping[str, str], root: str
) -> DataFrame:
    """Incrementally update a dataset's ledger under `root` and return its entries (`LEDGER_SCHEMA`).

    `records_df` must have been loaded from `location`. Only new files and files whose size or modification time changed
    are scanned. Entries for deleted files are dropped, empty files have no entries, and rows without a period get a
    null period. The ledger is rebuilt if one of its part files is missing or it was built from a different source.
    """
    spark = records_df.sparkSession
    editions = EditionStore(spark, f"{root}/{dataset.table}", "ledger")
    keys_df = records_df.select("id_municipio", *dataset.grain.columns)
    source_metadata = {
        "location": dict(location),
        "keys": keys_df.schema.simpleString(),
    }
    previous_df = _entries_in_force(spark, editions, source_metadata)
    unchanged_df = materialize(
        previous_df.join(
            _list_current_files(records_df, location["path"]),
            FILE_VERSION_COLUMNS,
            "left_semi",
        )
    )
    unchanged_file_ids, unchanged_count = unchanged_df.agg(
        collect_set("file"), count("*")
    ).first()

    key = municipality_code(records_df).alias("key")
    period = dataset.grain.label().alias("periodo")
    unindexed_df = records_df.select(
        *_file_version_columns(records_df), period, key
    ).filter(~is_one_of("file", unchanged_file_ids))
    aggregates = (
        count("*").alias("linhas"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )
    new_entries_df = materialize(
        unindexed_df.groupBy(*FILE_VERSION_COLUMNS, "periodo").agg(*aggregates)
    )
    entries_df = unchanged_df.union(new_entries_df)
    if not new_entries_df.isEmpty() or unchanged_count < previous_df.count():
        edition_number, folder = editions.draft()
        write_parquet(entries_df, f"{editions.root}/{folder}")
        listing_digest = compute_listing_digest(spark, f"{editions.root}/{folder}")
        # Ignore publish conflicts: an edition published by a concurrent job works just as well for the next run.
        with contextlib.suppress(StoreError):
            editions.publish(
                edition_number,
                {"folder": folder, "source": source_metadata, "parts": listing_digest},
            )
    return entries_df


def _entries_in_force(
    spark: SparkSession, editions: EditionStore, source_metadata: dict
) -> DataFrame:
    metadata = editions.description() if editions.latest() else None
    if (
        metadata
        and metadata["source"] == source_metadata
        and has_entry(spark, editions.root, metadata["folder"])
    ):
        folder = f"{editions.root}/{metadata['folder']}"
        if metadata["parts"] == compute_listing_digest(spark, folder):
            return spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    return create_empty_df(spark, LEDGER_SCHEMA)


def _file_id(url: Column) -> Column:
    """Hash a file URL into a short ID, normalizing it first as Spark writes one or three slashes after the scheme."""
    return md5(regexp_replace(url, ":/+", ":")).alias("file")


def _file_version_columns(df: DataFrame) -> list[Column]:
    metadata = df.metadataColumn("_metadata")
    modified = unix_micros(metadata["file_modification_time"])
    return [
        _file_id(metadata["file_path"]),
        metadata["file_size"].alias("tamanho_bytes"),
        modified.alias("modified"),
    ]


def _list_current_files(records_df: DataFrame, path: str) -> DataFrame:
    """List `FILE_VERSION_COLUMNS` for each input file of `records_df`, excluding files added after it was loaded."""
    spark = records_df.sparkSession
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    input_files_df = create_local_df(
        spark, "url string", url=get_input_files(records_df)
    ).select(_file_id(col("url")))
    return listing_df.select(*_file_version_columns(listing_df)).join(
        input_files_df, "file", "left_semi"
    )


class LedgerBackedSources(Sources):
    """Sources that maintain a ledger under `root` for each path-based Parquet or ORC dataset."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str | None = None,
        locations: Mapping[str, Location] | None = None,
        company_buckets: str | None = None,
    ):
        super().__init__(spark, folder, locations, company_buckets)
        self.root = root
        self._ledgers: dict[DataFrame, DataFrame] = {}

    def ledger(self, dataset: Dataset) -> DataFrame | None:
        """Return a dataset's ledger entries, refreshed on first access, or None if its source is unsupported."""
        records_df = self.records(dataset)
        location = self._files(dataset.table)
        if location and records_df not in self._ledgers:
            self._ledgers[records_df] = update_ledger(
                records_df, dataset, location, self.root
            )
        return self._ledgers.get(records_df)

    def listed_periods(self, dataset: Dataset) -> list[str] | None:
        if (entries_df := self.ledger(dataset)) is None:
            return super().listed_periods(dataset)
        return entries_df.agg(collect_set("periodo")).first()[0]

    def covering(
        self, name: str, labels: Sequence[str], keys: Sequence[str] | None = None
    ) -> DataFrame:
        records_df = self.table(name)
        entries_df = next(
            (self.ledger(dataset) for dataset in DATASETS if dataset.table == name),
            None,
        )
        if entries_df is None:
            return records_df
        matching_df = entries_df.filter(is_one_of("periodo", labels))
        if keys is not None:
            matching_df = range_join_zones(
                matching_df, create_local_df(self.spark, "key string", key=keys)
            )
        file_ids = matching_df.agg(collect_set("file")).first()[0]
        file_col = unique_column_name("file", records_df.columns)
        # Spark pushes file path filters down to the file listing, so the other files are never opened.
        return (
            records_df.withColumn(file_col, _file_version_columns(records_df)[0])
            .filter(is_one_of(file_col, file_ids))
            .drop(file_col)
        )
