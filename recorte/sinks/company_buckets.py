"""The two national lookup tables used to enrich establishments, bucketed and sorted by their join keys.

    _company_buckets/<edition>.json
    <edition>/<table>/buckets/periodo=<snapshot>/    bucketed table, re-registered in each session's catalog
    <edition>/<table>/apart/periodo=<snapshot>/      rows of the few hot-key companies that would skew a bucket

Each snapshot is shuffled once, when it is bucketed. After that, enrichment joins in this or any later run shuffle only
the establishments side.
"""

import math
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from recorte.frames import rename_conflicting_columns, union_all
from recorte.functions.periods import SNAPSHOTS
from recorte.functions.text import is_one_of
from recorte.operators.enrichment import (
    LOOKUPS,
    TAX_KEY,
    CompanyKeyStats,
    LookupSpec,
    add_attributes,
)
from recorte.operators.fingerprints import (
    reuse_unchanged_periods,
    compute_period_fingerprints,
)
from recorte.operators.skew import find_hot_key_digests, key_digest
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import WRITE_OPTIONS, write_parquet
from recorte.sources.tables import Sources
from recorte.workspace import run_concurrently

# The bucket count is derived from the largest snapshot on the first refresh. Later snapshots must use the same count.
MIN_BUCKETS, ROWS_PER_BUCKET = 8, 250_000
UNDATED_PERIOD = "sempre"


class CompanyBuckets:
    """Bucketed lookup tables under `root`, which need not exist yet. Only one job may refresh them at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._editions = EditionStore(spark, root, "company_buckets")

    def refresh(
        self, sources: Sources, lookups: Sequence[LookupSpec] = LOOKUPS
    ) -> "CompanyBuckets":
        """Bucket new or changed snapshots and drop deleted ones from the metadata.

        Tables whose source files are unchanged are not read. All others are scanned once to detect changes.
        """
        old_metadata = self._editions.description() if self._editions.latest() else {}
        edition, folder = self._editions.draft()
        tasks = [
            partial(
                self._updated, sources, lookup, old_metadata.get(lookup.table), folder
            )
            for lookup in lookups
        ]
        new_metadata = old_metadata | dict(
            zip(
                (lookup.table for lookup in lookups),
                run_concurrently(self.spark, tasks),
                strict=True,
            )
        )
        if new_metadata != old_metadata:
            self._editions.publish(edition, new_metadata)
        return self

    def enrich(
        self, establishments_df: DataFrame, lookups: Sequence[LookupSpec] = LOOKUPS
    ) -> DataFrame:
        """Return the same result as `enrichment.enrich` without shuffling the bucketed tables.

        Each bucket is processed by a single task, so hot keys (large chains, and companies with many rows in a lookup
        table) are split off and handled by a salted join against only those companies' rows.
        """
        table_metadata = self._editions.description()
        key_stats = CompanyKeyStats(establishments_df)
        is_chain = key_stats.is_chain()
        hot_digests = {
            digest
            for lookup in lookups
            for digests in table_metadata[lookup.table]["apart"].values()
            for digest in digests
        }
        is_hot = lit(False) if is_chain is None else is_chain
        if hot_digests:
            is_hot |= key_digest(TAX_KEY).isin(hot_digests)

        non_skewed_df = establishments_df.filter(~is_hot)
        hot_lookup_dfs = {}
        for lookup in lookups:
            metadata = table_metadata[lookup.table]
            period_filter = is_one_of("periodo", [*key_stats.labels, UNDATED_PERIOD])
            bucketed_df = self._bucketed(lookup, metadata).filter(period_filter)
            hot_lookup_dfs[lookup] = union_all(
                [bucketed_df, *self._apart(lookup, metadata)]
            ).filter(period_filter & is_hot)
            non_skewed_df = rename_conflicting_columns(non_skewed_df, lookup.attributes)
            lookup_df = key_stats.reduce(bucketed_df, lookup).hint("shuffle_merge")
            non_skewed_df = lookup.in_order(
                non_skewed_df, non_skewed_df.join(lookup_df, lookup.key, "left")
            )
        if is_chain is None and not hot_digests:
            return non_skewed_df
        return non_skewed_df.union(
            add_attributes(establishments_df.filter(is_hot), hot_lookup_dfs, is_chain)
        )

    def _updated(
        self, sources: Sources, lookup: LookupSpec, metadata: dict | None, folder: str
    ) -> dict:
        """Write a table's new or changed snapshots to `folder` and return its updated metadata."""
        source_state = sources.state(lookup.table)
        if metadata and source_state and source_state == metadata["state"]:
            return metadata
        source_df = lookup.narrowed(sources.table(lookup.table))
        schema_ddl = source_df.schema.toNullable().toDDL()
        fingerprints = compute_period_fingerprints(
            source_df,
            _period_label(lookup),
            SNAPSHOTS.columns if lookup.is_dated else (),
        )
        if not metadata or metadata["columns"] != schema_ddl:
            num_buckets = max(
                [
                    MIN_BUCKETS,
                    *(
                        math.ceil(count / ROWS_PER_BUCKET)
                        for count, _ in fingerprints.values()
                    ),
                ]
            )
            metadata = {
                "name": _generate_table_name(lookup),
                "columns": schema_ddl,
                "buckets": num_buckets,
                "periods": {},
                "apart": {},
            }
        periods = reuse_unchanged_periods(fingerprints, metadata["periods"], folder)
        if periods == metadata["periods"]:
            return metadata | {"state": source_state}

        active_folders = {period["folder"] for period in periods.values()}
        digests_by_folder = {
            name: digests
            for name, digests in metadata["apart"].items()
            if name in active_folders
        }
        metadata = metadata | {
            "name": _generate_table_name(lookup),
            "state": source_state,
            "periods": periods,
            "apart": digests_by_folder,
        }
        if folder in active_folders:
            changed_df = (
                source_df.filter(
                    SNAPSHOTS.among(_get_periods_in_folder(metadata, folder))
                )
                if lookup.is_dated
                else source_df
            )
            changed_df = changed_df.withColumn("periodo", _period_label(lookup))
            if digests := find_hot_key_digests(changed_df, TAX_KEY):
                digests_by_folder[folder], is_hot = digests, key_digest(TAX_KEY).isin(
                    digests
                )
                write_parquet(
                    changed_df.filter(is_hot),
                    self._path(folder, lookup, "apart"),
                    ["periodo"],
                )
                changed_df = changed_df.filter(~is_hot)
            writer = (
                changed_df.repartition(metadata["buckets"], *lookup.key)
                .write.partitionBy("periodo")
                .options(**WRITE_OPTIONS)
            )
            writer = writer.bucketBy(metadata["buckets"], *lookup.key).sortBy(
                *lookup.key
            )
            writer.saveAsTable(
                metadata["name"], "parquet", path=self._path(folder, lookup, "buckets")
            )
        return metadata

    def _bucketed(self, lookup: LookupSpec, metadata: dict) -> DataFrame:
        bucket_columns = ", ".join(lookup.key)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {metadata['name']} ({metadata['columns']}, periodo string) USING parquet "
            f"PARTITIONED BY (periodo) CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {metadata['buckets']} BUCKETS "
            f"LOCATION {_quote_sql_string(self._editions.root)}"
        )
        partition_specs = []
        for label, period in metadata["periods"].items():
            location = (
                f"{self._path(period['folder'], lookup, 'buckets')}/periodo={label}"
            )
            partition_specs.append(
                f"PARTITION (periodo = {_quote_sql_string(label)}) LOCATION {_quote_sql_string(location)}"
            )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {metadata['name']} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return self.spark.table(metadata["name"])

    def _apart(self, lookup: LookupSpec, metadata: dict) -> list[DataFrame]:
        reader = self.spark.read.schema(f"{metadata['columns']}, periodo string")
        hot_key_dfs = {
            folder: reader.parquet(self._path(folder, lookup, "apart"))
            for folder in metadata["apart"]
        }
        return [
            df.filter(is_one_of("periodo", _get_periods_in_folder(metadata, folder)))
            for folder, df in hot_key_dfs.items()
        ]

    def _path(self, folder: str, lookup: LookupSpec, subfolder: str) -> str:
        return f"{self._editions.root}/{folder}/{lookup.table}/{subfolder}"


def _period_label(lookup: LookupSpec) -> Column:
    return SNAPSHOTS.label() if lookup.is_dated else lit(UNDATED_PERIOD)


def _get_periods_in_folder(metadata: dict, folder: str) -> list[str]:
    return [
        label
        for label, period in metadata["periods"].items()
        if period["folder"] == folder
    ]


def _generate_table_name(lookup: LookupSpec) -> str:
    return f"{lookup.table}_{uuid.uuid4().hex}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
