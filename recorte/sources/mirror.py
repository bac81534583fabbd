"""A copy of the six source tables optimized for extracts: partitioned by period, sorted by key and indexed.

    _mirror/<edition>.json
    <edition>/<table>/periodo=<label>/part-*.snappy.parquet
    <edition>/partes/    row count and key range per file
    <edition>/blocos/    row count and key range per block of rows

An unsorted source needs a full scan to discover its periods, and another for any municipality lookup. A mirror lists
its periods from metadata, and a filtered read opens only the files and pages whose key range can match. Each edition
copies only the changed periods and references the folders of earlier editions for the rest.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    nullif,
)
from pyspark.sql.types import StructType

from recorte.datasets import DATASETS, Dataset
from recorte.errors import SettingsError
from recorte.frames import (
    create_empty_df,
    unique_column_name,
    create_local_df,
    require_columns,
    union_all,
)
from recorte.functions.codes import municipality_code
from recorte.functions.periods import SNAPSHOTS, Grain
from recorte.functions.text import is_one_of
from recorte.operators.fingerprints import (
    reuse_unchanged_periods,
    compute_period_fingerprints,
)
from recorte.operators.zones import (
    BLOCK_ROWS,
    compute_boundary_counts,
    range_join_zones,
    build_zone_map,
)
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import write_clustered, write_parquet, file_sort_key
from recorte.sources.filesystem import has_entry
from recorte.sources.ledger import LedgerBackedSources
from recorte.sources.tables import COMPANIES_TABLE, TAX_REGIMES_TABLE, Location, Sources
from recorte.workspace import run_concurrently, materialize

MIRROR = "mirror"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
KEY_COUNTS_SCHEMA = (
    "tabela string, periodo string, arquivo string, key string, linhas long"
)
PARTS_SCHEMA = "tabela string, periodo string, arquivo string, linhas long, min_key string, max_key string"
BLOCKS_SCHEMA = "tabela string, periodo string, block long, linhas long, null_keys long, min_key string, max_key string"


class TableLayout(NamedTuple):
    """A table's partition grain, if any, and its sort key."""

    grain: Grain | None
    key: str

    def columns(self) -> list[str]:
        """Return the table's required columns."""
        return [self.key, *self.period_columns()]

    def period_columns(self) -> tuple[str, ...]:
        """Return the columns that identify a row's period."""
        return self.grain.columns if self.grain else ()

    def partition(self) -> Column:
        """Return a row's partition value: its period label, or `NULL_PARTITION` if it has none."""
        return (
            coalesce(self.grain.label(), lit(NULL_PARTITION))
            if self.grain
            else lit(NULL_PARTITION)
        )

    def key_text(self, df: DataFrame) -> Column:
        """Return the key as a string, without trimming or validation."""
        return (
            municipality_code(df)
            if self.key == "id_municipio"
            else col(self.key).cast("string")
        )


TABLE_LAYOUTS = {
    dataset.table: TableLayout(dataset.grain, "id_municipio") for dataset in DATASETS
} | {
    COMPANIES_TABLE: TableLayout(SNAPSHOTS, "cnpj_basico"),
    TAX_REGIMES_TABLE: TableLayout(None, "cnpj_basico"),
}


class Mirror:
    """A snapshot of the mirror at `root`, pinned when opened so that a later `update` does not affect readers."""

    def __init__(self, spark: SparkSession, root: str):
        editions = EditionStore(spark, root, MIRROR)
        metadata = editions.description()
        self.spark, self.root = spark, editions.root
        self.folder = f"{editions.root}/{metadata['folder']}"
        self._tables = metadata["tables"]

    @classmethod
    def update(
        cls, sources: Sources, root: str, block_rows: int = BLOCK_ROWS
    ) -> "Mirror":
        """Create or update the mirror at `root` so it contains every row of the six source tables, unmodified.

        New and changed periods are copied and published atomically with their catalogue. Rows without a period,
        including all tax regime rows, go to their table's null partition.
        """
        if block_rows < 1:
            raise SettingsError(
                f"A block must have at least one row, not {block_rows}."
            )
        spark = sources.spark
        editions = EditionStore(spark, root, MIRROR)
        previous = cls(spark, root) if editions.latest() else None
        edition_number, edition = editions.draft()

        def sync_table(table: str) -> tuple[dict, DataFrame]:
            layout = TABLE_LAYOUTS[table]
            source_df = require_columns(sources.table(table), layout.columns(), table)
            table_spec = {
                "schema": source_df.schema.jsonValue(),
                "block_rows": block_rows,
            }
            previous_periods = (
                previous._tables[table]["periods"]
                if previous and previous._tables[table]["form"] == table_spec
                else {}
            )
            periods = reuse_unchanged_periods(
                compute_period_fingerprints(
                    source_df, layout.partition(), layout.period_columns()
                ),
                previous_periods,
                edition,
            )
            changed_row_counts = {
                label: period["fingerprint"][0]
                for label, period in periods.items()
                if period["folder"] == edition
            }
            metadata = {"form": table_spec, "periods": periods}
            if not changed_row_counts:
                return metadata, create_empty_df(spark, KEY_COUNTS_SCHEMA)
            changed_df = (
                source_df
                if len(changed_row_counts) == len(periods)
                else source_df.filter(layout.partition().isin(*changed_row_counts))
            )
            return metadata, _copy(
                changed_df,
                table,
                editions.root,
                edition,
                changed_row_counts,
                block_rows,
            )

        table_metadata, count_dfs = zip(
            *run_concurrently(
                spark, [partial(sync_table, table) for table in TABLE_LAYOUTS]
            ),
            strict=True,
        )
        tables = dict(zip(TABLE_LAYOUTS, table_metadata, strict=True))
        counts_df = materialize(union_all(count_dfs))
        blocks_df = build_zone_map(counts_df, ["tabela", "periodo"], block_rows)
        parts_df = counts_df.groupBy("tabela", "periodo", "arquivo").agg(
            F.sum("linhas").alias("linhas"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
        if previous:
            is_reused = _is_from_other_edition(tables, edition)
            parts_df = parts_df.union(previous.parts().filter(is_reused))
            blocks_df = blocks_df.union(previous.catalogue().filter(is_reused))
        write_parquet(parts_df, f"{editions.root}/{edition}/partes")
        write_parquet(blocks_df, f"{editions.root}/{edition}/blocos")
        editions.publish(edition_number, {"folder": edition, "tables": tables})
        return cls(spark, root)

    def catalogue(self) -> DataFrame:
        """Return the zone map (see `build_zone_map`) of the stored rows for each `tabela` and `periodo`."""
        return self.spark.read.schema(BLOCKS_SCHEMA).parquet(f"{self.folder}/blocos")

    def parts(self) -> DataFrame:
        """Return one row per data file (`arquivo`), with its `tabela`, `periodo`, `linhas`, `min_key` and `max_key`."""
        return self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.folder}/partes")

    def periods(self, table: str) -> list[str]:
        """Return the labels of a table's non-empty periods without running a Spark job."""
        return [
            label for label in self._tables[table]["periods"] if label != NULL_PARTITION
        ]

    def read(
        self,
        table: str,
        periods: Sequence[str] | None = None,
        keys: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a mirrored table, optionally filtered by `periods` and `keys`, skipping files that cannot match."""
        schema = StructType.fromJson(self._tables[table]["form"]["schema"])
        if keys is None:
            stored_periods = self._tables[table]["periods"]
            partition_col = unique_column_name("periodo", schema.names)
            labels = [
                label for label in stored_periods if periods is None or label in periods
            ]
            paths = [
                f"{self.root}/{stored_periods[label]['folder']}/{table}/{partition_col}={label}"
                for label in labels
            ]
        else:
            parts_df = self.parts().filter(col("tabela") == table)
            parts_df = (
                parts_df
                if periods is None
                else parts_df.filter(is_one_of("periodo", periods))
            )
            matching_df = range_join_zones(
                parts_df, create_local_df(self.spark, "key string", key=keys)
            )
            paths = [
                f"{self.root}/{file}"
                for file in matching_df.agg(collect_set("arquivo")).first()[0]
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return (
            df
            if keys is None
            else df.filter(TABLE_LAYOUTS[table].key_text(df).isin(*keys))
        )


class MirroredSources(Sources):
    """Sources that read the six record tables from a `mirror`, unless overridden in `locations`."""

    def __init__(
        self,
        mirror: Mirror,
        folder: str | None = None,
        locations: Mapping[str, Location] | None = None,
        company_buckets: str | None = None,
    ):
        super().__init__(mirror.spark, folder, locations, company_buckets)
        self.mirror = mirror

    def table(self, name: str) -> DataFrame:
        if self._is_mirrored(name) and name not in self._opened:
            self._opened[name] = self.mirror.read(name)
        return super().table(name)

    def covering(
        self, name: str, labels: Sequence[str], keys: Sequence[str] | None = None
    ) -> DataFrame:
        return (
            self.mirror.read(name, labels, keys)
            if self._is_mirrored(name)
            else self.table(name)
        )

    def listed_periods(self, dataset: Dataset) -> list[str] | None:
        if self._is_mirrored(dataset.table):
            return self.mirror.periods(dataset.table)
        return super().listed_periods(dataset)

    def state(self, name: str) -> str | None:
        return self.mirror.folder if self._is_mirrored(name) else super().state(name)

    def _is_mirrored(self, name: str) -> bool:
        return name in TABLE_LAYOUTS and name not in self._locations


def open_sources(
    spark: SparkSession,
    folder: str | None,
    locations: Mapping[str, Location] | None = None,
    company_buckets: str | None = None,
    ledger_root: str | None = None,
) -> Sources:
    """Open `folder` as a mirror if it is one, otherwise as plain tables with an optional ledger at `ledger_root`."""
    if folder is not None and has_entry(spark, folder, f"_{MIRROR}"):
        return MirroredSources(
            Mirror(spark, folder), folder, locations, company_buckets
        )
    if ledger_root:
        return LedgerBackedSources(
            spark, ledger_root, folder, locations, company_buckets
        )
    return Sources(spark, folder, locations, company_buckets)


def _is_from_other_edition(tables: Mapping[str, dict], edition: str) -> Column:
    """Return whether a row's `tabela` and `periodo` are still current but were written by a different edition."""
    periods = [
        (table, *period)
        for table, metadata in tables.items()
        for period in metadata["periods"].items()
    ]
    reused_partitions = [
        f"{table}/{label}"
        for table, label, period in periods
        if period["folder"] != edition
    ]
    return concat_ws("/", "tabela", coalesce("periodo", lit(NULL_PARTITION))).isin(
        reused_partitions
    )


def _copy(
    df: DataFrame,
    table: str,
    root: str,
    edition: str,
    row_counts: Mapping[str, int],
    block_rows: int,
) -> DataFrame:
    """Write `df` to the mirror, given its `row_counts` per period, and return the written files' boundary counts."""
    layout = TABLE_LAYOUTS[table]
    folder = f"{root}/{edition}/{table}"
    partition_col = unique_column_name("periodo", df.columns)
    key = layout.key_text(df)
    if layout.grain:
        write_clustered(
            df.withColumn(partition_col, layout.partition()),
            folder,
            [partition_col],
            layout.key,
            key,
            row_counts,
        )
    else:
        # Partitioning by a constant would make the writer drop the sort by key.
        write_clustered(
            df,
            f"{folder}/{partition_col}={NULL_PARTITION}",
            [],
            layout.key,
            key,
            row_counts,
        )

    written_df = df.sparkSession.read.schema(
        StructType(list(df.schema)).add(partition_col, "string")
    ).parquet(folder)
    metadata = written_df.metadataColumn("_metadata")
    label = coalesce(partition_col, lit(NULL_PARTITION))
    positions_df = written_df.select(
        label, metadata["file_name"], metadata["row_index"], key
    ).toDF("label", "file", "row", "key")
    return compute_boundary_counts(
        positions_df, ["label"], file_sort_key(col("file")), block_rows
    ).select(
        lit(table).alias("tabela"),
        nullif("label", lit(NULL_PARTITION)).alias("periodo"),
        concat(
            lit(f"{edition}/{table}/{partition_col}="), "label", lit("/"), "file"
        ).alias("arquivo"),
        "key",
        "linhas",
    )
