"""Locate and load the input tables."""

import copy
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from recorte.datasets import (
    DATASETS,
    EMPLOYERS,
    EMPLOYMENT_LINKS,
    MOVEMENTS,
    REGISTRY,
    Dataset,
)
from recorte.errors import SourceError
from recorte.frames import create_local_df, require_columns, union_all
from recorte.sources.filesystem import has_entry
from recorte.sources.partitions import (
    FORMATS_WITH_FOOTERS,
    get_non_empty_partitions,
    compute_listing_digest,
    get_partition_columns,
    get_partition_load_args,
)
from recorte.workspace import run_concurrently

COMPANIES_TABLE = "cnpj_empresas"
TAX_REGIMES_TABLE = "cnpj_simples"
BLOCKS_TABLE = "fonte_blocos"

type Location = DataFrame | str | Mapping[str, str]


class Sources:
    """Resolves input tables by name.

    A table is read from `<folder>/<name>.parquet` unless `locations` maps it to one of:

    * a DataFrame;
    * the name of a catalog table;
    * the path of a Parquet file or folder (any string containing a `/`);
    * the arguments of `spark.read.load`, such as `{"format": "orc", "path": "/lake/links"}`.

    `company_buckets` is an optional folder where enrichments cache bucketed copies of the two national tables across
    runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        locations: Mapping[str, Location] | None = None,
        company_buckets: str | None = None,
    ):
        self.spark = spark
        self.company_buckets = company_buckets
        self._folder = folder
        self._locations = dict(locations or {})
        self._opened: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether an optional table exists."""
        if name in self._locations:
            return True
        return self._folder is not None and has_entry(
            self.spark, self._folder, f"{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Return a table with all its columns. Its files are listed once, so every step of a job sees the same ones."""
        if name not in self._opened:
            self._opened[name] = self._open(self._location(name))
        return self._opened[name]

    def covering(
        self, name: str, labels: Sequence[str], keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a superset of a table's rows for the given period labels and keys.

        The base implementation returns the whole table and relies on the caller's filters to skip the rest.
        """
        return self.table(name)

    def replacing(self, name: str, location: Location) -> "Sources":
        """Return a copy of these sources with one table's location overridden."""
        updated = copy.copy(self)
        updated._locations = {**self._locations, name: location}
        updated._opened = {
            table: df for table, df in self._opened.items() if table != name
        }
        return updated

    def listed_periods(self, dataset: Dataset) -> list[str] | None:
        """Return a dataset's period labels if its Parquet or ORC files are partitioned by period, otherwise None.

        No records are read. The source may be a path or a catalog table, in which case only registered partitions
        count.
        """
        records_df = self.records(dataset)
        load_args = self._files(dataset.table)
        grain = dataset.grain
        location = self._location(dataset.table)
        if not (load_args or isinstance(location, str)) or not set(
            grain.columns
        ) <= set(get_partition_columns(records_df)):
            return None
        if not (
            load_args := load_args or get_partition_load_args(records_df, location)
        ):
            return None
        return (
            get_non_empty_partitions(records_df, load_args)
            .agg(collect_set(grain.label()))
            .first()[0]
        )

    def calendar(self, dataset: Dataset) -> DataFrame:
        """Return the cheapest DataFrame containing exactly a dataset's periods, falling back to the full source."""
        labels = self.listed_periods(dataset)
        if labels is None:
            return self.records(dataset)
        return create_local_df(self.spark, "periodo string", periodo=labels).select(
            *dataset.grain.parse(col("periodo"))
        )

    def state(self, name: str) -> str | None:
        """Return a table's fingerprint for cache invalidation, or None unless it is path-based Parquet or ORC."""
        load_args = self._files(name)
        return load_args and compute_listing_digest(self.spark, load_args["path"])

    def records(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's source table, validating that it has `id_municipio` and the period columns."""
        return require_columns(
            self.table(dataset.table),
            ["id_municipio", *dataset.grain.columns],
            dataset.table,
        )

    def each(
        self,
        summarize: Callable[[DataFrame, Dataset], DataFrame],
        datasets: Sequence[Dataset] = DATASETS,
    ) -> DataFrame:
        """Apply `summarize` to each dataset separately and union the results."""
        source_dfs = run_concurrently(
            self.spark, [partial(self.records, dataset) for dataset in datasets]
        )
        return union_all(map(summarize, source_dfs, datasets))

    @property
    def links(self) -> DataFrame:
        """One row per employment link and year."""
        return self.table(EMPLOYMENT_LINKS.table)

    @property
    def employers(self) -> DataFrame:
        """One row per establishment's annual declaration."""
        return self.table(EMPLOYERS.table)

    @property
    def movements(self) -> DataFrame:
        """One row per admission or separation."""
        return self.table(MOVEMENTS.table)

    @property
    def establishments(self) -> DataFrame:
        """One row per registered establishment and snapshot."""
        return self.table(REGISTRY.table)

    @property
    def companies(self) -> DataFrame:
        """One row per company and snapshot."""
        return self.table(COMPANIES_TABLE)

    @property
    def tax_regimes(self) -> DataFrame:
        """Each company's enrollment in the simplified and sole-trader tax regimes. It has no snapshot column."""
        return self.table(TAX_REGIMES_TABLE)

    @property
    def blocks(self) -> DataFrame:
        """The source warehouse's catalogue: the table, period and size of each storage block."""
        return self.table(BLOCKS_TABLE)

    @property
    def municipalities(self) -> DataFrame:
        """The manually maintained municipality list, ordered by `linha`."""
        return self.table("municipios")

    @property
    def stores(self) -> DataFrame:
        """The municipality list and settings of every store in a fleet."""
        return self.table("acervos")

    @property
    def store_files(self) -> DataFrame:
        """One row per store file, with its binary content."""
        return self.table("arquivos")

    @property
    def manifest_lines(self) -> DataFrame:
        """The raw lines of the stores' CSV manifests."""
        return self.table("manifesto")

    def _location(self, name: str) -> Location:
        return (
            self._locations[name]
            if name in self._locations
            else self._default_path(name)
        )

    def _files(self, name: str) -> Mapping[str, str] | None:
        """Return the `spark.read.load` arguments for a path-based Parquet or ORC table, otherwise None."""
        location = self._location(name)
        if isinstance(location, str) and "/" in location:
            return {"format": "parquet", "path": location}
        has_footers = (
            isinstance(location, Mapping)
            and location.get("format") in FORMATS_WITH_FOOTERS
        )
        return location if has_footers and "path" in location else None

    def _default_path(self, name: str) -> str:
        if self._folder is None:
            raise SourceError(f"No location is known for the table {name}.")
        return f"{self._folder}/{name}.parquet"

    def _open(self, location: Location) -> DataFrame:
        if isinstance(location, DataFrame):
            return location
        if isinstance(location, Mapping):
            return self.spark.read.load(**location)
        return (
            self.spark.read.parquet(location)
            if "/" in location
            else self.spark.table(location)
        )
