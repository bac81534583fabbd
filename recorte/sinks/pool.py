"""A deduplicated record pool shared by a fleet of stores, whose cells are views over it.

    _pool/<edition>.json
    <run>/registros/<tipo>/periodo=<label>/part-*.snappy.parquet
    <run>/{celulas,pecas,arquivos,problemas}/

A slice (logged in `PIECES`) is one municipality's records for a dataset and period. It is stored once, no matter how
many stores reference it. A cell is logged with its municipality codes and resolves to their slices as of the run that
wrote it, so overwriting one store's cells does not affect other stores. A run's records and logs are committed atomically.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, max_by, struct
from pyspark.sql.types import StructType

from recorte.datasets import Dataset
from recorte.errors import StoreError
from recorte.frames import column, create_empty_df
from recorte.functions.codes import municipality_code
from recorte.functions.exact import union_lossless
from recorte.operators.cohort import Cohort
from recorte.operators.skew import join_materialized
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import write_clustered, write_parquet
from recorte.sinks.store import RUN_COLUMN, is_data_file
from recorte.sources.files import inspect_files, list_files
from recorte.workspace import materialize

CELLS = "celulas"
PIECES = "pecas"
FILES = "arquivos"
PROBLEMS = "problemas"
LOG_SCHEMAS = {
    CELLS: """id_acervo long, tipo string, lote int, periodo string, timestamp_utc timestamp, linhas long,
        municipios_faltantes string, municipios array<string>""",
    PIECES: "tipo string, periodo string, id_municipio string, linhas long",
    FILES: "arquivo string, tamanho_bytes long, linhas long, sha256 string",
    PROBLEMS: "id_acervo long, problem string, value string",
}
FLEET_CELL_KEY = ["id_acervo", "tipo", "lote", "periodo"]
SLICE_KEY = ["tipo", "periodo", "id_municipio"]


class Pool:
    """The record pool at `root`, which need not exist yet. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.editions = EditionStore(spark, root, "pool")

    def runs(self) -> dict[str, dict]:
        """Return the committed runs, oldest first, each mapped to its record schemas by `tipo`."""
        return self.editions.description() if self.editions.latest() else {}

    def log(self, name: str) -> DataFrame:
        """Read one of the logs in `LOG_SCHEMAS` across all runs, with each entry tagged by its run."""
        schema = f"{LOG_SCHEMAS[name]}, {RUN_COLUMN} string"
        paths = [f"{self.editions.root}/{run}/{name}" for run in self.runs()]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def cells(self) -> DataFrame:
        """Return the latest log entry for each cell of every store."""
        return get_latest_entries(self.log(CELLS), FLEET_CELL_KEY)

    def read(
        self,
        store_id: int,
        dataset: Dataset,
        batch: int | None = None,
        period: str | None = None,
    ) -> DataFrame:
        """Read a store's records for a dataset, optionally filtered by `batch` or `period`, with `lote` and `periodo` last."""
        schemas = {
            run: run_schemas[dataset.tipo]
            for run, run_schemas in self.runs().items()
            if dataset.tipo in run_schemas
        }
        if not schemas:
            raise StoreError(
                f"{self.editions.root} holds no extract of {dataset.title}."
            )
        cells_df = self.cells()
        for name, value in zip(
            FLEET_CELL_KEY, (store_id, dataset.tipo, batch, period), strict=True
        ):
            cells_df = (
                cells_df if value is None else cells_df.filter(col(name) == value)
            )
        cell_codes_df = cells_df.withColumnRenamed(RUN_COLUMN, "logged").withColumn(
            "id_municipio", explode("municipios")
        )
        as_of_df = (
            self.log(PIECES)
            .join(cell_codes_df.drop("linhas"), SLICE_KEY)
            .filter(col(RUN_COLUMN) <= col("logged"))
        )
        slices_df = materialize(
            get_latest_entries(as_of_df, [*SLICE_KEY, "lote"])
            .filter("linhas > 0")
            .select(*SLICE_KEY, "lote", RUN_COLUMN)
        )

        run_dfs = []
        for run, periods, codes in (
            slices_df.groupBy(RUN_COLUMN)
            .agg(*map(collect_set, SLICE_KEY[1:]))
            .collect()
        ):
            folder = _get_records_folder(self.editions.root, run, dataset)
            reader = self.spark.read.schema(StructType.fromJson(schemas[run])).option(
                "basePath", folder
            )
            stored_df = reader.parquet(
                *(f"{folder}/periodo={label}" for label in periods)
            )
            run_slices_df = slices_df.filter(col(RUN_COLUMN) == run).drop(
                "tipo", RUN_COLUMN
            )
            run_dfs.append(
                filter_by_slices(
                    Cohort.from_codes(self.spark, codes).restrict(stored_df),
                    run_slices_df,
                )
            )
        empty_df = create_empty_df(
            self.spark,
            StructType.fromJson(schemas[max(schemas)]).add("lote", "integer"),
        )
        records_df = union_lossless(run_dfs or [empty_df])
        return records_df.select(
            *map(column, records_df.drop("lote", "periodo").columns), "lote", "periodo"
        )


class PoolRun:
    """An in-progress run. Its writes are not visible in the `pool` until `commit` is called."""

    def __init__(self, pool: Pool):
        self._pool = pool
        self._number, self.name = pool.editions.draft()
        self._earlier, self._schemas = pool.runs(), {}

    def write_records(self, dataset: Dataset, records_df: DataFrame) -> DataFrame:
        """Write a dataset's new slices, partitioned by `periodo` and sorted by municipality code, and read them back."""
        folder = _get_records_folder(self._pool.editions.root, self.name, dataset)
        write_clustered(
            records_df,
            folder,
            ["periodo"],
            "id_municipio",
            municipality_code(records_df),
        )
        stored_df = self._pool.spark.read.schema(records_df.schema).parquet(folder)
        self._schemas[dataset.tipo] = stored_df.schema.jsonValue()
        return stored_df

    def commit(self, logs: Mapping[str, DataFrame]) -> None:
        """Write `logs` and a log of the data files with their checksums, then publish the run."""
        spark = self._pool.spark
        root = self._pool.editions.root
        files_df = list_files(
            spark, root, [f"{self.name}/registros"], fan_out=2
        ).filter(is_data_file(col("arquivo")))
        for name, log_df in {**logs, FILES: inspect_files(files_df, root)}.items():
            typed_columns = (
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(LOG_SCHEMAS[name])
            )
            write_parquet(
                log_df.select(*typed_columns, lit(self.name).alias(RUN_COLUMN)),
                f"{root}/{self.name}/{name}",
            )
        self._pool.editions.publish(
            self._number, self._earlier | {self.name: self._schemas}
        )


def get_latest_entries(log_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate `log_df` on `key_columns`, keeping the entry from the latest run."""
    value_struct = struct(*log_df.drop(*key_columns).columns)
    return (
        log_df.groupBy(*key_columns)
        .agg(max_by(value_struct, RUN_COLUMN).alias("latest"))
        .select(*key_columns, "latest.*")
    )


def filter_by_slices(records_df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Keep records matching the materialized `slices_df` on `periodo` and municipality code, adding its other columns."""
    keyed_df = records_df.withColumn("_code", municipality_code(records_df))
    joined_df = join_materialized(
        keyed_df,
        slices_df.withColumnRenamed("id_municipio", "_code"),
        ["periodo", "_code"],
    )
    return joined_df.drop("_code")


def _get_records_folder(root: str, run: str, dataset: Dataset) -> str:
    return f"{root}/{run}/registros/{dataset.tipo}"
