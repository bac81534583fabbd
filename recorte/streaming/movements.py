"""Streaming jobs over monthly employment movements, including late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    nullif,
    pmod,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from recorte.datasets import MOVEMENTS
from recorte.errors import StoreError
from recorte.frames import create_empty_df, all_not_null, sum_where
from recorte.functions.codes import (
    division,
    is_admission,
    is_separation,
    net_jobs,
    is_admission_or_separation,
)
from recorte.functions.periods import MONTHS, is_calendar_month, utc_month_number
from recorte.operators.cells import find_stale_cells
from recorte.operators.cohort import Cohort
from recorte.operators.slices import assign_cells, tag_regime
from recorte.sinks.store import Store
from recorte.streaming.job import StreamingAggregation, StreamJob

SESSION_GAP_MICROSECONDS = 60 * 60 * 1_000_000


class MovementExtract(StreamJob):
    """Tags the cohort's movements with their regime and appends them to the matching (month, batch) cell.

    The output folder is a regular `Store`: it can be read, validated, refreshed and exported between micro-batches.
    """

    def __init__(self, movements_df: DataFrame, folder: str, cohort: Cohort):
        super().__init__(movements_df, folder)
        self.cohort = cohort.require_valid()
        self.cells = Store(movements_df.sparkSession, folder)
        self.table = self.cells.log

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return assign_cells(tag_regime(stream_df), MOVEMENTS, self.cohort)

    def start(self, **trigger_args) -> StreamingQuery:
        self.cells.adopt(MOVEMENTS, self.cohort)
        if not find_stale_cells(
            self.cells.cells().filter(col("tipo") == MOVEMENTS.tipo), self.cohort
        ).isEmpty():
            raise StoreError(
                f"{self.folder} holds the batches of another list; run the extract on it first."
            )
        return super().start(**trigger_args)

    def store(self, rows: DataFrame, delivery: int) -> None:
        self.cells.append(MOVEMENTS, rows, self.cohort, delivery)

    def result(self) -> DataFrame:
        if self.cells.has_entries(MOVEMENTS):
            return self.cells.read(MOVEMENTS)
        return create_empty_df(self.cells.spark, self.transform(self.arrivals).schema)

    def freshness(self) -> DataFrame:
        """Return the stored row count and latest source load time for each month and municipality."""
        grouped = self.result().groupBy("periodo", "id_municipio", "lote")
        return grouped.agg(
            count("*").alias("linhas"), F.max("carregado_em").alias("last_loaded")
        )


class EmploymentBalance(StreamingAggregation):
    """Monthly admissions, separations and net jobs by state and division, with and without late declarations."""

    key = ["ano", "mes", "sigla_uf", "division"]
    partition_by = ["ano"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_on_time = ~col("indicador_fora_prazo").eqNullSafe(1)
        return (
            stream_df.filter(
                all_not_null("sigla_uf")
                & is_calendar_month()
                & is_admission_or_separation()
            )
            .withColumn(
                "division", coalesce(division("cnae_2_subclasse"), lit("unknown"))
            )
            .groupBy(*self.key)
            .agg(
                count_if(is_admission()).alias("admissions"),
                count_if(is_separation()).alias("separations"),
                net_jobs().alias("net"),
                sum_where(is_on_time, "saldo_movimentacao").alias("net_on_time"),
            )
        )


class LoadSessions(StreamingAggregation):
    """Sessionizes each state's rows by load time with a one-hour gap, tracking the months each session covers.

    Rows loaded in the same clock hour always share a session, so the stream only aggregates by state, hour and month,
    and sessions are built from those totals on read. Unlike a session window, this pre-aggregates a large state's rows
    before the shuffle, includes the session that is still open, and does not depend on arrival order.
    """

    key = ["sigla_uf", "hour", "month"]
    partition_by = ["load_year"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        loaded_at_micros = unix_micros("carregado_em")
        hour = loaded_at_micros - pmod(loaded_at_micros, lit(SESSION_GAP_MICROSECONDS))
        return (
            stream_df.filter(all_not_null("sigla_uf", "carregado_em"))
            .groupBy(
                "sigla_uf",
                hour.alias("hour"),
                coalesce(MONTHS.label(), lit("")).alias("month"),
            )
            .agg(
                F.min("carregado_em").alias("first"),
                F.max("carregado_em").alias("last"),
                count("*").alias("linhas"),
            )
            .withColumn("load_year", floor(utc_month_number("first") / 12))
        )

    def result(self) -> DataFrame:
        """Return one row per session, with `wave_start`, `wave_end`, `linhas`, `oldest_month` and `newest_month`."""
        state_window = Window.partitionBy("sigla_uf").orderBy("hour")
        earlier_hours = state_window.rangeBetween(Window.unboundedPreceding, -1)
        current_hour = state_window.rangeBetween(Window.currentRow, Window.currentRow)
        gap = unix_micros(F.min("first").over(current_hour)) - unix_micros(
            F.max("last").over(earlier_hours)
        )
        month = nullif("month", lit(""))
        return (
            self.table.read()
            .withColumn("pause", gap)
            .withColumn(
                "wave",
                count_if(col("pause") > SESSION_GAP_MICROSECONDS).over(state_window),
            )
            .groupBy("sigla_uf", "wave")
            .agg(
                F.min("first").alias("wave_start"),
                F.max("last").alias("wave_end"),
                F.sum("linhas").alias("linhas"),
                F.min(month).alias("oldest_month"),
                F.max(month).alias("newest_month"),
            )
            .drop("wave")
        )
