"""Streaming jobs over registry snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    when,
)

from recorte.frames import all_not_null
from recorte.operators.cohort import Cohort
from recorte.operators.enrichment import enrich
from recorte.streaming.job import StreamJob

LAST_SEEN = "last_seen"


class RegistryEnrichment(StreamJob):
    """Enriches the cohort's establishments with company and tax attributes, and stores them partitioned by snapshot.

    A plain stream-static join would scan every company snapshot for each micro-batch. This job reads only the
    snapshots and companies present in the micro-batch.
    """

    partition_by = ["data"]
    rebalance = False

    def __init__(
        self,
        establishments_df: DataFrame,
        folder: str,
        cohort: Cohort,
        companies: DataFrame,
        tax_regimes: DataFrame,
    ):
        super().__init__(establishments_df, folder)
        self.cohort = cohort.require_valid()
        self.companies = companies
        self.tax_regimes = tax_regimes

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.cohort.restrict(stream_df.filter(all_not_null("data")))

    def store(self, rows: DataFrame, delivery: int) -> None:
        self.table.append(enrich(rows, self.companies, self.tax_regimes), delivery)

    def composition(self) -> DataFrame:
        """Count stored rows and distinct establishments by snapshot, municipality, company size and tax option."""
        grouped = self.result().groupBy(
            "data", "id_municipio", "porte", "opcao_simples"
        )
        return grouped.agg(
            count("*").alias("linhas"), count_distinct("cnpj").alias("establishments")
        )


class StatusChanges(StreamJob):
    """Emits a change event when an establishment's status in a snapshot differs from its last known status.

    Each micro-batch must contain complete snapshots, newer than those already processed. If an establishment has
    several rows in a snapshot, the maximum status is used. The latest record per establishment is too much state for
    executor memory, so it is stored in one table partition, overwritten in the same commit that adds the new events.
    """

    partition_by = ["part"]
    rebalance = False

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = ["cnpj", "data", "situacao_cadastral"]
        return (
            stream_df.filter(all_not_null(*columns))
            .select(*columns)
            .toDF("cnpj", "data", "new_status")
        )

    def store(self, rows: DataFrame, delivery: int) -> None:
        if self.table.latest().folders:
            rows = rows.unionByName(
                self.table.read().filter(col("part") == LAST_SEEN).select(*rows.columns)
            )
        cnpj_window = Window.partitionBy("cnpj").orderBy("data")
        is_changed = col("old_status") != col("new_status")
        partitions = array(
            when(col("is_last"), LAST_SEEN), when(is_changed, f"events_{delivery}")
        )
        history_df = (
            rows.groupBy("cnpj", "data")
            .agg(F.max("new_status").alias("new_status"))
            .select(
                "cnpj",
                "data",
                lag("data").over(cnpj_window).alias("previous_data"),
                lag("new_status").over(cnpj_window).alias("old_status"),
                "new_status",
                lead("data").over(cnpj_window).isNull().alias("is_last"),
            )
        )
        output_df = (
            history_df.withColumn("part", explode(partitions))
            .filter(all_not_null("part"))
            .drop("is_last")
        )
        self.table.replace_partitions(output_df, delivery)

    def result(self) -> DataFrame:
        """Return all change events so far, with `cnpj`, `data`, `previous_data`, `old_status` and `new_status`."""
        return self.table.read().filter(col("part") != LAST_SEEN).drop("part")
