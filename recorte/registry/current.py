"""Current-state table holding the latest known record for each establishment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from recorte.frames import all_not_null
from recorte.sinks.versioned import VersionedTable

STATE_COLUMNS = [
    "id_municipio",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "cnae_fiscal_principal",
]
# Deduplication order: all state columns are taken from the row that sorts highest on these columns.
PRECEDENCE_COLUMNS = [
    "last_seen",
    "data_situacao_cadastral",
    "situacao_cadastral",
    "id_municipio",
    "cnae_fiscal_principal",
]


def upsert_establishments(table: VersionedTable, establishments: DataFrame) -> None:
    """Upsert establishments into `table` by `cnpj`, tracking their `first_seen` and `last_seen` dates.

    The merge uses only min and max, so it is idempotent and order-independent, and older data never overwrites newer
    data. Establishments missing from later snapshots are retained. Each snapshot updates nearly every key, so
    partitioning the table has no benefit.
    """
    seen_date_cols = [col("data").alias("first_seen"), col("data").alias("last_seen")]
    table.upsert(
        establishments.filter(all_not_null("cnpj", "data")).select(
            "cnpj", *STATE_COLUMNS, *seen_date_cols
        ),
        _merge_latest_states,
    )


def _merge_latest_states(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("cnpj")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct(*PRECEDENCE_COLUMNS)).alias("latest"),
        )
        .select(
            "cnpj",
            *(f"latest.{name}" for name in STATE_COLUMNS),
            "first_seen",
            "latest.last_seen",
        )
    )
