"""Read the municipality list from a CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from recorte.frames import require_columns


def read_municipality_list(spark: SparkSession, path: str) -> DataFrame:
    """Return `linha` and `id_municipio` from a CSV with a header. Codes stay strings; other columns are ignored."""
    # A multiLine CSV is never split, so the monotonically increasing IDs follow line order.
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    codes_df = (
        require_columns(raw_df, ["id_municipio"], path).select("id_municipio").dropna()
    )
    return codes_df.select(monotonically_increasing_id().alias("linha"), "id_municipio")
