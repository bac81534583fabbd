"""Data quality checks for location columns. There is no reference table, so the checks rely on internal consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    explode,
    first,
    lit,
    regexp_replace,
    substring,
    when,
)

from recorte.datasets import Dataset
from recorte.frames import all_not_null
from recorte.functions.codes import (
    MUNICIPALITY_DIGITS,
    is_municipality_code,
    municipality_code,
)
from recorte.functions.text import strip
from recorte.workspace import materialize


def rows_by_place(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows (`linhas`) per `tipo`, `id_municipio` and `sigla_uf`, including rows without a period."""
    location_cols = [municipality_code(records).alias("id_municipio"), "sigla_uf"]
    return records.groupBy(lit(dataset.tipo).alias("tipo"), *location_cols).agg(
        count("*").alias("linhas")
    )


def find_recoverable_codes(location_counts: DataFrame) -> DataFrame:
    """Return each malformed code with its row count and, if recoverable, its `damage` type and `proper_code`.

    Rows with a malformed code are excluded from every extract. A code is recoverable if, after trimming, it matches a
    valid code in the sources either exactly, without the last digit, or without leading zeros. If it matches several
    valid codes, no correction is suggested.
    """
    location_counts = materialize(location_counts)
    code = col("id_municipio")
    malformed_variants = create_map(
        lit("padded"),
        code,
        lit("cut_short"),
        substring(code, 1, MUNICIPALITY_DIGITS - 1),
        lit("lost_zeros"),
        when(code.rlike("^0+[1-9]"), regexp_replace(code, "^0+", "")),
    )
    corrections = (
        location_counts.filter(is_municipality_code(code))
        .select(code)
        .distinct()
        .select(code, explode(malformed_variants).alias("damage", "form"))
        .groupBy("form")
        .agg(
            count("*").alias("fits"),
            F.min("damage").alias("damage"),
            F.min(code).alias("proper_code"),
        )
        .filter(col("fits") == 1)
    )
    return (
        location_counts.filter(~is_municipality_code(code))
        .groupBy("tipo", "id_municipio")
        .agg(F.sum("linhas").alias("linhas"))
        .join(corrections, strip(code) == col("form"), "left")
        .select("tipo", "id_municipio", "linhas", "damage", "proper_code")
    )


def find_state_conflicts(location_counts: DataFrame) -> DataFrame:
    """Return row counts per dataset for valid municipality codes listed under a state other than their `home_state`.

    `home_state` is the municipality's most frequent state across all sources, with ties broken alphabetically.
    Conflicting rows make state totals inconsistent with municipality totals.
    """
    state_row_count = F.sum("linhas").over(
        Window.partitionBy("id_municipio", "sigla_uf")
    )
    frequency_window = Window.partitionBy("id_municipio").orderBy(
        desc("in_state"), "sigla_uf"
    )
    return (
        location_counts.filter(
            is_municipality_code("id_municipio") & all_not_null("sigla_uf")
        )
        .repartition("id_municipio")
        .withColumn("in_state", state_row_count)
        .withColumn("home_state", first("sigla_uf").over(frequency_window))
        .filter(col("sigla_uf") != col("home_state"))
        .select("tipo", "id_municipio", "sigla_uf", "home_state", "linhas")
    )
