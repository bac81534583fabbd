"""Resolve and validate the municipality lists and settings of many stores.

Each store's list is a single array column, so none of these operations requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from recorte.functions.codes import is_municipality_code
from recorte.functions.text import strip
from recorte.operators.cohort import batch_number, normalize_codes
from recorte.settings import DEFAULT_BATCH_SIZE, CoverageMode


def resolve_settings(stores: DataFrame) -> DataFrame:
    """Add each store's `cohort`, `batch_size` and `mode` with defaults applied, plus `problems` and `lotes`.

    `problems` lists the validation errors. `lotes` is the number of batches, or null if the store has any errors.
    """
    # Exploding a single-element array stops the optimizer from inlining the normalization into every dependent filter.
    normalized = stores.withColumn(
        "cohort", explode(array(normalize_codes(col("lista_municipios"))))
    )
    resolved = normalized.withColumns(
        {
            "batch_size": coalesce("lote_tamanho", lit(DEFAULT_BATCH_SIZE)),
            "mode": coalesce(
                lower(strip("validacao_municipios")), lit(CoverageMode.WARNING.value)
            ),
        }
    ).withColumn("problems", _validation_errors())
    batch_count = batch_number(size("cohort"), col("batch_size"))
    return resolved.withColumn("lotes", when(size("problems") == 0, batch_count))


def _validation_errors() -> Column:
    def make_error(name: str, value: Column) -> Column:
        return struct(lit(name).alias("problem"), value.cast("string").alias("value"))

    is_valid_mode = col("mode").isin([mode.value for mode in CoverageMode])
    settings_errors = array(
        when(size("cohort") == 0, make_error("empty_cohort", lit(""))),
        when(~is_valid_mode, make_error("bad_mode", col("validacao_municipios"))),
        when(col("batch_size") < 1, make_error("bad_batch_size", col("batch_size"))),
    )
    invalid_codes = F.filter("cohort", lambda code: ~is_municipality_code(code))
    return concat(
        array_compact(settings_errors),
        transform(invalid_codes, lambda code: make_error("bad_code", code)),
    )


def find_settings_errors(stores: DataFrame) -> DataFrame:
    """Return the errors that would prevent a job from starting, one row per store, `problem` and invalid `value`."""
    return resolve_settings(stores).select("id_acervo", inline("problems"))


def get_valid_stores(stores: DataFrame) -> DataFrame:
    """Return the resolved settings of the stores with no validation errors."""
    return resolve_settings(stores).filter(size("problems") == 0)


def explode_store_members(resolved: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per store and cohort code, with its `position`, `lote` and the store's `extra_columns`."""
    codes = resolved.filter(col("batch_size") >= 1).select(
        "*", posexplode("cohort").alias("index", "id_municipio")
    )
    position = col("index") + 1
    batch = batch_number(position, col("batch_size"))
    return codes.select(
        "id_acervo",
        "id_municipio",
        position.alias("position"),
        batch.alias("lote"),
        *extra_columns
    )
