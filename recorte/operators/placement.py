"""Detect stored records that are in the wrong batch after the municipality list has changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit

from recorte.frames import rename_conflicting_columns
from recorte.functions.names import cell_path
from recorte.functions.text import sort_and_pipe_join
from recorte.operators.cohort import Cohort

MISSING_CODE_LABEL = "(sem código)"


def flag_misplaced(df: DataFrame, cohort: Cohort) -> DataFrame:
    """Add `misplaced`, true if `cohort` does not assign a record's code to its `lote`. Missing codes match no batch."""
    if "id_municipio" not in df.columns:
        df = df.withColumn("id_municipio", lit(None).cast("string"))
    assigned_df = cohort.with_batch(
        rename_conflicting_columns(df, ["misplaced"]), "misplaced"
    )
    return assigned_df.withColumn(
        "misplaced", ~col("misplaced").eqNullSafe(col("lote"))
    )


def find_misplaced_cells(codes_df: DataFrame, cohort: Cohort) -> DataFrame:
    """List the misplaced codes of each affected cell, given the `id_municipio` per `tipo`, `lote` and `periodo`."""
    by_cell = (
        flag_misplaced(codes_df, cohort)
        .filter("misplaced")
        .groupBy(cell_path().alias("arquivo"), "lote", "periodo")
    )
    misplaced_codes = sort_and_pipe_join(
        collect_set(coalesce("id_municipio", lit(MISSING_CODE_LABEL)))
    )
    return by_cell.agg(misplaced_codes.alias("municipios_fora_do_lote"))
