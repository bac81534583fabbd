"""Source data profiling to detect unroutable rows, empty or recoded columns, and duplicate loads."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    TimestampType,
)

from recorte.datasets import DATASETS, Dataset
from recorte.frames import (
    column,
    unique_column_name,
    hashable_columns,
    rename_conflicting_columns,
    sum_where,
    union_all,
)
from recorte.functions.codes import is_municipality_code, municipality_code
from recorte.functions.text import strip
from recorte.operators.bloom import BloomFilter
from recorte.sinks.versioned import VersionedTable
from recorte.sources.tables import Sources
from recorte.workspace import run_concurrently, materialize

ROUTABLE = "routable"


def _with_period_label(summary: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace the period columns of `summary` with leading `tipo` and `periodo` columns."""
    other_cols = [name for name in summary.columns if name not in dataset.grain.columns]
    return summary.select(
        lit(dataset.tipo).alias("tipo"),
        dataset.grain.label().alias("periodo"),
        *other_cols,
    )


def with_routing_reason(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add `reason`: `no_period`, `no_code` or `bad_code` if a row cannot be routed to an extract, else `routable`."""
    code = municipality_code(records)
    reason = (
        when(~dataset.grain.is_known(), "no_period")
        .when(code.isNull(), "no_code")
        .when(~is_municipality_code(code), "bad_code")
        .otherwise(ROUTABLE)
    )
    return rename_conflicting_columns(records, ["reason"]).withColumn("reason", reason)


def quarantine_unroutable(sources: Sources, output_path: str) -> DataFrame:
    """Overwrite `<output_path>/<tipo>` with each source's unroutable rows and return row count and share per reason."""

    def write_quarantine(dataset: Dataset) -> None:
        unroutable = with_routing_reason(sources.records(dataset), dataset).filter(
            col("reason") != ROUTABLE
        )
        VersionedTable(
            sources.spark, f"{output_path}/{dataset.tipo}", partition_by=["reason"]
        ).replace(unroutable)

    def select_reasons(records: DataFrame, dataset: Dataset) -> DataFrame:
        return with_routing_reason(records, dataset).select(
            lit(dataset.tipo).alias("tipo"), "reason"
        )

    run_concurrently(
        sources.spark, [partial(write_quarantine, dataset) for dataset in DATASETS]
    )
    counts = (
        sources.each(select_reasons)
        .groupBy("tipo", "reason")
        .agg(count("*").alias("linhas"))
    )
    return counts.withColumn(
        "share", col("linhas") / F.sum("linhas").over(Window.partitionBy("tipo"))
    )


def _to_typed_value(index: int, field: StructField) -> Column:
    """Store a value in one of three typed struct fields, so all columns share a schema without stringifying numbers."""
    value = column(field.name)
    data_type = field.dataType
    typed_cols = {
        "text": lit(None).cast("string"),
        "whole": lit(None).cast("long"),
        "real": lit(None).cast("double"),
    }
    if isinstance(data_type, IntegralType):
        typed_cols["whole"] = value.cast("long")
    elif isinstance(data_type, DateType):
        typed_cols["whole"] = unix_date(value).cast("long")
    elif isinstance(data_type, TimestampType):
        typed_cols["whole"] = unix_micros(value)
    elif isinstance(data_type, DoubleType | FloatType):
        typed_cols["real"] = value.cast("double")
    elif isinstance(data_type, AtomicType | NullType):
        typed_cols["text"] = value.cast("string")
    else:
        typed_cols["text"] = to_json(value)
    return struct(
        lit(index).alias("index"),
        *(expr.alias(name) for name, expr in typed_cols.items()),
    )


def column_profile(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute row, null, blank string and exact distinct counts per period and column in a single scan.

    Values are partially aggregated before the shuffle, so low-cardinality columns add very little cost.
    """
    period_cols = dataset.grain.columns
    fields = [field for field in records.schema if field.name not in period_cols]
    unpivoted = records.filter(dataset.grain.is_known()).select(
        *period_cols,
        inline(
            array(
                *(_to_typed_value(index, field) for index, field in enumerate(fields))
            )
        ),
    )
    is_null = col("text").isNull() & col("whole").isNull() & col("real").isNull()
    is_string = col("index").isin(
        [i for i, field in enumerate(fields) if isinstance(field.dataType, StringType)]
    )
    profile = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(
            *period_cols,
            lit([field.name for field in fields])[col("index")].alias("column_name"),
        )
        .agg(
            F.sum("count").alias("linhas"),
            sum_where(is_null, "count").alias("nulls"),
            sum_where(is_string & (strip("text") == ""), "count").alias("blanks"),
            count_if(~is_null).alias("distinct_values"),
        )
    )
    return _with_period_label(profile, dataset)


def repeated_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Count total rows, distinct rows, distinct rows with duplicates, and the maximum copies of a row per period.

    A row with a unique hash has no duplicates, so for most rows only the hash is shuffled. Rows that pass a Bloom
    filter of the duplicate hashes are compared on all columns, so hash collisions do not affect the results.
    """
    period_cols = dataset.grain.columns
    hash_col = unique_column_name("digest", records.columns)
    copies_col = unique_column_name("copies", records.columns)
    hashed = records.filter(dataset.grain.is_known()).withColumn(
        hash_col, xxhash64(*hashable_columns(records))
    )
    # Aggregate the unique hashes into a single row per period, with a null hash.
    hash_counts = materialize(
        hashed.groupBy(*period_cols, hash_col)
        .count()
        .groupBy(*period_cols, when(col("count") > 1, col(hash_col)).alias(hash_col))
        .agg(F.sum("count").alias("linhas"))
    )
    duplicate_hashes = hash_counts.filter(col(hash_col).isNotNull())
    duplicates = (
        BloomFilter(duplicate_hashes, [hash_col], duplicate_hashes.count())
        .reduce(hashed)
        .groupBy(*map(column, records.columns))
        .agg(count("*").alias(copies_col))
        .filter(col(copies_col) > 1)
    )
    summary = (
        union_all(
            [hash_counts.drop(hash_col), duplicates.select(*period_cols, copies_col)]
        )
        .groupBy(*period_cols)
        .agg(
            F.sum("linhas").alias("linhas"),
            (F.sum("linhas") - coalesce(F.sum(col(copies_col) - 1), lit(0))).alias(
                "distinct_rows"
            ),
            count(copies_col).alias("repeated_rows"),
            coalesce(F.max(copies_col), lit(1)).alias("max_copies"),
        )
    )
    return _with_period_label(summary, dataset)
