"""Helpers for building and combining DataFrames."""

import functools
import operator
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.types import StructType

from recorte.errors import SourceError


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_hashable_type(dtype: str) -> bool:
    """Return whether Spark can hash a type given as a `dtypes` string. Types containing a map or variant cannot be."""
    return "map<" not in dtype and "variant" not in dtype


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns that Spark's hash functions support."""
    return [column(name) for name, dtype in df.dtypes if is_hashable_type(dtype)]


def create_local_df(spark: SparkSession, schema: str, **columns: Sequence) -> DataFrame:
    """Create a small parameter DataFrame. Using Arrow embeds it in the plan, so the optimizer knows its size."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()}), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> DataFrame:
    """Return `df` unchanged, or raise `SourceError` listing the missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SourceError(f"{source_name} lacks the column {', '.join(missing)}.")
    return df


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append `_origem` to `name` until it no longer collides with `existing_names`, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_origem"
    return name


def rename_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns of `df` that would be overwritten by adding the columns in `names`."""
    conflicts = [name for name in df.columns if name.lower() in names]
    return (
        df.withColumnsRenamed(
            {name: unique_column_name(name, df.columns) for name in conflicts}
        )
        if conflicts
        else df
    )


def all_not_null(*names: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return functools.reduce(operator.and_, (col(name).isNotNull() for name in names))


def hash_join_condition(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Build an equality condition for two keys of the same types that uses their 64-bit hash as the join key.

    A broadcast join is faster on a long than on strings. The original keys are also compared to rule out hash
    collisions, using BETWEEN because Spark would turn an equality back into a join key.
    """
    exact_matches = (
        left_key.between(right_key, right_key)
        for left_key, right_key in zip(left, right, strict=True)
    )
    return functools.reduce(
        operator.and_, exact_matches, xxhash64(*left) == xxhash64(*right)
    )


def join_by_hash(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on `join_keys` using `hash_join_condition`, falling back to a regular join if the key types differ."""
    if df.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        return df.join(lookup, list(join_keys))
    lookup_aliases = {
        name: unique_column_name(f"_{name}", [*df.columns, *lookup.columns])
        for name in join_keys
    }
    is_match = hash_join_condition(
        [*map(column, join_keys)], [*map(column, lookup_aliases.values())]
    )
    return df.join(lookup.withColumnsRenamed(lookup_aliases), is_match).drop(
        *lookup_aliases.values()
    )


def sum_where(condition: Column, name: str) -> Column:
    """Sum a column over the rows that match `condition`, returning 0 if none match."""
    return F.sum(when(condition, col(name)).otherwise(0))


def filter_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    """Keep the rows with the maximum `period_col`. The maximum is collected first to allow predicate pushdown."""
    latest = df.agg(F.max(period_col).cast("string")).first()[0]
    return df.filter(
        col(period_col) == lit(latest).cast(df.schema[period_col].dataType)
    )
