"""Helpers for comparing query results regardless of row order."""

import datetime
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from recorte.sql import get_query_sql


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC)
    return value


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows in a deterministic order, sorting by floats last since their final digits may differ."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = [tuple(map(_normalize_value, row)) for row in result]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in (None if isinstance(v, float) else v for v in row)
        ]
        return exact_values, [
            f"{value:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for got, want in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(got, want, strict=True)
        ), f"{got} is not {want}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB database over the Parquet tables in `folder`."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(statement).arrow())


def assert_matches_sql(spark, query, folder: str) -> None:
    """Assert that a query returns the same columns and rows as its reference SQL."""
    actual = query(spark, folder)
    expected = run_sql(get_query_sql(query), folder)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
