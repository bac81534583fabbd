"""Check each query that has a reference SQL file against DuckDB's result for that SQL, using edge-case data."""

import importlib
from pathlib import Path

import pytest

import recorte
from tests.comparison import assert_matches_sql

PACKAGES = [
    "jobs",
    "labour",
    "models",
    "operators",
    "plans",
    "quality",
    "registry",
    "stores",
]
SQL_FILES = sorted(
    path
    for name in PACKAGES
    for path in Path(recorte.__file__).parent.glob(f"{name}/sql/*.sql")
)


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, rough_tables, statement):
    queries = importlib.import_module(f"recorte.{statement.parent.parent.name}.queries")
    assert_matches_sql(spark, getattr(queries, statement.stem), rough_tables)
