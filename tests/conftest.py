import os
from pathlib import Path

import pytest

from recorte import workspace
from recorte.operators import skew
from recorte.session import build_session
from tests.tables import write_tables, inject_dirty_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC time zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_tables(tables, tmp_path_factory) -> str:
    return inject_dirty_data(Path(tables), tmp_path_factory.mktemp("rough"))


@pytest.fixture
def lake(spark, tmp_path_factory):
    """Return a factory that writes rows as tables and returns the `(spark, folder)` arguments for a query."""
    return lambda **rows_by_table: (
        spark,
        write_tables(tmp_path_factory.mktemp("lake"), **rows_by_table),
    )


@pytest.fixture
def session_option(spark):
    """Yield a setter for Spark session options, and restore the original values after the test."""
    original_values = {}

    def set_option(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in reversed(original_values.items()):
        spark.conf.set(name, value)


@pytest.fixture
def small_tasks(session_option, monkeypatch):
    """Lower the thresholds so that a few thousand rows are too many to broadcast or to process in one task."""
    session_option("spark.sql.autoBroadcastJoinThreshold", -1)
    session_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_TASK", 100)
