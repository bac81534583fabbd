import pytest

from recorte import workspace
from recorte.operators import skew


@pytest.fixture
def as_if_large(monkeypatch, session_option):
    """Force large-table query plans on small inputs by disabling broadcasts and lowering the hot key threshold."""
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_TASK", 10)
    session_option("spark.sql.autoBroadcastJoinThreshold", "-1")
