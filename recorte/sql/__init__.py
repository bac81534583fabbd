"""Reference implementations in plain DuckDB SQL for testing the Spark jobs, written for clarity rather than scale.

Each query's SQL is stored next to its module, in `sql/<function name>.sql`. A `{{name}}` placeholder expands to the
shared subquery in this folder's `name.sql`. The tables must be registered as views under their own names.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent


def _expand_includes(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_includes(_read_sql_file(SHARED_SQL_DIR / f'{match[1]}.sql'))})",
        sql,
    )


def _read_sql_file(path: Path) -> str:
    return path.read_text(encoding="utf-8")


def get_query_sql(query: Callable) -> str | None:
    """Return the self-contained SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(_read_sql_file(path)) if path.exists() else None
