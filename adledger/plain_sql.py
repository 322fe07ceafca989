"""Reference SQL for validating query results against a second engine.

Each statement is written in DuckDB's dialect and stored next to its query, in a ``.sql`` file of the
same name. It reads a data folder's tables by name, and the views in ``plans/shared_views.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "plans" / "shared_views.sql"


def plain_sql(query: Callable) -> str | None:
    """Return self-contained SQL for a query with default arguments, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to a SQL statement."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement})"
