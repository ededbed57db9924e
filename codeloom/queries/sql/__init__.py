"""DuckDB reference implementations of the queries, one file each, favouring clarity over speed.

They read the exported tables as views of the same names. Shared subqueries are defined
in ``views/``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def restated_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(
        entry.name[:-4]
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def build_query_sql(name: str) -> str:
    """Build a self-contained statement for a query, including the shared views it uses as CTEs."""
    body = (_SQL_FOLDER / f"{name}.sql").read_text()
    ctes = ",\n".join(
        f"{view} AS (\n{sql})" for view, sql in _find_referenced_views(body).items()
    )
    return f"WITH {ctes}\nFROM (\n{body})" if ctes else body


def _find_referenced_views(sql: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        view_file = _SQL_FOLDER / "views" / f"{name}.sql"
        if view_file.is_file():
            views |= _find_referenced_views(view_file.read_text()) | {
                name: view_file.read_text()
            }
    return views
