"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

Each `<query>.sql` reads the input tables by name. It may also reference views in the `views`
directory, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of queries that have a reference SQL file."""
    return sorted(
        path.name[:-4] for path in _FOLDER.iterdir() if path.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load the named query as a self-contained SQL statement."""
    return with_views((_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def with_views(query: str) -> str:
    """Prepend the views that `query` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Recursively collect the views referenced by `sql`, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        path = _FOLDER / "views" / f"{name}.sql"
        if path.is_file():
            view_sql = path.read_text(encoding="utf-8")
            views |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return views
