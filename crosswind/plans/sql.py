"""DuckDB SQL equivalents of the queries, used to verify results and run local previews.

A SQL file can reference other files as tables by declaring them on its first line: ``-- uses: a, b``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent. Queries over archives, estimates and fitted models do not."""
    return name in _load_sql_files()


def get_sql(name: str) -> str:
    """Return the named query as a self-contained SQL statement over the input tables."""
    return prepend_dependency_ctes(_load_sql_files()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes), statement)
        if ctes
        else statement
    )


def _resolve_dependencies(statement: str) -> list[str]:
    first_line = statement.partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_load_sql_files()[dep]), dep)
    ]
