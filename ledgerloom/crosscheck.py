"""DuckDB reference SQL for cross-checking query results on small datasets.

Each package stores its statements in ``sql/``. They favour clarity over scalability and read views
named after the input tables. A directive such as ``-- uses: silver, pairs AS p`` declares
dependencies on other statements, which are prepended as common table expressions (CTEs). A
dependency in parentheses has its own dependencies scoped locally, so it can read different
versions of the same tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_sql(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _load_statements()


def crosscheck_sql(name: str) -> str:
    """Return the named SQL statement with its dependencies expanded."""
    return expand_sql(_load_statements()[name])


def expand_sql(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in statement.splitlines():
        for entry in (
            line.removeprefix(_USES_DIRECTIVE).split(",")
            if line.startswith(_USES_DIRECTIVE)
            else []
        ):
            name, _, alias = entry.strip().partition(" AS ")
            if name.startswith("("):
                dependencies[alias or name[1:-1]] = crosscheck_sql(name[1:-1])
            else:
                sql = _load_statements()[name]
                dependencies |= _resolve_dependencies(sql) | {alias or name: sql}
    return dependencies
