"""DuckDB reference queries that compute each job's expected output from the raw tables with default settings.

The queries favour readability over performance, and the tests compare job output against them. A first-line directive
such as ``-- with: a, b = c`` includes ``steps/a.sql`` as CTE ``a`` and ``steps/c.sql`` as CTE ``b``. A job's own query
can also be included as a CTE.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).parent
_WITH_DIRECTIVE = "-- with:"


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a job's reference query, including the CTEs it depends on."""
    return with_ctes(_read_sql_file(name))


def with_ctes(query: str) -> str:
    """Prepend the CTEs listed in the query's ``-- with:`` directive, if it has one."""
    ctes: dict[str, str] = {}
    body = _resolve_ctes(query, ctes)
    cte_definitions = ",\n".join(
        f"{alias} AS (\n{cte_body})" for alias, cte_body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if ctes else body


def _read_sql_file(name: str) -> str:
    return (_FOLDER / ("" if name in names() else "steps") / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _resolve_ctes(query: str, ctes: dict[str, str]) -> str:
    """Return the query body, recursively adding its CTEs to ``ctes`` in dependency order."""
    if not query.startswith(_WITH_DIRECTIVE):
        return query
    dependencies, _, body = query.removeprefix(_WITH_DIRECTIVE).partition("\n")
    for dependency in dependencies.split(","):
        alias, _, source = (part.strip() for part in dependency.partition("="))
        if alias not in ctes:
            ctes[alias] = _resolve_ctes(_read_sql_file(source or alias), ctes)
    return body
