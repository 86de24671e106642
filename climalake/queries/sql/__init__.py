"""Reference implementations of the queries in DuckDB SQL.

The statements read an archive's tables by name. They favor simplicity over scalability and share no
code with the library, so they serve as both a specification and an independent test oracle.
"""

from __future__ import annotations

import re
from importlib.resources import files

# The CTEs in the views folder, in dependency order: each may reference earlier ones.
_VIEWS = (
    "silver_rows",
    "snapshots",
    "current_days",
    "day_values",
    "month_values",
    "enriched_days",
    "raw_payloads",
    "raw_days",
    "judged_answers",
    "fetched_payloads",
    "silver_after_fetch",
    "city_positions",
    "city_distances",
    "city_neighbours",
)


def _read_sql(path: str) -> str:
    return files(__name__).joinpath(f"{path}.sql").read_text()


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def with_views(query: str) -> str:
    """Build a self-contained statement by prepending the shared views the query depends on as CTEs."""
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql(f'views/{name}')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def build_statement(name: str) -> str:
    return with_views(_read_sql(name))
