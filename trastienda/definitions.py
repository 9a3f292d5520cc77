"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition is a file in the ``sql`` folder next to the query's code. They favour readability over performance,
and the tests validate the Spark jobs against them. A file can reference other files as tables by declaring them as
dependencies in a ``-- Uses: a, b`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def list_definitions() -> list[str]:
    return list(_files())


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the dataset's tables, with dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
