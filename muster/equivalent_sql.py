"""Reference SQL that specifies each job's expected output.

The ``sql`` folder next to a job's module contains a DuckDB query named after the job, written for clarity
rather than scale. It documents the business rules, and tests compare the job's output against it. A query
can reference another query as a table by declaring it in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_queries() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the query and its transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_queries()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *[
                    query_name
                    for dep in direct_deps
                    for query_name in _resolve_dependencies(dep)
                ],
                name,
            ]
        )
    )


def has_equivalent_sql(name: str) -> bool:
    """Return whether a query with the given name exists."""
    return name in _load_queries()


def build_equivalent_sql(name: str) -> str:
    """Build a single statement that reads only the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{query_name} AS (\n{_load_queries()[query_name]})"
        for query_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
