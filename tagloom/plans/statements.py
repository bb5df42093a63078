"""Reference DuckDB SQL that defines each query's expected result, for validating the Spark plans.

Each package keeps one ``SELECT`` per file in its ``sql`` folder, written for clarity rather than
performance. A ``-- uses: a, b`` line makes ``a.sql`` and ``b.sql`` available to a statement as
CTEs. The input tables must be registered as views under their own names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the complete SQL for a query, including its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
