"""Equivalent DuckDB queries for cross-checking job results on a second engine.

Each query is a file in the ``sql`` directory next to the code it mirrors. A ``-- uses: a, b``
directive declares the other queries it depends on and reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_RE.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def has_equivalent_sql(name: str) -> bool:
    """Return whether job ``name`` has equivalent SQL. Estimates, samples and trained models don't."""
    return name in _load_statements()


def build_equivalent_sql(name: str) -> str:
    """Build a standalone query for ``name`` over the input tables, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
