"""Reference implementations of the Spark jobs in plain DuckDB SQL.

The ``.sql`` files next to the code favour clarity over performance: they enumerate every candidate
pair and use nested loops. They document the rules, and the tests compare the Spark jobs against
them. A file can declare dependencies on other files with a line ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file in the package, keyed by file stem."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", statements()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_plain_sql(name: str) -> str:
    """Build a query with its dependencies inlined as CTEs. Tables must be registered by name."""
    if not (dependencies := _resolve_dependencies(name)):
        return statements()[name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in (*dependencies, name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
