"""Reference implementations of the queries in DuckDB SQL, used for expected results in tests.

The statements live in the ``sql`` directory next to each query's code. They favour clarity over
performance, and a statement can reference another by its file name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def list_statement_names() -> set[str]:
    return set(_find_sql_files())


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Return the named statement with its dependencies as CTEs in topological order."""
    files = _find_sql_files(*extra_dirs)
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        statements[current] = files[current].read_text(encoding="utf-8").strip()
        dependencies[current] = sorted(
            files.keys() & _TABLE_NAME_PATTERN.findall(statements[current])
        )
        pending += [dep for dep in dependencies[current] if dep not in statements]

    ctes = (
        f"{cte} AS (\n{statements[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
