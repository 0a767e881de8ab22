"""DuckDB reference queries that define each job's expected output independently of Spark.

Each ``.sql`` file next to a job reads the input tables by name. A ``-- uses: a, b`` directive
makes the queries in ``a.sql`` and ``b.sql`` available to it as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a single query, with its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}
