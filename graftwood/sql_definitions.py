"""DuckDB reference queries that tests compare with job output. They run on views named after the tables.

A job's query is ``sql/<job>.sql`` in its package. A first line of ``-- with: a, b`` includes the shared
queries ``plans/sql/shared/a.sql`` and ``b.sql`` as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def load_sql_definitions() -> dict[str, str]:
    """Return every reference query with its shared CTEs included, keyed by job name."""
    return {
        path.stem: _prepend_shared_ctes(path.read_text())
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def _prepend_shared_ctes(query: str) -> str:
    ctes = _resolve_shared_ctes(query)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _resolve_shared_ctes(query: str) -> dict[str, str]:
    """Recursively load the shared CTEs that a query requires, in dependency order."""
    ctes: dict[str, str] = {}
    for names in re.findall(r"\A-- with: (.+)", query):
        for name in names.split(", "):
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
            ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes
