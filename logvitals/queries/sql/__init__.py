"""DuckDB SQL reference implementations of the queries, deliberately unoptimized and used to validate the Spark jobs.

Each file is named for what it computes and may declare dependencies on a ``-- uses:`` line. The statements require
each input to be registered as a view of the same name, and the connection time zone to be UTC.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """Build the complete SQL for ``name``, with its dependencies as common table expressions."""
    sql_by_name = _with_dependencies(name, {})
    body = sql_by_name.pop(name)
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{sql})"
        for dependency, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if sql_by_name else body


def _with_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    if name not in sql_by_name:
        sql = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                _with_dependencies(dependency, sql_by_name)
        sql_by_name[name] = sql
    return sql_by_name
