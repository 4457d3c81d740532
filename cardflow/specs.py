"""Reference SQL queries for verifying job output with DuckDB.

A job's query lives in ``sql/<function name>.sql`` next to its module. It runs against a data
folder's tables and may use shared CTEs from ``sources/sql`` by listing them in a ``-- uses:`` line.
The queries favour clarity over speed and share no code with the jobs.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_spec_sql(job: Callable) -> str | None:
    """Return the reference query for a ``(spark, data_dir)`` job, or None if it has none."""
    path = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        _with_shared_ctes(path.read_text(encoding="utf-8")) if path.is_file() else None
    )


def get_shared_cte_sql(name: str) -> str:
    """Return the SQL for a shared CTE, such as ``messages`` or ``history``."""
    path = files("cardflow.sources") / "sql" / f"{name}.sql"
    return _with_shared_ctes(path.read_text(encoding="utf-8"))


def _with_shared_ctes(sql: str) -> str:
    names = [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
    if not names:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{get_shared_cte_sql(name)})" for name in names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
