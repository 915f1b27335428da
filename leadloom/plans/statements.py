"""DuckDB reference SQL for the queries that return exact results.

A query's reference SQL is in ``<query name>.sql``, next to its module. It defines the expected
result as simply as possible, without optimizing for scale, and the tests compare the Spark output
against it. Reference SQL may use the shared CTEs defined in ``terms.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL with the shared CTEs, or ``None`` if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to a SELECT statement."""
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{sql}\n)"
