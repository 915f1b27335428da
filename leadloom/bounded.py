"""Collect and broadcast helpers that enforce size limits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from leadloom.errors import ConfigError

MAX_CONFIG_ROWS = 100_000
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for a file-backed table."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_in_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's uncompressed size is within the broadcast limit."""
    # Skip the scan if the file sizes alone exceed the limit.
    if estimated_bytes(table) > MAX_BROADCAST_BYTES and table.inputFiles():
        return False
    size_bytes = table.agg(expr("sum(octet_length(to_json(struct(*))))")).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; otherwise joins will shuffle."""
    return broadcast(table) if fits_in_broadcast(table) else table


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Return all rows if there are at most ``limit``, else ``None``."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def collect_config(rows: DataFrame, config_name: str) -> list[Row]:
    """Collect a manually maintained config table, raising if it exceeds ``MAX_CONFIG_ROWS``."""
    collected = collect_if_small(rows, MAX_CONFIG_ROWS)
    if collected is None:
        raise ConfigError(f"{config_name} has more than {MAX_CONFIG_ROWS} rows")
    return collected


def distinct_dates(rows: DataFrame, column: Column | str) -> list[date]:
    """Return the sorted distinct non-null dates. Low cardinality makes them safe to collect."""
    date_rows = rows.select(column).distinct().collect()
    return sorted(row[0] for row in date_rows if row[0] is not None)
