"""Cumulative aggregates that avoid shuffling an entire group into one partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, spark_partition_id

from leadloom.functions.text import zero_if_null
from leadloom.workspace import materialize


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    order_by: Sequence[Column | str],
    partition_cols: Sequence[str] = (),
    scratch: str | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows per ``partition_cols`` group, or 0 if none."""
    preceding_sum = zero_if_null("_in_earlier_ranges") + zero_if_null("_in_own_range")
    return _prefix_scan(
        df,
        F.sum,
        value,
        order_by,
        partition_cols,
        scratch,
        preceding_sum.alias(output_col),
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    order_by: Sequence[Column | str],
    partition_cols: Sequence[str] = (),
    scratch: str | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over preceding rows per ``partition_cols`` group, or null if none."""
    preceding_max = greatest("_in_earlier_ranges", "_in_own_range")
    return _prefix_scan(
        df,
        F.max,
        value,
        order_by,
        partition_cols,
        scratch,
        preceding_max.alias(output_col),
    )


def _prefix_scan(
    df: DataFrame,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    order_by: Sequence[Column | str],
    partition_cols: Sequence[str],
    scratch: str | None,
    result_expr: Column,
) -> DataFrame:
    """Range-partition the rows, scan each range, and combine with the preceding ranges' aggregate.

    The ranges are materialized first, so that a retried task sees the same boundaries.
    """
    partitioned = df.repartitionByRange(*partition_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, scratch)
    range_keys = [*partition_cols, "_range"]

    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_ranges = preceding_frame.partitionBy(*partition_cols).orderBy("_range")
    range_prefixes = (
        partitioned.groupBy(*range_keys)
        .agg(agg_func(value).alias("_whole_range"))
        .select(
            *range_keys,
            agg_func("_whole_range").over(preceding_ranges).alias("_in_earlier_ranges"),
        )
    )
    preceding_rows = preceding_frame.partitionBy(*range_keys).orderBy(*order_by)
    return (
        partitioned.withColumn("_in_own_range", agg_func(value).over(preceding_rows))
        .join(range_prefixes, range_keys)
        .select(*df.columns, result_expr)
    )
