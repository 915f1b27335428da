"""Analyst reports on the leads and dead-letter tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, monotonically_increasing_id, struct

from leadloom.operators.grouping import lookup_join
from leadloom.operators.ordering import with_preceding_sum
from leadloom.schemas import DEAD_LETTER_SCHEMA, LEADS_TABLE_SCHEMA
from leadloom.sinks.outputs import Outputs

_ROW_NO = "_row_no"


def leads_report(outputs: Outputs, processing_date: date) -> DataFrame:
    """Return one leads table partition sorted by class and descending score; ties share a ``sort_rank``.

    Most rows are feed rows, which all tie on the sort key. Ranks are therefore derived from row
    counts per class and score instead of a global window over all rows.
    """
    records = _with_row_id(outputs.leads.read([processing_date]))
    rank_keys = ["lead_classification", "lead_score"]
    sort_order = [asc("lead_classification"), desc("lead_score")]
    group_counts = with_preceding_sum(
        records.groupBy(*rank_keys).count(), "ahead", "count", sort_order
    )
    ranks = group_counts.select(*rank_keys, (col("ahead") + 1).alias("sort_rank"))
    ranked = lookup_join(
        records, ranks, *rank_keys, spread_by=struct(*LEADS_TABLE_SCHEMA.names)
    )
    return ranked.orderBy(*sort_order, _ROW_NO).selectExpr(
        *LEADS_TABLE_SCHEMA.names, "sort_rank"
    )


def dead_letters_newest_first(outputs: Outputs) -> DataFrame:
    """Read the dead letters of all runs in place, newest first, with the partition date as ``run_date``."""
    return (
        _with_row_id(outputs.dead_letters().read())
        .orderBy(desc("error_timestamp"), _ROW_NO)
        .select(col("date").alias("run_date"), *DEAD_LETTER_SCHEMA.names)
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a scan-order row ID as a tiebreaker, so a sort can distribute tied rows across tasks."""
    return df.withColumn(_ROW_NO, monotonically_increasing_id())
