"""Lead tracking across CRM snapshots, including rows that fail validation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from leadloom.bounded import distinct_dates
from leadloom.functions.dates import date_array
from leadloom.functions.text import is_filled, or_empty
from leadloom.operators.grouping import first_per_key
from leadloom.schemas import CRM_COLUMNS


def first_row_per_crm_id(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the first row per non-empty ``crm_id``, unvalidated and with null fields as ``''``."""
    rows_with_id = df.filter(is_filled("crm_id")).withColumns(
        {c: or_empty(c) for c in CRM_COLUMNS}
    )
    return first_per_key(rows_with_id, ["crm_id", *partition_cols], "line_id")


def get_lead_statuses(history: DataFrame) -> DataFrame:
    """Return the ``status`` of each ``crm_id`` for every ``snapshot_date`` on which it appears."""
    return first_row_per_crm_id(history, "snapshot_date").select(
        "crm_id", "snapshot_date", "status"
    )


def snapshot_number(
    snapshot_dates: Sequence[date], column: str = "snapshot_date"
) -> Column:
    """Return the 1-based position of a date in the ascending ``snapshot_dates``."""
    return array_position(date_array(snapshot_dates), col(column))


def get_status_transitions(history: DataFrame) -> DataFrame:
    """Return ``from_status`` and ``to_status`` for each lead and pair of consecutive snapshots.

    ``snapshot_date`` is the later of the two. A status is null if that snapshot lacks the lead.
    """
    snapshot_dates = distinct_dates(history, "snapshot_date")
    position = col("number")
    status = col("status")
    # The window sees at most one row per lead and snapshot, even if the exports have duplicates.
    lead_window = Window.partitionBy("crm_id").orderBy(position)
    was_in_previous = lag(position).over(lead_window) == position - 1
    window_cols = {
        "before": when(was_in_previous, lag(status).over(lead_window)),
        "stays": lead(position).over(lead_window).eqNullSafe(position + 1),
    }
    incoming_transition = _transition_struct(position, col("before"), status)
    removal_transition = when(
        ~col("stays"),
        _transition_struct(position + 1, status, lit(None).cast("string")),
    )
    transition_date = get(date_array(snapshot_dates), (position - 1).cast("int"))
    return (
        get_lead_statuses(history)
        .withColumn("number", snapshot_number(snapshot_dates))
        .withColumns(window_cols)
        .select(inline(array(incoming_transition, removal_transition)))
        .filter(position.between(2, len(snapshot_dates)))
        .select(transition_date.alias("snapshot_date"), "from_status", "to_status")
    )


def _transition_struct(
    position: Column, from_status: Column, to_status: Column
) -> Column:
    return struct(
        position.alias("number"),
        from_status.alias("from_status"),
        to_status.alias("to_status"),
    )
