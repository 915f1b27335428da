"""First-touch attribution: attribute each lead to the earliest campaign its user saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from leadloom.functions.text import is_filled
from leadloom.operators.sessions import has_campaign, has_user
from leadloom.schemas import USER_ID_COLUMN


def is_touch() -> Column:
    """Check whether a session row has the campaign and date required for a first touch."""
    return has_campaign() & is_filled("date")


def first_touch() -> Column:
    """Aggregate session rows to the minimum (``touch_date``, ``campaign_name``), if any."""
    return F.min(
        when(is_touch(), struct(col("date").alias("touch_date"), "campaign_name"))
    )


def get_first_touches(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``touch_date``, ``campaign_name`` and ``feed_rows`` per user and ``group_cols``.

    Dates are compared as strings and ties go to the smallest campaign name, so the result is
    deterministic. Anonymous rows are dropped, and partial aggregation reduces each user to one row
    per task before the shuffle.
    """
    return (
        sessions.filter(has_user())
        .groupBy(USER_ID_COLUMN, *group_cols)
        .agg(first_touch().alias("touch"), count("*").alias("feed_rows"))
        .select(*group_cols, USER_ID_COLUMN, "touch.*", "feed_rows")
    )


def attribute_leads(leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``campaign_name``, ``touch_date`` and ``matched`` to ``leads`` (one lead per user).

    A lead is matched if its user has any session row, even if no campaign can be attributed.
    """
    return (
        leads.join(get_first_touches(sessions), USER_ID_COLUMN, "left")
        .withColumn("matched", col("feed_rows").isNotNull())
        .drop("feed_rows")
    )
