"""Traffic aggregates for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    row_number,
    struct,
    when,
)

from leadloom.functions.dates import week_start
from leadloom.functions.text import or_empty
from leadloom.operators.sessions import has_campaign, has_user, total_sessions
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sessions and distinct users by feed, account and channel, with subtotals.

    ``level`` is the number of those dimensions that a row is grouped by.
    """
    dimensions = ["source_system", "folder_account", "channel"]
    user_totals = (
        Warehouse(spark, data_dir)
        .sessions()
        .withColumn("channel", or_empty("source_medium"))
        .groupBy(USER_ID_COLUMN, *dimensions)
        .agg(count("*").alias("feed_rows"), total_sessions().alias("sessions"))
    )
    # Flag each user's first row per group at every level. The distinct count then becomes a sum,
    # so the rollup runs on pre-aggregated totals instead of expanding every user row four times.
    # Anonymous rows are not counted as users, so each gets its own window partition.
    user_window = Window.partitionBy(
        USER_ID_COLUMN, when(~has_user(), struct(*dimensions))
    ).orderBy(*dimensions)
    group_keys = [
        struct(USER_ID_COLUMN, *dimensions[:depth])
        for depth in range(len(dimensions) + 1)
    ]
    first_row_flags = {
        f"first_at_{depth}": has_user()
        & ~group_key.eqNullSafe(lag(group_key).over(user_window))
        for depth, group_key in enumerate(group_keys)
    }
    pre_aggregated = (
        user_totals.withColumns(first_row_flags)
        .groupBy(*dimensions)
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            total_sessions().alias("sessions"),
            total_sessions(~has_user()).alias("anonymous_sessions"),
            *(count_if(name).alias(name) for name in first_row_flags),
        )
    )
    measure_cols = ["feed_rows", "sessions", "anonymous_sessions"]
    totals = pre_aggregated.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        *(F.sum(name).alias(name) for name in (*measure_cols, *first_row_flags)),
    )
    distinct_users = get(array(*first_row_flags), "level")
    return totals.select(
        "level", *dimensions, *measure_cols, distinct_users.alias("users")
    )


def top_campaigns_per_account(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` campaigns by sessions for each account and week."""
    account_week_keys = ["folder_account", "week_start"]
    weekly_sessions = materialize(
        Warehouse(spark, data_dir)
        .sessions()
        .filter(has_campaign())
        .withColumn("week_start", week_start("day"))
        .groupBy(*account_week_keys, "campaign_name")
        .agg(total_sessions().alias("sessions"))
    ).filter("week_start IS NOT NULL AND sessions > 0")

    # Aggregate totals separately so that Spark can apply the top-N limit within each task
    # before the shuffle, regardless of how many campaigns an account has.
    totals = weekly_sessions.groupBy(*account_week_keys).agg(
        F.sum("sessions").alias("total")
    )
    rank_window = Window.partitionBy(*account_week_keys).orderBy(
        desc("sessions"), "campaign_name"
    )
    return (
        weekly_sessions.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(totals, account_week_keys)
        .withColumn("share", col("sessions") / col("total"))
        .select(*account_week_keys, "place", "campaign_name", "sessions", "share")
    )
