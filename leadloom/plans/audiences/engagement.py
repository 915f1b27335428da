"""Web engagement metrics for individual users and cohorts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    floor,
    grouping,
    max_by,
    struct,
    when,
)

from leadloom.functions.dates import week_start
from leadloom.functions.text import or_empty, null_if_empty, trimmed
from leadloom.operators.classification import is_converted
from leadloom.operators.sessions import has_day, has_user, total_sessions
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import DEFAULT_RUN_DATE, Warehouse
from leadloom.workspace import new_work_folder_path

# Retargeting eligibility: the minimum active days, and the lookback period before the export.
RETARGETING_MIN_DAYS = 3
RETARGETING_PERIOD_DAYS = 14


def sessions_dedup_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both feeds to the earliest record per user, with null dates sorted last."""
    record = struct(
        (~has_day()).alias("is_undated"),
        col("day").alias("first_day"),
        "source_system",
        "source_medium",
        "campaign_name",
    )
    return (
        Warehouse(spark, data_dir)
        .sessions()
        .filter(has_user())
        .groupBy(USER_ID_COLUMN)
        .agg(F.min(record).alias("earliest"), count("*").alias("feed_rows"))
        .select(USER_ID_COLUMN, "earliest.*", "feed_rows")
        .drop("is_undated")
    )


def lead_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lead's web activity across both feeds, for the sales team."""
    warehouse = Warehouse(spark, data_dir)
    dimensions = ["day", "campaign", "channel"]
    # Grouping sets count each user's rows by day, by campaign and by channel in a single pass.
    counts = (
        warehouse.sessions()
        .filter(has_user())
        .withColumns(
            {
                "campaign": null_if_empty("campaign_name"),
                "channel": null_if_empty("source_medium"),
            }
        )
        .groupingSets(
            [[USER_ID_COLUMN, dim] for dim in dimensions], USER_ID_COLUMN, *dimensions
        )
        .agg(
            (grouping("day") == 0).alias("by_day"),
            count("*").alias("feed_rows"),
            total_sessions().alias("sessions"),
        )
    )
    is_day_group = col("by_day")
    channel = col("channel")
    channel_rank = struct((-col("feed_rows")).alias("rank"), channel)
    activity = counts.groupBy(USER_ID_COLUMN).agg(
        F.sum(when(is_day_group, col("feed_rows"))).alias("feed_rows"),
        F.sum(when(is_day_group, col("sessions"))).alias("sessions"),
        count("day").alias("active_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("campaign").alias("campaigns"),
        F.min(when(channel.isNotNull(), channel_rank))["channel"].alias("top_channel"),
    )
    return (
        warehouse.leads()
        .select(USER_ID_COLUMN, "crm_id")
        .join(activity, USER_ID_COLUMN, "left")
        .fillna(0)
    )


def retargeting_audience(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    export_path: str | None = None,
) -> DataFrame:
    """Export the recently active visitors who have not converted, with their last campaign.

    Invalid CRM rows are also checked, because a customer must be excluded from advertising even if
    their row fails validation. ``export_path`` must not already exist.
    """
    warehouse = Warehouse(spark, data_dir)
    date_range = run_date - timedelta(RETARGETING_PERIOD_DAYS), run_date - timedelta(1)
    campaign_day = when(col("campaign").isNotNull(), col("day"))
    active_users = (
        warehouse.sessions()
        .filter(has_user() & col("day").between(*date_range))
        .groupBy(USER_ID_COLUMN, "day")
        .agg(F.min(null_if_empty("campaign_name")).alias("campaign"))
        .groupBy(USER_ID_COLUMN)
        .agg(
            count("*").alias("active_days"),
            F.max("day").alias("last_day"),
            max_by("campaign", campaign_day).alias("last_campaign"),
        )
        .filter(col("active_days") >= RETARGETING_MIN_DAYS)
    )
    crm_users = (
        warehouse.table("crm_leads")
        .select(
            trimmed(USER_ID_COLUMN).alias(USER_ID_COLUMN),
            or_empty("status").alias("status"),
        )
        .groupBy(USER_ID_COLUMN)
        .agg(bool_or(is_converted(warehouse.rules())).alias("has_converted"))
    )
    not_in_crm = col("has_converted").isNull()
    audience = (
        active_users.join(crm_users, USER_ID_COLUMN, "left")
        .filter(not_in_crm | ~col("has_converted"))
        .withColumn("segment", when(not_in_crm, "no_lead").otherwise("open_lead"))
        .select(USER_ID_COLUMN, "segment", "active_days", "last_day", "last_campaign")
    )
    export_path = export_path or new_work_folder_path(spark, "retargeting-audience")
    audience.write.parquet(export_path)
    return spark.read.schema(audience.schema).parquet(export_path)


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by their first active week."""
    weeks_since = floor(datediff("week", "cohort_week") / 7).cast("int")
    # The entire cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        Warehouse(spark, data_dir)
        .sessions()
        .filter(has_user())
        .select(USER_ID_COLUMN, week_start("day").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(USER_ID_COLUMN))
        )
        .filter(col("week").isNotNull())
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
