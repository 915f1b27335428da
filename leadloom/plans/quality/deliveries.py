"""Data quality checks for feed deliveries: row quality, latency, completeness and volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from leadloom.functions.dates import iso_day, month_name_day
from leadloom.functions.text import is_filled, zero_if_null
from leadloom.schemas import ADOBE, DELIVERY_SCHEMA, FEEDS, GA4, GA4_RECORD_SCHEMA
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize

_SOURCE_KEYS = ["source_system", "folder_account"]
_DELIVERY_KEYS = [*_SOURCE_KEYS, "load_date"]

# A row normally loads the day after its visit; a delay of at least this many days is late.
LATE_AFTER_DAYS = 2

# A delivery is anomalous if its row count differs from the median of the previous BASELINE_DAYS
# days by more than a factor of ANOMALY_FACTOR.
ANOMALY_FACTOR, BASELINE_DAYS = 2, 7


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery for anonymous, untagged, undated, late and duplicate rows."""
    warehouse = Warehouse(spark, data_dir)
    # Compare raw rows. Both feeds have the same column layout, so use the GA4 names for both.
    ga4, adobe = (
        warehouse.table(f"{feed}_sessions")
        .toDF(*DELIVERY_SCHEMA.names, *GA4_RECORD_SCHEMA.names)
        .withColumn("source_system", lit(feed))
        for feed in (GA4, ADOBE)
    )
    visit_date = when(col("source_system") == GA4, iso_day("date")).otherwise(
        month_name_day("date")
    )
    # Aggregate duplicates first so the window only processes one row per record and load date.
    record_window = Window.partitionBy(*_SOURCE_KEYS, *GA4_RECORD_SCHEMA.names)
    records = (
        ga4.unionByName(adobe)
        .groupBy(*_DELIVERY_KEYS, *GA4_RECORD_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .withColumn("first_loaded", F.min("load_date").over(record_window))
        .withColumn("delay", datediff("load_date", visit_date))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    delay = col("delay")
    session_count = col("sessions")
    return records.groupBy(*_DELIVERY_KEYS).agg(
        F.sum("copies").alias("feed_rows"),
        count_rows_where(~is_filled("custom_dimension_user_id")).alias(
            "anonymous_rows"
        ),
        count_rows_where(~is_filled("campaign_name")).alias("untagged_rows"),
        count_rows_where(delay.isNull()).alias("undated_rows"),
        count_rows_where(delay >= LATE_AFTER_DAYS).alias("late_rows"),
        count_rows_where(delay < 0).alias("future_rows"),
        count_rows_where(session_count.isNull() | (session_count < 0)).alias(
            "bad_count_rows"
        ),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_rows_where(col("load_date") > col("first_loaded")).alias("resent_rows"),
    )


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's row count and cumulative share by days between visit and load.

    This shows how long a day's metrics stay provisional and what lookback a backfill needs.
    Rows with no visit date, or with a visit date after their load date, are excluded.
    """
    feed_window = Window.partitionBy("source_system")
    cumulative_rows = F.sum("feed_rows").over(feed_window.orderBy("delay_days"))
    return (
        Warehouse(spark, data_dir)
        .sessions()
        .groupBy("source_system", datediff("load_date", "day").alias("delay_days"))
        .agg(count("*").alias("feed_rows"))
        .filter(col("delay_days") >= 0)
        .withColumn(
            "share_arrived", cumulative_rows / F.sum("feed_rows").over(feed_window)
        )
    )


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no deliveries for each configured account and feed."""
    warehouse = Warehouse(spark, data_dir)
    accounts = warehouse.accounts()
    deliveries = _count_rows_per_delivery(warehouse.sessions())
    # Add sentinel dates just outside the load date range to detect leading and trailing gaps.
    sentinel_dates = array(
        date_sub(F.min("load_date"), 1), date_add(F.max("load_date"), 1)
    )
    sentinel_rows = (
        deliveries.agg(sentinel_dates.alias("ends"))
        .select(explode("ends").alias("load_date"))
        .withColumn("source_system", explode(lit(list(FEEDS))))
        .withColumn("folder_account", explode(lit(accounts).cast("array<string>")))
    )
    previous_date = lag("load_date").over(
        Window.partitionBy(*_SOURCE_KEYS).orderBy("load_date")
    )
    return (
        deliveries.filter(col("folder_account").isin(accounts))
        .select(*_DELIVERY_KEYS)
        .unionByName(sentinel_rows)
        .select(
            *_SOURCE_KEYS,
            date_add(previous_date, 1).alias("first_date"),
            date_sub("load_date", 1).alias("last_date"),
            (datediff("load_date", previous_date) - 1).cast("bigint").alias("days"),
        )
        .filter(col("days") > 0)
    )


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily row counts above twice or below half the median of the previous seven days."""
    deliveries = _count_rows_per_delivery(Warehouse(spark, data_dir).sessions())
    date_bounds = deliveries.agg(F.min("load_date"), F.max("load_date")).first()
    date_spine = explode(sequence(*(lit(bound).cast("date") for bound in date_bounds)))
    daily_counts = (
        deliveries.select(*_SOURCE_KEYS)
        .distinct()
        .withColumn("load_date", date_spine)
        .join(deliveries, _DELIVERY_KEYS, "left")
        .withColumn("feed_rows", zero_if_null("feed_rows"))
    )

    baseline_window = (
        Window.partitionBy(*_SOURCE_KEYS)
        .orderBy("load_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    recent_counts = sort_array(collect_list("feed_rows").over(baseline_window))
    median = when(
        size(recent_counts) == BASELINE_DAYS, get(recent_counts, BASELINE_DAYS // 2)
    )
    row_count = col("feed_rows")
    baseline = col("baseline")
    is_spike = row_count > baseline * ANOMALY_FACTOR
    is_drop = row_count * ANOMALY_FACTOR < baseline
    return (
        daily_counts.withColumn("baseline", median)
        .filter((baseline > 0) & (is_spike | is_drop))
        .withColumn("kind", when(is_spike, "spike").otherwise("drop"))
    )


def _count_rows_per_delivery(sessions: DataFrame) -> DataFrame:
    return materialize(
        sessions.groupBy(*_DELIVERY_KEYS).agg(count("*").alias("feed_rows"))
    )
