"""Approximate audience metrics computed from mergeable sketches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from leadloom.operators.sessions import has_campaign, has_day, has_user, total_sessions
from leadloom.schemas import BINARY, DATE, LONG, STRING, USER_ID_COLUMN, build_schema
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import new_work_folder_path

# A HyperLogLog sketch with 2 ** 14 registers uses at most 16 KiB and has about 0.8% relative error.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A heavy hitter has an estimated 0.15% or more of a feed's rows. Tracking 10,000 users bounds the
# error at 0.035% of the feed, so a true share of 0.2% is always reported and one below 0.1% never is.
# Fewer than 1,000 users can reach the threshold.
HEAVY_HITTER_SHARE = 0.0015
_TRACKED_USERS, _REPORTED_USERS = 10_000, 1_000
_MERGE_GROUPS = 256

_DAILY_REACH_SCHEMA = build_schema(
    campaign_name=STRING, feed_rows=LONG, users=BINARY, load_date=DATE
)


class ReachSketches:
    """HyperLogLog sketches of users per campaign and load date, mergeable over any date range."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = DatePartitionedTable(
            spark, folder, _DAILY_REACH_SCHEMA, "load_date"
        )

    def summarize(self, sessions: DataFrame, load_dates: Collection[date]) -> None:
        """Build the sketches for the given load dates and overwrite their partitions."""
        daily_sketches = (
            sessions.filter(
                col("load_date").isin(list(load_dates)) & has_campaign() & has_user()
            )
            .groupBy("campaign_name", "load_date")
            .agg(
                count("*").alias("feed_rows"),
                hll_sketch_agg(USER_ID_COLUMN, _SKETCH_BITS).alias("users"),
            )
        )
        self._table.replace(daily_sketches, load_dates)

    def reach(self, load_dates: Collection[date] | None = None) -> DataFrame:
        """Return exact row counts and approximate distinct users per campaign (all dates by default)."""
        return (
            self._table.read(load_dates)
            .groupBy("campaign_name")
            .agg(
                F.sum("feed_rows").alias("feed_rows"),
                hll_sketch_estimate(hll_union_agg("users")).alias("reach"),
            )
        )


def approx_campaign_reach(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Estimate each campaign's distinct users from stored daily sketches.

    If ``folder`` already contains sketches, pass ``since`` to rebuild only from that load date on.
    """
    warehouse = Warehouse(spark, data_dir)
    sketches = ReachSketches(
        spark, folder or new_work_folder_path(spark, "campaign-reach")
    )
    load_dates = [day for day in warehouse.load_dates() if day >= since]
    sketches.summarize(warehouse.sessions(), load_dates)
    return sketches.reach()


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct users over the last 7 and 28 days, for every active day."""
    account_window = Window.partitionBy("folder_account").orderBy(unix_date("day"))
    rolling_user_counts = [
        hll_sketch_estimate(
            hll_union_agg("users").over(account_window.rangeBetween(1 - days, 0))
        ).alias(f"users_{days}d")
        for days in (7, 28)
    ]
    return (
        Warehouse(spark, data_dir)
        .sessions()
        .filter(has_user() & has_day())
        .groupBy("folder_account", "day")
        .agg(hll_sketch_agg(USER_ID_COLUMN, _SKETCH_BITS).alias("users"))
        .select("folder_account", "day", *rolling_user_counts)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sessions per user in each account."""
    quantiles = percentile_approx(
        "total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        Warehouse(spark, data_dir)
        .sessions()
        .filter(has_user())
        .groupBy("folder_account", USER_ID_COLUMN)
        .agg(total_sessions().alias("total"))
        .groupBy("folder_account")
        .agg(
            count("*").alias("users"),
            F.max("total").alias("max_sessions"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_heavy_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy-hitter user IDs in each feed, such as shared logins and placeholder IDs.

    Each task builds a frequent-items sketch, which avoids shuffling raw user IDs. The sketches are
    merged in two stages so that no single task has to merge all of them.
    """
    merge_expr = f"approx_top_k_combine(sketch, {_TRACKED_USERS})"
    return (
        Warehouse(spark, data_dir)
        .sessions()
        .filter(has_user())
        .select("source_system", USER_ID_COLUMN)
        .groupBy("source_system", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate({USER_ID_COLUMN}, {_TRACKED_USERS})").alias(
                "sketch"
            ),
            count("*").alias("feed_rows"),
        )
        .groupBy("source_system")
        .agg(
            expr(f"approx_top_k_estimate({merge_expr}, {_REPORTED_USERS})").alias(
                "frequent"
            ),
            F.sum("feed_rows").alias("total_rows"),
        )
        .select(
            "source_system",
            inline("frequent").alias(USER_ID_COLUMN, "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= HEAVY_HITTER_SHARE * col("total_rows"))
    )
