"""Multi-touch attribution models that split each converted lead's credit across campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, struct, when

from leadloom.operators.classification import is_converted
from leadloom.operators.grouping import salted_lookup_join
from leadloom.operators.membership import apply_bloom_filter
from leadloom.operators.sessions import has_campaign, has_day, has_user
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize

# Credit given to each of the first and last touches in the position-based model.
ENDPOINT_CREDIT = 0.4

# Half-life of a touch's weight in the time-decay model, measured back from the last touch.
HALF_LIFE_DAYS = 7


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign credit under the first-touch, linear, position-based and time-decay models.

    A touch is a distinct (day, campaign) pair. For each converted lead with at least one touch,
    the credit sums to 1 per model.
    """
    warehouse = Warehouse(spark, data_dir)
    converted = materialize(
        warehouse.leads().filter(is_converted(warehouse.rules())).select(USER_ID_COLUMN)
    )
    touches = materialize(campaign_touches(warehouse.sessions(), converted))
    journey_stats = _daily_journey_stats(touches).join(
        converted, USER_ID_COLUMN, "left_semi"
    )

    touch = struct("day", "campaign_name")
    touch_count = col("touches")
    is_first = touch == col("first_touch")
    is_last = touch == col("last_touch")
    position_credit = (
        when(touch_count <= 2, 1 / touch_count)
        .when(is_first | is_last, ENDPOINT_CREDIT)
        .otherwise((1 - 2 * ENDPOINT_CREDIT) / (touch_count - 2))
    )
    # Salt the join by campaign: tracking suffixes can give a shared login a huge number of campaigns.
    return (
        salted_lookup_join(
            touches, journey_stats, USER_ID_COLUMN, "day", spread_by="campaign_name"
        )
        .dropna(subset="touches")
        .groupBy("campaign_name")
        .agg(
            count_distinct(USER_ID_COLUMN).alias("leads"),
            F.sum(is_first.cast("double")).alias("first_credit"),
            F.sum(1 / touch_count).alias("linear_credit"),
            F.sum(position_credit).alias("position_credit"),
            F.sum("decay_share").alias("decay_credit"),
        )
    )


def campaign_touches(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Return distinct (user, day, campaign) rows, pre-filtered by a Bloom filter on ``leads``."""
    campaign_sessions = apply_bloom_filter(
        sessions.filter(has_user() & has_campaign()), leads, USER_ID_COLUMN
    )
    return (
        campaign_sessions.filter(has_day())
        .select(USER_ID_COLUMN, "day", "campaign_name")
        .distinct()
    )


def _daily_journey_stats(touches: DataFrame) -> DataFrame:
    """Compute the journey-level statistics needed to assign credit, with one row per user and day.

    Pre-aggregating by day keeps the windows small even for a shared login with many campaigns.
    """
    touch = struct("day", "campaign_name")
    user_window = Window.partitionBy(USER_ID_COLUMN)
    age_days = datediff(F.max("day").over(user_window), "day")
    weight = col("weight")
    return (
        touches.groupBy(USER_ID_COLUMN, "day")
        .agg(
            count("*").alias("n"),
            F.min(touch).alias("first"),
            F.max(touch).alias("last"),
        )
        .withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .select(
            USER_ID_COLUMN,
            "day",
            F.sum("n").over(user_window).alias("touches"),
            F.min("first").over(user_window).alias("first_touch"),
            F.max("last").over(user_window).alias("last_touch"),
            (weight / F.sum(weight * col("n")).over(user_window)).alias("decay_share"),
        )
    )
