"""Campaign performance: leads and traffic relative to ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from leadloom.operators.attribution import attribute_leads
from leadloom.operators.classification import CLASSES, lead_class
from leadloom.operators.sessions import has_campaign, has_day, has_user, total_sessions
from leadloom.operators.spend import aggregate_campaign_spend
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead counts by class and the conversion rate for each first-touch campaign.

    Unattributed leads are grouped into one row with a null campaign name.
    """
    warehouse = Warehouse(spark, data_dir)
    class_counts = [
        count_if(col("class") == name).alias(name.lower()) for name in CLASSES
    ]
    return (
        attribute_leads(warehouse.leads(), warehouse.sessions())
        .withColumn("class", lead_class(warehouse.rules()))
        .groupBy("campaign_name")
        .agg(count("*").alias("leads"), *class_counts)
        .withColumn("conversion_rate", col("converted") / col("leads"))
    )


def campaign_cost_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's actual ad spend per first-touch lead and per conversion."""
    spend = aggregate_campaign_spend(Warehouse(spark, data_dir).table("ad_spend"))
    funnel = campaign_funnel(spark, data_dir).filter(has_campaign())
    return (
        spend.join(funnel, "campaign_name", "full")
        .select("campaign_name", "spend_cents", "leads", "converted")
        .fillna(0)
        .withColumn("cents_per_lead", try_divide("spend_cents", "leads"))
        .withColumn("cents_per_conversion", try_divide("spend_cents", "converted"))
    )


def campaign_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ad delivery, spend and site traffic metrics by campaign and day."""
    warehouse = Warehouse(spark, data_dir)
    spend = col("spend_cents")
    sessions = col("sessions")
    traffic = _group_by_campaign_day(warehouse.sessions()).agg(
        total_sessions().alias("sessions"),
        count_distinct(when(has_user(), col(USER_ID_COLUMN))).alias("users"),
    )
    cumulative_window = Window.partitionBy("campaign_name").orderBy("day")
    return (
        aggregate_campaign_spend(warehouse.table("ad_spend"), "day")
        .join(traffic, ["campaign_name", "day"], "full")
        .fillna(0)
        .withColumn("cents_per_session", when(sessions > 0, spend / sessions))
        .withColumn("spend_to_date_cents", F.sum(spend).over(cumulative_window))
    )


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of daily campaign sessions on daily spend for each ad platform."""
    warehouse = Warehouse(spark, data_dir)
    traffic = _group_by_campaign_day(warehouse.sessions()).agg(
        total_sessions().alias("sessions")
    )
    observations = (
        aggregate_campaign_spend(warehouse.table("ad_spend"), "day")
        .join(traffic, ["campaign_name", "day"])
        .filter("spend_cents > 0 AND sessions > 0")
        .join(warehouse.table("campaigns"), "campaign_name")
    )
    log_sessions = log("sessions")
    log_spend = log("spend_cents")
    # Check for variance on the raw integers, since equal logarithms can leave floating-point noise.
    spend_varies = F.min("spend_cents") < F.max("spend_cents")
    both_vary = spend_varies & (F.min("sessions") < F.max("sessions"))
    return observations.groupBy("platform").agg(
        count("*").alias("points"),
        when(spend_varies, regr_slope(log_sessions, log_spend)).alias("elasticity"),
        when(spend_varies, regr_intercept(log_sessions, log_spend)).alias("intercept"),
        when(both_vary, regr_r2(log_sessions, log_spend)).alias("r_squared"),
    )


def _group_by_campaign_day(sessions: DataFrame) -> GroupedData:
    return sessions.filter(has_campaign() & has_day()).groupBy("campaign_name", "day")
