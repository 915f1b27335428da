"""Single-touch attribution models that credit exactly one campaign per lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, row_number, struct, when

from leadloom.functions.dates import iso_day
from leadloom.operators.attribution import attribute_leads, get_first_touches, is_touch
from leadloom.operators.sessions import has_campaign, has_user
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each lead to its first campaign across the full history of both feeds."""
    warehouse = Warehouse(spark, data_dir)
    leads = attribute_leads(warehouse.leads(), warehouse.sessions())
    return leads.select(
        USER_ID_COLUMN, "crm_id", "matched", "campaign_name", "touch_date"
    )


def last_touch_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute each lead to its last campaign in the ``lookback_days`` up to its creation.

    Sessions are reduced to one campaign per user and day before the join, to limit skew from
    shared logins.
    """
    warehouse = Warehouse(spark, data_dir)
    daily_touches = (
        warehouse.sessions()
        .filter(has_user() & has_campaign())
        .groupBy(USER_ID_COLUMN, "day")
        .agg(F.min("campaign_name").alias("campaign_name"))
    )
    leads = warehouse.leads().select(
        USER_ID_COLUMN, "crm_id", iso_day("date").alias("created")
    )
    days_before = datediff("created", "day")
    touch = struct(days_before.alias("days_before"), "campaign_name", "day")
    return (
        leads.join(daily_touches, USER_ID_COLUMN, "left")
        .groupBy(USER_ID_COLUMN, "crm_id")
        .agg(F.min(when(days_before.between(0, lookback_days), touch)).alias("touch"))
        .selectExpr(
            USER_ID_COLUMN,
            "crm_id",
            "touch.campaign_name",
            "touch.day AS touch_day",
            "touch.days_before",
        )
    )


def daily_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily run's attribution with the true first touch as of that date.

    A run sees only the data for its own load date. Leads with a touch to date count as
    ``agreeing`` if the run assigns their true first campaign, ``differing`` if it assigns another
    campaign, and ``forgotten`` if it assigns none.
    """
    warehouse = Warehouse(spark, data_dir)
    cumulative_window = Window.partitionBy(USER_ID_COLUMN).orderBy("load_date")
    true_campaign = F.min(struct("touch_date", "campaign_name")).over(
        cumulative_window
    )["campaign_name"]
    counts = (
        get_first_touches(warehouse.ingested_sessions().filter(is_touch()), "load_date")
        .join(warehouse.leads(), USER_ID_COLUMN, "left_semi")
        .withColumn("agrees", col("campaign_name") == true_campaign)
        .withColumn("is_first", row_number().over(cumulative_window) == 1)
        .groupBy("load_date")
        .agg(
            count_if("is_first").alias("newly_touched"),
            count_if("agrees").alias("agreeing"),
            count_if(~col("agrees")).alias("differing"),
        )
    )
    load_dates = warehouse.sessions().select("load_date").distinct()
    return (
        load_dates.join(counts, "load_date", "left")
        .fillna(0)
        .withColumn("touched", F.sum("newly_touched").over(Window.orderBy("load_date")))
        .selectExpr(
            "load_date",
            "agreeing",
            "differing",
            "touched - agreeing - differing AS forgotten",
            "try_divide(agreeing, touched) AS agreement_rate",
        )
    )
