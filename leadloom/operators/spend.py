"""Deduplication and aggregation of daily ad platform reports, which may be resent or restated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import zero_if_null
from leadloom.operators.grouping import last_per_key
from leadloom.operators.sessions import has_campaign

AD_DAY_KEY = ("ad_id", "spend_date")
DELIVERY_MEASURES = ("impressions", "ad_clicks", "spend_cents")


def get_latest_reports(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest report per ad and day, which fully supersedes all earlier ones."""
    return last_per_key(reports, AD_DAY_KEY, "report_id", *extra_aggs)


def aggregate_campaign_spend(reports: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the latest reports by non-empty campaign and ``group_cols``, which may include ``day``.

    Null measures count as 0, and credits reduce the spend.
    """
    return (
        get_latest_reports(reports)
        .filter(has_campaign())
        .withColumnRenamed("spend_date", "day")
        .groupBy("campaign_name", *group_cols)
        .agg(
            *(
                zero_if_null(F.sum(measure)).alias(measure)
                for measure in DELIVERY_MEASURES
            )
        )
    )
