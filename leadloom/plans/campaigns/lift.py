"""Campaign conversion lift: exposed open leads versus comparable unexposed leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    size,
    try_divide,
)

from leadloom.bounded import distinct_dates
from leadloom.functions.dates import date_array
from leadloom.operators.classification import is_converted
from leadloom.operators.crm import get_accepted_leads
from leadloom.operators.membership import apply_bloom_filter
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize


def campaign_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's conversions with the number expected at the control group's rate.

    A case is an open lead between two consecutive snapshots. Its controls are cases with the same
    period and status but no visit from the campaign. Control counts are stratum totals minus
    exposed counts, which avoids joining leads to campaigns they were not exposed to.
    """
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.table("crm_history")
    snapshot_dates = date_array(distinct_dates(history, "snapshot_date"))
    leads = get_accepted_leads(history, "snapshot_date", need_crm_id=True).select(
        USER_ID_COLUMN,
        "crm_id",
        "status",
        array_position(snapshot_dates, col("snapshot_date")).alias("period"),
        is_converted(warehouse.rules()).alias("is_converted"),
    )
    outcomes = leads.selectExpr(
        "crm_id", "period - 1 AS period", "is_converted AS converts"
    )
    cases = materialize(
        leads.filter("NOT is_converted")
        .join(outcomes, ["crm_id", "period"])
        .groupBy(USER_ID_COLUMN, "period", "status")
        .agg(count("*").alias("cases"), count_if("converts").alias("converts"))
    )

    period = size(
        F.filter(snapshot_dates, lambda snapshot_date: snapshot_date <= col("day"))
    )
    exposures = (
        apply_bloom_filter(warehouse.sessions(), cases, USER_ID_COLUMN)
        .join(warehouse.campaigns(), "campaign_name", "left_semi")
        .select(USER_ID_COLUMN, period.cast("long").alias("period"), "campaign_name")
        .distinct()
    )
    stratum_totals = cases.groupBy("period", "status").agg(
        F.sum("cases").alias("all_cases"), F.sum("converts").alias("all_converts")
    )
    measure_cols = ["exposed", "controls", "converted", "expected"]
    return (
        cases.join(exposures, [USER_ID_COLUMN, "period"])
        .groupBy("campaign_name", "period", "status")
        .agg(F.sum("cases").alias("exposed"), F.sum("converts").alias("converted"))
        .join(stratum_totals, ["period", "status"])
        .withColumn("controls", col("all_cases") - col("exposed"))
        .filter("controls > 0")
        .withColumn("expected", expr("(all_converts - converted) / controls * exposed"))
        .groupBy("campaign_name")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .withColumn("lift", try_divide("converted", "expected"))
    )
