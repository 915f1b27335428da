"""Validate campaign names in the feeds and ad reports against the taxonomy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    substring_index,
    translate,
    when,
)

from leadloom.functions.labels import first_matching_label
from leadloom.functions.text import composed_lower, trimmed
from leadloom.operators.grouping import salted_lookup_join
from leadloom.operators.sessions import has_campaign
from leadloom.operators.spelling import find_nearest_terms
from leadloom.schemas import ADS
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize


def with_taxonomy(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign's taxonomy entry as ``listed`` and any name or date violation as ``issue``.

    Rows without a campaign are not flagged. A null ``day`` or date bound never fails a date check.
    """
    taxonomy_entry = struct("platform", "product", "start_date", "end_date").alias(
        "listed"
    )
    issue = first_matching_label(
        {
            "unknown_campaign": col("listed").isNull(),
            "before_start": col("day") < col("listed.start_date"),
            "after_end": col("day") > col("listed.end_date"),
        }
    )
    joined = df.join(
        campaigns.select("campaign_name", taxonomy_entry), "campaign_name", "left"
    )
    return joined.withColumn("issue", when(has_campaign(), issue))


def campaign_taxonomy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed and ad report rows whose campaign is unknown or outside its active date range."""
    warehouse = Warehouse(spark, data_dir)
    columns = ["source_system", "campaign_name", "day", "load_date"]
    ad_reports = warehouse.table("ad_spend").withColumns(
        {"source_system": lit(ADS), "day": col("spend_date")}
    )
    campaign_counts = (
        warehouse.sessions()
        .select(*columns)
        .unionByName(ad_reports.select(*columns))
        .filter(has_campaign())
        .groupBy(*columns)
        .count()
    )
    return (
        with_taxonomy(campaign_counts, warehouse.table("campaigns"))
        .filter(col("issue").isNotNull())
        .groupBy("source_system", "campaign_name", "issue")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )


def campaign_name_repair(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest taxonomy match for each unknown campaign name in the feeds."""
    warehouse = Warehouse(spark, data_dir)
    campaigns = warehouse.table("campaigns")
    unmatched = materialize(
        warehouse.sessions()
        .filter(has_campaign())
        .groupBy("campaign_name")
        .agg(count("*").alias("feed_rows"))
        .join(campaigns, "campaign_name", "left_anti")
        .withColumn("text", _normalize_name("campaign_name"))
    )
    taxonomy_names = campaigns.selectExpr("campaign_name AS name")
    terms = materialize(taxonomy_names.withColumn("term", _normalize_name("name")))
    nearest_terms = find_nearest_terms(
        unmatched.select("text").distinct(), terms, max_distance
    )
    # Salt the join to handle skew: many names differing only in tracking parameters share one key.
    return salted_lookup_join(
        unmatched, nearest_terms, "text", spread_by="campaign_name"
    ).selectExpr(
        "campaign_name AS raw_name", "feed_rows", "name AS suggestion", "distance"
    )


def _normalize_name(column: str) -> Column:
    """Strip tracking parameters, trim, and normalize case, Unicode form and separators."""
    return translate(composed_lower(trimmed(substring_index(column, "&", 1))), "-", "_")
