"""User id match rates between the CRM and the feeds, with diagnostics for unmatched leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from leadloom.functions.labels import first_matching_label
from leadloom.functions.text import lower_cased, zero_if_null, trimmed
from leadloom.operators.counters import log_match_rate_alerts, with_match_rate
from leadloom.operators.sessions import has_user, total_sessions
from leadloom.schemas import CRM, FEEDS, USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize


def match_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of leads found in each daily run's feeds, and warn if it is low."""
    warehouse = Warehouse(spark, data_dir)
    leads = materialize(warehouse.leads().select(USER_ID_COLUMN))
    matched_counts = (
        warehouse.ingested_sessions()
        .select("load_date", USER_ID_COLUMN)
        .distinct()
        .join(leads, USER_ID_COLUMN, "left_semi")
        .groupBy("load_date")
        .agg(count("*").alias("matched"))
    )
    load_dates = warehouse.sessions().select("load_date").distinct()
    daily_counts = load_dates.join(matched_counts, "load_date", "left").withColumns(
        {"matched": zero_if_null("matched"), "leads": lit(leads.count())}
    )
    match_rates = materialize(with_match_rate(daily_counts))
    log_match_rate_alerts(match_rates)
    return match_rates.selectExpr(
        "load_date", "matched", "leads - matched AS no_match", "match_rate", "alert"
    )


def unmatched_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads that match no ingested feed row, with the likely cause.

    The user id either appears only in unconfigured accounts, matches only after normalizing case
    and whitespace, or does not appear in the feeds at all.
    """
    warehouse = Warehouse(spark, data_dir)
    is_configured = col("folder_account").isin(warehouse.accounts())
    feed_users = materialize(
        warehouse.sessions()
        .filter(has_user())
        .groupBy(USER_ID_COLUMN)
        .agg(
            count("*").alias("exact_rows"), bool_or(is_configured).alias("is_ingested")
        )
    )
    normalized_id = lower_cased(trimmed(USER_ID_COLUMN))
    normalized_users = feed_users.groupBy(normalized_id.alias("loose_id")).agg(
        F.sum("exact_rows").alias("loose_rows")
    )
    cause = first_matching_label(
        {
            "unlisted_account": col("exact_rows").isNotNull(),
            "id_format": col("loose_rows").isNotNull(),
        },
        otherwise="never_seen",
    )
    feed_row_count = coalesce("exact_rows", "loose_rows", lit(0))
    return (
        warehouse.leads()
        .join(feed_users, USER_ID_COLUMN, "left")
        .filter(~col("is_ingested").eqNullSafe(True))
        .withColumn("loose_id", normalized_id)
        .join(normalized_users, "loose_id", "left")
        .select(
            USER_ID_COLUMN,
            "crm_id",
            cause.alias("cause"),
            feed_row_count.alias("feed_rows"),
        )
    )


def source_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and their sessions by the combination of sources (GA4, Adobe, CRM) they are in."""
    warehouse = Warehouse(spark, data_dir)
    crm_users = warehouse.table("crm_leads").select(
        trimmed(USER_ID_COLUMN).alias(USER_ID_COLUMN), lit(CRM).alias("source_system")
    )
    source = col("source_system")
    systems = [*FEEDS, CRM]
    return (
        warehouse.sessions()
        .unionByName(crm_users, allowMissingColumns=True)
        .filter(has_user())
        .groupBy(USER_ID_COLUMN)
        .agg(
            *(bool_or(source == system).alias(f"in_{system}") for system in systems),
            *(total_sessions(source == feed).alias(feed) for feed in FEEDS),
        )
        .groupBy(*(f"in_{system}" for system in systems))
        .agg(
            count("*").alias("users"),
            *(F.sum(feed).alias(f"{feed}_sessions") for feed in FEEDS),
        )
    )
