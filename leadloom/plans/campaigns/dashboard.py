"""The dashboard table: all sessions, ad reports and CRM rows in a unified schema with error flags.

No rows are dropped. ``errors`` lists a record's data quality issues, and ``is_counted`` is false
for records to exclude from totals: superseded ad reports and CRM rows that did not become a lead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, exists, lit, size, when

from leadloom.functions.dates import iso_day
from leadloom.functions.labels import all_matching_labels, non_empty_strings
from leadloom.functions.text import null_if_empty, zero_if_null
from leadloom.operators.attribution import attribute_leads
from leadloom.operators.classification import lead_class
from leadloom.operators.crm import is_accepted
from leadloom.operators.grouping import lookup_join
from leadloom.operators.sessions import has_campaign, has_day, has_user
from leadloom.operators.spend import (
    DELIVERY_MEASURES,
    aggregate_campaign_spend,
    get_latest_reports,
)
from leadloom.plans.quality.campaign_names import with_taxonomy
from leadloom.plans.quality.lead_audit import audit_crm_rows
from leadloom.schemas import (
    ADS,
    BOOLEAN,
    CRM,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    STRINGS,
    USER_ID_COLUMN,
    build_schema,
)
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize, scratch_folder, new_work_folder_path

DASHBOARD_SCHEMA = build_schema(
    record_type=STRING,
    source_system=STRING,
    record_id=LONG,
    day=DATE,
    folder_account=STRING,
    analytics_user_id=STRING,
    source_medium=STRING,
    campaign_name=STRING,
    campaign_platform=STRING,
    campaign_product=STRING,
    sessions=LONG,
    ad_id=LONG,
    impressions=LONG,
    ad_clicks=LONG,
    spend_cents=LONG,
    crm_id=STRING,
    status=STRING,
    lead_score=LONG,
    product_interest=STRING,
    lead_classification=STRING,
    campaign_spend_cents=LONG,
    lead_cost_cents=DOUBLE,
    is_counted=BOOLEAN,
    has_errors=BOOLEAN,
    errors=STRINGS,
)


def gold_dashboard_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Publish sessions, ad spend and classified, attributed leads as one table with error flags.

    Each lead includes its first-touch campaign's total spend and an equal share of that spend.
    ``table_path`` must not already exist.
    """
    warehouse = Warehouse(spark, data_dir)
    campaigns = warehouse.campaigns()
    table_path = table_path or new_work_folder_path(spark, "dashboard")
    with scratch_folder(spark) as scratch_dir:
        records_by_type = {
            "session": _build_session_records(warehouse.sessions()),
            "ad_report": _build_ad_records(warehouse.table("ad_spend")),
            "lead": _build_lead_records(warehouse, campaigns, scratch_dir),
        }
        aligned_dfs = [
            _to_dashboard_schema(df, record_type, campaigns)
            for record_type, df in records_by_type.items()
        ]
        dashboard = reduce(DataFrame.unionByName, aligned_dfs)
        dashboard.write.partitionBy("record_type").parquet(table_path)
    return (
        spark.read.schema(DASHBOARD_SCHEMA)
        .parquet(table_path)
        .select(*DASHBOARD_SCHEMA.names)
    )


def _build_session_records(sessions: DataFrame) -> DataFrame:
    error_conditions = {
        "anonymous_user": ~has_user(),
        "invalid_date": ~has_day(),
        "future_date": col("day") > col("load_date"),
        "invalid_count": col("sessions").isNull() | (col("sessions") < 0),
    }
    return sessions.withColumns(
        {"errors": all_matching_labels(error_conditions), "is_counted": lit(True)}
    )


def _build_ad_records(reports: DataFrame) -> DataFrame:
    latest_reports = get_latest_reports(reports).select(
        "report_id", lit(True).alias("is_final")
    )
    is_final = col("is_final").isNotNull()
    error_conditions = {
        "superseded_report": ~is_final,
        "missing_measure": exists(
            array(*DELIVERY_MEASURES), lambda value: value.isNull()
        ),
        "missing_campaign": ~has_campaign(),
    }
    return reports.join(latest_reports, "report_id", "left").withColumns(
        {
            "source_system": lit(ADS),
            "record_id": col("report_id"),
            "day": col("spend_date"),
            "errors": all_matching_labels(error_conditions),
            "is_counted": is_final,
        }
    )


def _build_lead_records(
    warehouse: Warehouse, campaigns: DataFrame, scratch_dir: str
) -> DataFrame:
    sessions = warehouse.sessions()
    rules = warehouse.rules()
    leads = attribute_leads(warehouse.leads(), sessions).select(
        "line_id", "campaign_name", lead_class(rules).alias("lead_classification")
    )
    leads = materialize(leads, scratch_dir)
    spend = zero_if_null("spend_cents")
    campaign_costs = (
        leads.filter(has_campaign())
        .groupBy("campaign_name")
        .count()
        .join(
            aggregate_campaign_spend(warehouse.table("ad_spend")),
            "campaign_name",
            "left",
        )
        .select(
            "campaign_name",
            spend.alias("campaign_spend_cents"),
            (spend / col("count")).alias("lead_cost_cents"),
        )
    )
    leads = lookup_join(
        leads, campaign_costs, "campaign_name", spread_by="line_id", scratch=scratch_dir
    )

    is_lead = col("lead_classification").isNotNull()
    duplicate_errors = all_matching_labels(
        {"displaced_by_earlier_row": is_accepted() & ~is_lead}
    )
    return (
        audit_crm_rows(warehouse.table("crm_leads"), sessions, campaigns, rules)
        .join(leads, "line_id", "left")
        .withColumns(
            {
                "source_system": lit(CRM),
                "record_id": col("line_id"),
                "day": iso_day("date"),
                USER_ID_COLUMN: col("user_id"),
                "lead_score": col("score"),
                "product_interest": null_if_empty("product_interest"),
                "errors": concat("errors", duplicate_errors),
                "is_counted": is_lead,
            }
        )
    )


def _to_dashboard_schema(
    records: DataFrame, record_type: str, campaigns: DataFrame
) -> DataFrame:
    """Add campaign taxonomy columns and errors, and fill missing dashboard columns with null."""
    taxonomy_issue = col("issue")
    if record_type == "lead":
        # A lead can legitimately be created outside its attributed campaign's active dates.
        taxonomy_issue = when(taxonomy_issue == "unknown_campaign", taxonomy_issue)
    errors = concat("errors", non_empty_strings(taxonomy_issue))
    column_exprs = {
        **dict.fromkeys(DASHBOARD_SCHEMA.names, lit(None)),
        **{name: col(name) for name in records.columns},
        "record_type": lit(record_type),
        "campaign_platform": col("listed.platform"),
        "campaign_product": col("listed.product"),
        "has_errors": size(errors) > 0,
        "errors": errors,
    }
    columns = [
        column_exprs[field.name].cast(field.dataType).alias(field.name)
        for field in DASHBOARD_SCHEMA
    ]
    return with_taxonomy(records, campaigns).select(*columns)
