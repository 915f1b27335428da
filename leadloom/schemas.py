"""Explicit schemas for the inputs and shared outputs. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
STRINGS = ArrayType(STRING)

# Values of ``source_system``.
GA4 = "ga4"
ADOBE = "adobe"
CRM = "crm"
ADS = "ads"
FEEDS = (GA4, ADOBE)

# The join key between feed rows and leads.
USER_ID_COLUMN = "analytics_user_id"


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``schemas`` and append ``columns`` as nullable fields."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for schema in schemas for field in schema] + extra_fields)


# Partition values of the directory that a feed row was delivered in.
DELIVERY_SCHEMA = build_schema(folder_account=STRING, load_date=DATE)

GA4_RECORD_SCHEMA = build_schema(
    property_id=STRING,
    property_name=STRING,
    date=STRING,
    custom_dimension_user_id=STRING,
    source_medium=STRING,
    campaign_name=STRING,
    sessions=LONG,
)

ADOBE_RECORD_SCHEMA = build_schema(
    report_suite_id=STRING,
    account_name=STRING,
    date=STRING,
    custom_user_id=STRING,
    marketing_channel=STRING,
    campaign=STRING,
    visits=LONG,
)

# The columns of a CRM export, in file order.
CRM_COLUMNS = (
    "analytics_user_id",
    "crm_id",
    "status",
    "date",
    "lead_score",
    "last_interaction_days",
    "product_interest",
)
CRM_RECORD_SCHEMA = build_schema(**dict.fromkeys(CRM_COLUMNS, STRING))

# A CRM row that passed validation.
LEAD_SCHEMA = build_schema(
    crm_id=STRING,
    analytics_user_id=STRING,
    status=STRING,
    date=STRING,
    lead_score=LONG,
    product_interest=STRING,
)

# The accepted leads of every CRM snapshot.
LEAD_HISTORY_SCHEMA = build_schema(LEAD_SCHEMA, snapshot_date=DATE)

SESSION_RECORD_SCHEMA = build_schema(
    analytics_user_id=STRING,
    date=STRING,
    account_id=STRING,
    account_name=STRING,
    source_medium=STRING,
    campaign_name=STRING,
    sessions=LONG,
)

# A normalized row from either feed. ``day`` is ``date`` parsed as a date, when valid.
SESSION_SCHEMA = build_schema(
    build_schema(source_system=STRING), DELIVERY_SCHEMA, SESSION_RECORD_SCHEMA, day=DATE
)

# The published table: the union of feed rows and enriched leads.
LEADS_TABLE_SCHEMA = build_schema(
    analytics_user_id=STRING,
    date=STRING,
    crm_id=STRING,
    status=STRING,
    lead_score=LONG,
    product_interest=STRING,
    campaign_name=STRING,
    account_id=STRING,
    account_name=STRING,
    source_medium=STRING,
    sessions=LONG,
    conversions=LONG,
    total_revenue=DOUBLE,
    source_system=STRING,
    lead_classification=STRING,
    processing_date=DATE,
    pipeline_run_id=STRING,
)

DEAD_LETTER_SCHEMA = build_schema(
    reason=STRING, source_system=STRING, raw_record=STRING, error_timestamp=STRING
)

INVALID_LINE_SCHEMA = build_schema(DELIVERY_SCHEMA, reason=STRING, line=STRING)

WAREHOUSE_TABLES = {
    "ga4_sessions": build_schema(DELIVERY_SCHEMA, GA4_RECORD_SCHEMA),
    "adobe_sessions": build_schema(DELIVERY_SCHEMA, ADOBE_RECORD_SCHEMA),
    "ga4_lines": build_schema(build_schema(line_id=LONG), DELIVERY_SCHEMA, line=STRING),
    "crm_leads": build_schema(build_schema(line_id=LONG), CRM_RECORD_SCHEMA),
    "crm_history": build_schema(
        build_schema(line_id=LONG, snapshot_date=DATE), CRM_RECORD_SCHEMA
    ),
    "crm_lines": build_schema(
        line_id=LONG, file_name=STRING, line_no=LONG, line=STRING
    ),
    "crm_corrections": build_schema(
        build_schema(correction_id=LONG, changed_at=TIMESTAMP), CRM_RECORD_SCHEMA
    ),
    "ad_spend": build_schema(
        report_id=LONG,
        load_date=DATE,
        platform=STRING,
        ad_id=LONG,
        spend_date=DATE,
        campaign_name=STRING,
        impressions=LONG,
        ad_clicks=LONG,
        spend_cents=LONG,
        conversions=LONG,
    ),
    "campaigns": build_schema(
        campaign_name=STRING,
        platform=STRING,
        product=STRING,
        start_date=DATE,
        end_date=DATE,
    ),
    "ingest_accounts": build_schema(folder_account=STRING),
    "lead_rules": build_schema(
        rules_version=LONG,
        valid_from=DATE,
        converted_statuses=STRINGS,
        qualified_statuses=STRINGS,
        nurturing_statuses=STRINGS,
        qualified_lead_score_threshold=LONG,
    ),
}
