"""Audit table of all validation errors per CRM row. The daily job reports only one per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, size, when

from leadloom.functions.dates import iso_day
from leadloom.functions.labels import all_matching_labels, non_empty_strings
from leadloom.operators import crm
from leadloom.operators.grouping import salted_lookup_join
from leadloom.operators.sessions import has_user
from leadloom.rules import LeadRules
from leadloom.schemas import CRM_COLUMNS, USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import new_work_folder_path


def audit_crm_rows(
    crm_rows: DataFrame, sessions: DataFrame, campaigns: DataFrame, rules: LeadRules
) -> DataFrame:
    """Validate CRM rows, adding all error codes as ``errors`` and descriptions as ``messages``."""
    validated = crm.validate(crm_rows)
    unique_id_rows = (
        validated.groupBy("crm_id")
        .agg(F.min("line_id").alias("line_id"), count("*").alias("copies"))
        .filter(col("copies") == 1)
        .select("line_id", lit(True).alias("id_is_unique"))
    )
    known_products = campaigns.selectExpr(
        "product AS product_interest", "true AS product_is_known"
    )
    known_users = sessions.filter(has_user()).selectExpr(
        f"{USER_ID_COLUMN} AS user_id", "true AS user_is_known"
    )

    checks = _build_validation_checks(rules)
    errors = all_matching_labels(
        {code: is_invalid for code, (is_invalid, _) in checks.items()}
    )
    messages = non_empty_strings(
        *(when(is_invalid, message) for is_invalid, message in checks.values())
    )
    return (
        salted_lookup_join(
            validated, known_users.distinct(), "user_id", spread_by="line_id"
        )
        .join(unique_id_rows, "line_id", "left")
        .join(known_products.distinct(), "product_interest", "left")
        .select(*validated.columns, errors.alias("errors"), messages.alias("messages"))
    )


def _build_validation_checks(rules: LeadRules) -> dict[str, tuple[Column, Column]]:
    """Map each error code to its failure condition and error message."""
    known_statuses = [
        *rules.converted_statuses,
        *rules.qualified_statuses,
        *rules.nurturing_statuses,
    ]
    has_user_id = col("user_id") != ""
    has_crm_id = col("crm_id") != ""
    return {
        crm.MISSING_USER: (~has_user_id, lit("The user id is empty.")),
        crm.INVALID_SCORE: (
            col("score").isNull(),
            format_string("The score '%s' is not a whole number.", "lead_score"),
        ),
        "score_out_of_range": (
            ~col("score").between(crm.MIN_SCORE, crm.MAX_SCORE),
            format_string(
                f"The score %d is outside {crm.MIN_SCORE}-{crm.MAX_SCORE}.", "score"
            ),
        ),
        crm.MISSING_CRM_ID: (~has_crm_id, lit("The CRM id is empty.")),
        "repeated_crm_id": (
            has_crm_id & col("id_is_unique").isNull(),
            format_string("The CRM id '%s' is on more than one row.", "crm_id"),
        ),
        "invalid_date": (
            iso_day("date").isNull(),
            format_string(
                "The date '%s' is not a real day written as yyyy-MM-dd.", "date"
            ),
        ),
        "unlisted_status": (
            ~col("status").isin(known_statuses),
            format_string("The status '%s' is in no list of the rules.", "status"),
        ),
        "unknown_product": (
            (col("product_interest") != "") & col("product_is_known").isNull(),
            format_string(
                "No campaign advertises the product '%s'.", "product_interest"
            ),
        ),
        "not_in_analytics": (
            has_user_id & col("user_is_known").isNull(),
            format_string("The user '%s' is in neither analytics feed.", "user_id"),
        ),
    }


def silver_lead_audit(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write every CRM row and its errors to a new audit table, and return the errors per row."""
    warehouse = Warehouse(spark, data_dir)
    audited = audit_crm_rows(
        warehouse.table("crm_leads"),
        warehouse.sessions(),
        warehouse.campaigns(),
        warehouse.rules(),
    ).select(
        "line_id",
        *CRM_COLUMNS,
        "errors",
        "messages",
        (size("errors") == 0).alias("is_clean"),
    )

    table_path = table_path or new_work_folder_path(spark, "lead-audit")
    audited.write.parquet(table_path)
    audit_table = spark.read.schema(audited.schema).parquet(table_path)
    return audit_table.select("line_id", "crm_id", "errors", "is_clean")
