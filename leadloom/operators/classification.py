"""Classify leads into funnel classes by ``status`` and ``lead_score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from leadloom.functions.labels import first_matching_label
from leadloom.rules import LeadRules
from leadloom.schemas import CRM

# Funnel classes in order of precedence.
CONVERTED, QUALIFIED, NURTURING, COLD = CLASSES = (
    "CONVERTED",
    "QUALIFIED",
    "NURTURING",
    "COLD",
)


def is_converted(rules: LeadRules, status_col: str = "status") -> Column:
    """Check whether the status exactly matches one of the converted statuses."""
    return col(status_col).isin(list(rules.converted_statuses))


def has_qualified_status(rules: LeadRules) -> Column:
    """Check whether the status is one of the qualified statuses, regardless of score."""
    return col("status").isin(list(rules.qualified_statuses))


def lead_class(rules: LeadRules) -> Column:
    """Return the lead's first matching class. Rules are inlined as literals in the query plan."""
    meets_threshold = col("lead_score") >= rules.qualified_lead_score_threshold
    return first_matching_label(
        {
            CONVERTED: is_converted(rules),
            QUALIFIED: has_qualified_status(rules) & meets_threshold,
            NURTURING: col("status").isin(list(rules.nurturing_statuses)),
        },
        otherwise=COLD,
    )


def classify_leads(records: DataFrame, rules: LeadRules) -> DataFrame:
    """Set ``lead_classification`` on CRM records, preserving it for other source systems."""
    output_col = "lead_classification"
    existing_value = col(output_col) if output_col in records.columns else lit("")
    is_lead = col("source_system") == CRM
    return records.withColumn(
        output_col, when(is_lead, lead_class(rules)).otherwise(existing_value)
    )
