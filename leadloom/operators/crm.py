"""Validation and deduplication of CRM rows.

A *CRM row* has seven string fields and a ``line_id`` that gives its position in its snapshot.
A *lead* is a row that passed validation, with typed values. All other columns pass through.
``partition_cols`` names the columns that identify a snapshot when several are processed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    json_tuple,
    lit,
    struct,
    to_json,
    when,
)

from leadloom.functions.labels import first_matching_label
from leadloom.functions.records import csv_cells
from leadloom.functions.text import (
    is_filled,
    or_empty,
    null_if_empty,
    parse_integer,
    trimmed,
)
from leadloom.operators.grouping import first_per_key, last_per_key
from leadloom.schemas import CRM, CRM_COLUMNS, USER_ID_COLUMN

# Rejection reasons.
MISSING_USER = "missing_analytics_user_id"
INVALID_SCORE = "invalid_lead_score"
MISSING_CRM_ID = "missing_crm_id"
DUPLICATE = "duplicate_crm_id"

# Expected score range. Out-of-range scores are reported, not rejected.
MIN_SCORE, MAX_SCORE = 0, 100

_VALIDATION_COLUMNS = ("user_id", "score", "reason")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into CRM rows, skipping each file's header and empty lines.

    Fields are mapped by position: missing ones default to ``''`` and extra ones are ignored.
    """
    passthrough_cols = [
        name for name in lines.columns if name not in ("file_name", "line_no", "line")
    ]
    records = lines.filter((col("line_no") != 1) & (col("line") != ""))
    return cells_to_columns(
        records.select(*passthrough_cols, csv_cells("line").alias("cells"))
    )


def cells_to_columns(records: DataFrame) -> DataFrame:
    """Expand the ``cells`` array of each record into the CRM columns."""
    crm_cols = [
        or_empty(get("cells", index)).alias(name)
        for index, name in enumerate(CRM_COLUMNS)
    ]
    return records.select("*", *crm_cols).drop("cells")


def validate(rows: DataFrame, *, need_crm_id: bool = False) -> DataFrame:
    """Add the trimmed ``user_id``, the numeric ``score`` and the rejection ``reason``, if any.

    Null fields become ``''``, and an empty score defaults to 0. Jobs that track leads over time
    set ``need_crm_id``, because rows without a ``crm_id`` cannot be identified.
    """
    cleaned = rows.withColumns(
        {
            **{name: or_empty(name) for name in CRM_COLUMNS},
            "user_id": trimmed(or_empty(USER_ID_COLUMN)),
            "score": when(
                is_filled("lead_score"), parse_integer("lead_score")
            ).otherwise(0),
        }
    )
    rejection_rules = {
        MISSING_USER: col("user_id") == "",
        INVALID_SCORE: col("score").isNull(),
    }
    if need_crm_id:
        rejection_rules[MISSING_CRM_ID] = col("crm_id") == ""
    return cleaned.withColumn("reason", first_matching_label(rejection_rules))


def validate_and_flag_duplicates(
    rows: DataFrame, *partition_cols: str, need_crm_id: bool = False
) -> DataFrame:
    """Validate all rows, then flag the valid rows after the first per ``crm_id`` as duplicates.

    Validation runs first, so an invalid row never displaces a valid one. First occurrences are
    joined back on the unique ``line_id`` to avoid skew from a heavily duplicated ``crm_id``.
    """
    validated = validate(rows, need_crm_id=need_crm_id)
    first_occurrences = (
        validated.filter(is_accepted())
        .groupBy(*partition_cols, "crm_id")
        .agg(F.min("line_id").alias("line_id"))
        .select(*partition_cols, "line_id", lit(True).alias("_wins"))
    )
    reason = coalesce("reason", when(col("_wins").isNull(), DUPLICATE))
    flagged = validated.join(first_occurrences, ["line_id", *partition_cols], "left")
    return flagged.withColumn("reason", reason).drop("_wins")


def is_accepted() -> Column:
    """Return a predicate for validated rows that have no rejection reason."""
    return col("reason").isNull()


def to_leads(validated: DataFrame) -> DataFrame:
    """Return the accepted rows of a validated DataFrame as typed leads."""
    passthrough_cols = [
        name
        for name in validated.columns
        if name not in (*CRM_COLUMNS, *_VALIDATION_COLUMNS)
    ]
    return validated.filter(is_accepted()).select(*passthrough_cols, *_lead_fields())


def to_dead_letters(
    validated: DataFrame, error_timestamp: Column, *passthrough_cols: Column | str
) -> DataFrame:
    """Return the rejected rows of a validated DataFrame as dead-letter records.

    ``raw_record`` holds the original fields, or the typed lead if the row was a valid duplicate.
    """
    json_options = {"ignoreNullFields": "false"}
    raw_record = when(
        col("reason") == DUPLICATE, to_json(struct(*_lead_fields()), json_options)
    ).otherwise(to_json(struct(*CRM_COLUMNS)))
    return validated.filter(~is_accepted()).select(
        *passthrough_cols,
        "reason",
        lit(CRM).alias("source_system"),
        raw_record.alias("raw_record"),
        error_timestamp.alias("error_timestamp"),
    )


def with_record_fields(dead_letters: DataFrame, *fields: str) -> DataFrame:
    """Extract ``fields`` from each dead letter's ``raw_record`` JSON as string columns."""
    return dead_letters.select("*", json_tuple("raw_record", *fields).alias(*fields))


def get_accepted_leads(
    rows: DataFrame, *partition_cols: str, need_crm_id: bool = False
) -> DataFrame:
    """Return the first valid row per ``crm_id``, for jobs that do not need the rejected rows."""
    leads = to_leads(validate(rows, need_crm_id=need_crm_id))
    return first_per_key(leads, ["crm_id", *partition_cols], "line_id")


def deduplicate_leads_by_user(leads: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate leads by user ID, keeping the first occurrence."""
    return first_per_key(leads, [USER_ID_COLUMN, *partition_cols], "line_id")


def correction_sort_key() -> Column:
    """Return the sort key for a lead's corrections: edit time, then arrival order."""
    return struct("changed_at", "correction_id")


def get_latest_corrections(validated: DataFrame) -> DataFrame:
    """Return the latest accepted correction per ``crm_id`` as a typed lead."""
    return last_per_key(to_leads(validated), ["crm_id"], correction_sort_key())


def _lead_fields() -> list[Column | str]:
    return [
        col("user_id").alias(USER_ID_COLUMN),
        "crm_id",
        "status",
        "date",
        col("score").alias("lead_score"),
        null_if_empty("product_interest").alias("product_interest"),
    ]
