"""Decoding and normalization of the GA4 and Adobe feeds to :data:`leadloom.schemas.SESSION_SCHEMA`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, map_contains_key, when

from leadloom.functions.dates import iso_day, month_name_day
from leadloom.functions.labels import first_matching_label
from leadloom.functions.records import (
    is_json_value,
    get_raw_json_value,
    with_json_fields,
)
from leadloom.functions.text import (
    is_filled,
    is_plain_digits,
    or_empty,
    zero_if_null,
    parse_whole_number,
    trimmed,
)
from leadloom.schemas import (
    ADOBE,
    DELIVERY_SCHEMA,
    GA4,
    GA4_RECORD_SCHEMA,
    USER_ID_COLUMN,
)

# Default values for missing GA4 keys. Explicit nulls are preserved.
_GA4_DEFAULTS = {"date": "", "source_medium": "", "sessions": "0"}

# A GA4 line is rejected if any of these keys is missing.
_GA4_REQUIRED_KEYS = ("property_id", "property_name")


def decode_ga4_lines(lines: DataFrame) -> DataFrame:
    """Parse the seven GA4 fields from each ``line``, adding a rejection ``reason`` if invalid."""
    fields = col("fields")

    def is_missing(key: str) -> Column:
        return fields[key].isNull() & ~map_contains_key(fields, key)

    values = {key: fields[key] for key in GA4_RECORD_SCHEMA.names}
    for key, default in _GA4_DEFAULTS.items():
        values[key] = coalesce(values[key], when(is_missing(key), default))

    parse_error = first_matching_label(
        {"blank_line": trimmed("line") == "", "not_an_object": is_json_value("line")},
        otherwise="malformed_json",
    )
    missing_key_error = first_matching_label(
        {f"missing_{key}": is_missing(key) for key in _GA4_REQUIRED_KEYS}
    )
    reason = when(fields.isNull(), parse_error).otherwise(missing_key_error)
    # Fast path: nearly all counts are plain digits. Only the rest require re-parsing the line.
    session_count = when(
        is_plain_digits("sessions"), col("sessions").try_cast("bigint")
    ).when(
        isnotnull("sessions"),
        parse_whole_number(get_raw_json_value("line", "sessions")),
    )
    return (
        with_json_fields(lines)
        .withColumns({**values, "reason": reason})
        .withColumn("sessions", session_count)
        .drop("fields")
    )


def normalize_ga4(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Map GA4 rows to the session schema. The date string is preserved even if malformed."""
    return df.select(
        lit(GA4).alias("source_system"),
        *DELIVERY_SCHEMA.names,
        or_empty("custom_dimension_user_id").alias(USER_ID_COLUMN),
        "date",
        col("property_id").alias("account_id"),
        col("property_name").alias("account_name"),
        "source_medium",
        "campaign_name",
        "sessions",
        iso_day("date").alias("day"),
        *passthrough_cols,
    )


def normalize_adobe(df: DataFrame) -> DataFrame:
    """Map Adobe rows to the session schema. Dates become ISO strings, or ``''`` if unparseable."""
    day = month_name_day("date")
    return df.select(
        lit(ADOBE).alias("source_system"),
        *DELIVERY_SCHEMA.names,
        or_empty("custom_user_id").alias(USER_ID_COLUMN),
        or_empty(day.cast("string")).alias("date"),
        col("report_suite_id").alias("account_id"),
        "account_name",
        col("marketing_channel").alias("source_medium"),
        col("campaign").alias("campaign_name"),
        col("visits").alias("sessions"),
        day.alias("day"),
    )


def has_user() -> Column:
    """Return a predicate for session rows that are not anonymous."""
    return col(USER_ID_COLUMN) != ""


def has_campaign() -> Column:
    """Return a predicate for rows tagged with a campaign."""
    return is_filled("campaign_name")


def has_day() -> Column:
    """Return a predicate for rows with a valid calendar date."""
    return col("day").isNotNull()


def total_sessions(condition: Column | None = None) -> Column:
    """Return an aggregate that sums session counts, treating nulls as 0 and including negatives."""
    session_count = (
        col("sessions") if condition is None else when(condition, col("sessions"))
    )
    return zero_if_null(F.sum(session_count))
