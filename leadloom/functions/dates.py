"""Strict parsers for the date formats in the feeds and the CRM. Other formats return null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    find_in_set,
    lit,
    regexp_extract,
    substring,
    trunc,
    when,
)

from leadloom.functions.text import WHITE_SPACE, as_column, ascii_lower, null_if_empty

_YEAR = "(?!0000)[0-9]{4}"
_WHITESPACE_PATTERN = f"(?: |[{WHITE_SPACE}]+)"  # Try a single space first, as it is by far the most common case.
_ISO_DATE_PATTERN = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_MONTH_NAME_DATE_PATTERN = (
    rf"^[A-Za-z]{{3}}{_WHITESPACE_PATTERN}([0-9]{{1,2}}),{_WHITESPACE_PATTERN}{_YEAR}\z"
)
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def iso_day(text: Column | str) -> Column:
    """Parse a date in strict ISO format, such as ``2025-03-04``."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_name_day(text: Column | str) -> Column:
    """Parse a date such as ``Mar 4, 2025``, ignoring case and repeated inner whitespace."""
    day = null_if_empty(regexp_extract(text, _MONTH_NAME_DATE_PATTERN, 1))
    month = find_in_set(ascii_lower(substring(text, 1, 3)), lit(_MONTHS)).cast("string")
    year = substring(text, -4, 4)
    # Any other format makes the day null, and an unknown month maps to 0, so the cast returns null.
    return concat(year, lit("-"), month, lit("-"), day).try_cast("date")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from the given dates."""
    literals = ", ".join(f"'{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({literals}) AS array<date>)")
