"""Column expressions for labelling and bucketing rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, ceil, greatest, lit, log2, when

from leadloom.functions.text import or_empty


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to ``otherwise``."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true, in input order."""
    return non_empty_strings(
        *(when(condition, label) for label, condition in conditions.items())
    )


def non_empty_strings(*columns: Column) -> Column:
    """Return an array of non-null, non-empty strings. Unlike ``filter``, this supports codegen."""
    return array_remove(array(*map(or_empty, columns)), "")


def log2_bucket(count: Column | str) -> Column:
    """Return a count's log2 bucket index: 0 for null or below 1, then buckets 1, 2-3, 4-7, ..."""
    return ceil(log2(greatest(count, lit(0)).cast("double") + 1))
