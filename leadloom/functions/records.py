"""CSV and JSON line parsers that are stricter than Spark's built-in readers."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from leadloom.functions.text import as_column

# In a quoted cell, "" is an escaped quote. An unclosed quote extends to the end of the line.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_LEADING_QUOTED_PART = rf'^"({_QUOTED_TEXT})"?'

_JSON_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Appended to each line before parsing. It is random so that input data cannot spoof it.
_SENTINEL = secrets.token_hex(8)


def csv_cells(line: Column | str) -> Column:
    """Split a CSV line into cells. Quoting applies only to cells that start with a quote."""
    line = as_column(line)
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote_cell)).otherwise(
        split(line, ",")
    )


def _unquote_cell(cell: Column) -> Column:
    content = regexp_replace(cell, _LEADING_QUOTED_PART, "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` column that maps the top-level keys of each ``line`` to string values.

    It is null unless the line is exactly one valid JSON object. Unlike a struct, the map
    distinguishes a missing key from a null value.
    """
    # A generator prevents Spark from reparsing the line for every filter on the result.
    parse_expr = explode_outer(
        array(_parse_with_sentinel("line", "map<string, string>"))
    )
    pair = col("fields")
    is_valid = (size(pair) == 2) & (get(pair, 1)["end"] == _SENTINEL)
    parsed = lines.withColumn("fields", parse_expr)
    return parsed.withColumn("fields", when(is_valid, get(pair, 0)))


def get_raw_json_value(line: Column | str, key: str) -> Column:
    """Extract a JSON field as a string, preserving the original representation of numbers.

    Numbers are quoted before parsing because Spark would convert fractional ones to doubles.
    """
    quoted = regexp_replace(line, _JSON_STRING_OR_NUMBER, '"$1$2"')
    return from_json(quoted, "map<string, string>")[key]


def is_json_value(line: Column | str) -> Column:
    """Check whether the line is exactly one valid JSON value of any type. Never returns null."""
    pair = _parse_with_sentinel(line, "string")
    return ((size(pair) == 2) & get(pair, 1).contains(_SENTINEL)).eqNullSafe(True)


def _parse_with_sentinel(line: Column | str, element_type: str) -> Column:
    """Parse ``[<line>, <sentinel>]`` as a JSON array.

    Spark stops reading after the first JSON value and ignores trailing content. The sentinel is
    the second array element only if the line contains exactly one complete value.
    """
    wrapped = concat(lit("["), line, lit(f',{{"end":"{_SENTINEL}"}}]'))
    return from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)
