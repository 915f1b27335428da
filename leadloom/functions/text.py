"""Column expressions for null handling, whitespace and case normalization, and number parsing."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_extract,
    repeat,
    replace,
    rtrim,
    transform,
    translate,
    when,
)

# Every character that Unicode treats as whitespace or as a line, paragraph or field separator.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_DIGITS_PATTERN = r"^[0-9]{1,18}\z"
_GROUPED_INTEGER_PATTERN = r"^[+-]?[0-9]++(?:_[0-9]++)*+\z"
_DECIMAL_NUMBER_PATTERN = r"^([+-]?)([0-9]++)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor ``''``; ``' '`` passes. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(as_column(text), lit(""))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` strips only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_cased(text: Column | str) -> Column:
    """Convert the text to lowercase.

    Spark's ``lower`` spends many seconds building Unicode tables when an executor first calls it,
    so it is used only for non-ASCII text.
    """
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, ascii_lower(text)).otherwise(lower(text))


def composed_lower(text: Column | str) -> Column:
    """Normalize the text to Unicode NFC and lowercase it. Spark has no built-in for NFC."""

    @pandas_udf("string")
    def normalize_and_lower(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return normalize_and_lower(text)


def parse_integer(text: Column | str) -> Column:
    """Parse an integer, allowing padding, a sign and underscores (``' +42 '``, ``'1_000'``).

    Return null for anything else, including fractions, exponents and values that overflow 64 bits.
    """
    text, stripped = as_column(text), trimmed(text)
    # Fast path: nearly all values are plain digits and need no cleaning.
    return when(is_plain_digits(text), text.try_cast("bigint")).when(
        stripped.rlike(_GROUPED_INTEGER_PATTERN),
        replace(stripped, lit("_")).try_cast("bigint"),
    )


def is_plain_digits(text: Column | str) -> Column:
    """Check whether the text consists of 1 to 18 digits, which always fit in a bigint."""
    return as_column(text).rlike(_PLAIN_DIGITS_PATTERN)


def parse_whole_number(text: Column | str) -> Column:
    """Parse an integer in decimal or scientific notation (``4``, ``3.0``, ``1.2E7``).

    Parsing is exact, with no rounding. Anything else, including ``1e-20``, returns null.
    """

    def to_bigint(number: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(number, _DECIMAL_NUMBER_PATTERN, group)
            for group in range(1, 5)
        )
        digits = rtrim(concat(integer_part, fraction), lit("0"))
        shift = (
            when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
        )
        trailing_zeros = length(integer_part) + shift - length(digits)
        expanded = concat(sign, digits, repeat(lit("0"), trailing_zeros.cast("int")))
        is_number = integer_part != ""
        return when(is_number & (digits == ""), 0).when(
            is_number & trailing_zeros.between(0, 18), expanded.try_cast("bigint")
        )

    # Bind the input to a lambda argument so it is evaluated once rather than per reference.
    return transform(array(text), to_bigint)[0]
