"""Bloom filters for pre-filtering the large side of a join before the shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of rows in the filter (two longs each), regardless of the number of members.
FILTER_WORDS = 1 << 22


def with_bloom_filter_match(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Add ``may_match``: true for every row whose ``key`` is in ``members``, plus false positives.

    The members are broadcast as a Bloom filter in which each sets four bits of one 64-bit word.
    The false positive rate is about 1% with twenty million members.
    """
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 24) % FILTER_WORDS
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = members.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        rows.withColumn("_word", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
        .withColumn("may_match", col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def apply_bloom_filter(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Keep the rows flagged by :func:`with_bloom_filter_match`. An exact join must follow."""
    return (
        with_bloom_filter_match(rows, members, key)
        .filter("may_match")
        .drop("may_match")
    )
