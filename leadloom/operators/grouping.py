"""Skew-resistant deduplication and lookup joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, max_by, min_by, pmod, xxhash64

from leadloom.bounded import fits_in_broadcast
from leadloom.workspace import materialize

NUM_SALT_BUCKETS = 1024


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key, plus any ``extra_aggs``.

    ``order_by`` must be unique within a key, except for exact duplicates. Partial aggregation
    reduces a hot key to one row per task before the shuffle, and unused columns are pruned.
    """
    return _pick(min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the largest ``order_by``."""
    return _pick(max_by, df, keys, order_by, extra_aggs)


def _pick(
    agg_func: Callable[[str, Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs, *extra_aggs)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    *keys: str,
    spread_by: Column | str,
    scratch: str | None = None,
) -> DataFrame:
    """Materialize and left-join ``lookup``, a typically small table with one row per key."""
    return stored_lookup_join(
        df, materialize(lookup, scratch), *keys, spread_by=spread_by
    )


def stored_lookup_join(
    df: DataFrame, lookup: DataFrame, *keys: str, spread_by: Column | str
) -> DataFrame:
    """Left-join a materialized ``lookup``, with a broadcast join if it fits or else a salted join."""
    if fits_in_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), "left")
    return salted_lookup_join(df, lookup, *keys, spread_by=spread_by)


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, *keys: str, spread_by: Column | str
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, to a potentially skewed ``df``.

    Each key is salted with the hash of ``spread_by`` to distribute its rows across tasks. Lookup
    rows are replicated only to the salts in use for their key, so small keys do not fan out. This
    takes two passes over ``df``, which must therefore be deterministic.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")
