"""Conversion paths and channel attribution based on touches up to lead creation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
)

from leadloom.functions.dates import iso_day
from leadloom.functions.text import is_filled
from leadloom.operators.classification import is_converted
from leadloom.operators.grouping import stored_lookup_join
from leadloom.operators.markov import compute_absorption_stats
from leadloom.operators.membership import apply_bloom_filter
from leadloom.operators.ordering import with_preceding_max
from leadloom.operators.sessions import has_day, has_user
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead count and conversion rate of each channel path up to lead creation."""
    ordered_touches = sort_array(collect_list(struct("day", "channel")))
    return (
        _journey_touches(Warehouse(spark, data_dir))
        .filter(~col("channel").eqNullSafe(col("previous")))
        .groupBy(USER_ID_COLUMN, "is_converted")
        .agg(array_join(ordered_touches["channel"], " > ").alias("path"))
        .groupBy("path")
        .agg(count("*").alias("leads"), count_if("is_converted").alias("converted"))
        .withColumn("conversion_rate", col("converted") / col("leads"))
    )


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each channel by its removal effect: the drop in conversion probability without it.

    Removing a channel loses the walks that reach it and then convert. In a chain fitted to complete
    journeys, a channel's expected visits equal its observed visits. Dividing these by the expected
    visits of a walk starting at the channel gives the number of walks that reach it, so the chain
    is solved only once for all channels.
    """
    touches = _journey_touches(Warehouse(spark, data_dir))
    last_channels = (
        touches.filter("is_converted")
        .groupBy(USER_ID_COLUMN)
        .agg(F.max(_touch_struct())["channel"])
    )
    conversion_edges = last_channels.drop(USER_ID_COLUMN).withColumn("goal", lit(None))
    edges = (
        touches.select("previous", "channel")
        .union(conversion_edges)
        .toDF("source", "target")
    )
    edge_counts = materialize(
        edges.groupBy("source", "target").agg(count("*").alias("steps"))
    )

    channels = (
        edge_counts.dropna(subset="target")
        .groupBy("target")
        .sum("steps")
        .toDF("source", "visits")
    )
    transitions = edge_counts.join(channels, "source").withColumn(
        "weight", expr("steps / visits")
    )
    lost_conversions = materialize(
        compute_absorption_stats(channels, transitions)
        .join(channels, "source")
        .selectExpr(
            "source AS channel", "visits / own_visits * goal_chance AS wins_lost"
        )
    )
    (total_conversions,) = (
        edge_counts.filter("target IS NULL").agg(F.sum("steps")).first()
    )
    (total_lost_conversions,) = lost_conversions.agg(F.sum("wins_lost")).first()
    return lost_conversions.select(
        "channel",
        try_divide("wins_lost", lit(total_conversions or 0)).alias("removal_effect"),
        try_divide("wins_lost", lit(total_lost_conversions or 0)).alias("share"),
    )


def channel_touches(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Return distinct (user, day, channel) rows, pre-filtered by a Bloom filter on ``leads``."""
    return (
        apply_bloom_filter(
            sessions.filter(has_user() & is_filled("source_medium")),
            leads,
            USER_ID_COLUMN,
        )
        .filter(has_day())
        .select(USER_ID_COLUMN, "day", col("source_medium").alias("channel"))
        .distinct()
    )


def _journey_touches(warehouse: Warehouse) -> DataFrame:
    """Return each lead's distinct (day, channel) rows up to creation, with the ``previous`` channel.

    A shared login may have a huge number of channels, so journeys are range-partitioned to avoid skew.
    """
    leads = warehouse.leads().select(
        USER_ID_COLUMN,
        iso_day("date").alias("created"),
        is_converted(warehouse.rules()).alias("is_converted"),
    )
    leads = materialize(leads.dropna(subset="created"))
    touches = materialize(channel_touches(warehouse.sessions(), leads))
    touches = stored_lookup_join(
        touches, leads, USER_ID_COLUMN, spread_by=_touch_struct()
    ).filter("day <= created")
    with_previous = with_preceding_max(
        touches, "previous", _touch_struct(), ["day", "channel"], [USER_ID_COLUMN]
    )
    return with_previous.withColumn("previous", col("previous.channel"))


def _touch_struct() -> Column:
    return struct("day", "channel")
