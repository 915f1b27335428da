"""Lookalike scoring to find non-lead visitors who behave like converted leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    desc,
    format_string,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from leadloom.functions.labels import log2_bucket
from leadloom.functions.text import null_if_empty, zero_if_null, trimmed
from leadloom.operators.classification import is_converted
from leadloom.operators.grouping import lookup_join
from leadloom.operators.ordering import with_preceding_sum
from leadloom.operators.sessions import has_user
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize

# Pseudocount added to a trait's observed and expected seed counts to shrink its lift towards 1.
_SMOOTHING_SEEDS = 10

_TRAIT_TYPES = ("campaign", "channel", "activity")


def lookalike_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank visitors who are not in the CRM by similarity to converted leads."""
    warehouse = Warehouse(spark, data_dir)
    seed_users = (
        warehouse.leads().filter(is_converted(warehouse.rules())).select(USER_ID_COLUMN)
    )
    crm_users = (
        warehouse.table("crm_leads")
        .select(trimmed(USER_ID_COLUMN).alias(USER_ID_COLUMN))
        .distinct()
    )
    prospects = materialize(
        score_lookalikes(warehouse.sessions(), seed_users).join(
            crm_users, USER_ID_COLUMN, "left_anti"
        )
    )
    ranked = with_preceding_sum(
        prospects, "ahead", lit(1), [desc("score"), USER_ID_COLUMN]
    )
    return ranked.select((col("ahead") + 1).alias("rank"), *prospects.columns)


def score_lookalikes(sessions: DataFrame, seed_users: DataFrame) -> DataFrame:
    """Score each user by trait similarity to ``seed_users``, which must contain distinct users.

    A trait is a campaign, channel or activity level. Its lift is its frequency among seed users
    relative to all users. ``score`` is the user's mean log lift per trait type, summed over the
    three types; 0 represents an average user. ``top_trait`` is the user's trait with the highest
    lift.
    """
    traits = materialize(_extract_user_traits(sessions))
    trait_counts = materialize(
        lookup_join(
            traits,
            seed_users.withColumn("is_seed", lit(True)),
            USER_ID_COLUMN,
            spread_by="trait",
        )
        .groupBy("kind", "trait")
        .agg(count("*").alias("users"), count("is_seed").alias("seeds"))
    )
    # Each user has exactly one activity level, so these counts sum to the total population.
    activity_counts = trait_counts.filter(col("kind") == "activity")
    seed_share = (
        activity_counts.agg(try_divide(F.sum("seeds"), F.sum("users"))).first()[0]
        or 0.0
    )
    lift = (col("seeds") + _SMOOTHING_SEEDS) / (
        col("users") * seed_share + _SMOOTHING_SEEDS
    )
    # Use exact decimals so that the sums and the ranking do not depend on row order.
    lifts = trait_counts.select(
        "kind", "trait", log(lift).cast("decimal(12, 9)").alias("log_lift")
    )

    mean_log_lifts = (
        zero_if_null(avg(when(col("kind") == trait_type, col("log_lift"))))
        for trait_type in _TRAIT_TYPES
    )
    label = concat_ws(": ", "kind", "trait").alias("label")
    return (
        lookup_join(traits, lifts, "kind", "trait", spread_by=USER_ID_COLUMN)
        .groupBy(USER_ID_COLUMN)
        .agg(
            sum(mean_log_lifts).cast("double").alias("score"),
            F.max(struct("log_lift", label))["label"].alias("top_trait"),
        )
    )


def _extract_user_traits(sessions: DataFrame) -> DataFrame:
    """Return each user's distinct campaigns, distinct channels and log2-bucketed row count."""
    trait_values = [
        null_if_empty("campaign_name"),
        null_if_empty("source_medium"),
        lit(""),
    ]
    trait_structs = [
        struct(lit(trait_type).alias("kind"), value.alias("trait"))
        for trait_type, value in zip(_TRAIT_TYPES, trait_values, strict=True)
    ]
    activity_level = format_string("level %d", log2_bucket("count"))
    trait = when(col("kind") == "activity", activity_level).otherwise(col("trait"))
    return (
        sessions.filter(has_user())
        .select(USER_ID_COLUMN, inline(array(*trait_structs)))
        .filter(col("trait").isNotNull())
        .groupBy(USER_ID_COLUMN, "kind", "trait")
        .count()
        .select(USER_ID_COLUMN, "kind", trait.alias("trait"))
    )
