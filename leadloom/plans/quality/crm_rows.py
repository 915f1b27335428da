"""Reports on CRM row validation outcomes and rows that need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    xxhash64,
)

from leadloom.bounded import distinct_dates
from leadloom.functions.labels import all_matching_labels, first_matching_label
from leadloom.functions.text import is_filled
from leadloom.operators.crm import (
    DUPLICATE,
    is_accepted,
    validate_and_flag_duplicates,
    validate,
)
from leadloom.operators.grouping import first_per_key, salted_lookup_join
from leadloom.operators.snapshots import snapshot_number
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize


def crm_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CRM row's outcome, including rows dropped because their user already has a lead.

    For rows dropped as duplicates by CRM id or user, ``winner_line_id`` is the line kept at that step.
    """
    validated = validate(Warehouse(spark, data_dir).table("crm_leads"))
    valid = validated.filter(is_accepted()).select("line_id", "crm_id", "user_id")
    deduplicated = materialize(first_per_key(valid, ["crm_id"], "line_id"))
    is_duplicate = col("line_id") != col("winner_line_id")

    first_line_per_crm_id = deduplicated.select(
        "crm_id", col("line_id").alias("winner_line_id")
    )
    duplicates = (
        salted_lookup_join(valid, first_line_per_crm_id, "crm_id", spread_by="line_id")
        .filter(is_duplicate)
        .select("line_id", lit(DUPLICATE).alias("outcome"), "winner_line_id")
    )
    first_line_per_user = deduplicated.groupBy("user_id").agg(
        F.min("line_id").alias("winner_line_id")
    )
    lead_outcomes = salted_lookup_join(
        deduplicated, first_line_per_user, "user_id", spread_by="line_id"
    ).select(
        "line_id",
        first_matching_label({"shadowed_user": is_duplicate}, otherwise="loaded").alias(
            "outcome"
        ),
        when(is_duplicate, col("winner_line_id")).alias("winner_line_id"),
    )
    invalid = validated.filter(~is_accepted()).select(
        "line_id", col("reason").alias("outcome")
    )
    return lead_outcomes.unionByName(duplicates).unionByName(
        invalid, allowMissingColumns=True
    )


def duplicate_lead_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate CRM ids and the fields whose conflicting values are lost in deduplication."""
    compared_columns = {
        USER_ID_COLUMN: "user_id",
        "status": "status",
        "date": "date",
        "lead_score": "score",
        "product_interest": "product_interest",
    }
    conflict_conditions = {
        field: F.min(column) != F.max(column)
        for field, column in compared_columns.items()
    }
    return (
        validate(Warehouse(spark, data_dir).table("crm_leads"))
        .filter(is_accepted())
        .groupBy("crm_id")
        .agg(
            count("*").alias("copies"),
            F.min("line_id").alias("kept_line_id"),
            all_matching_labels(conflict_conditions).alias("conflicts"),
            min_by("score", "line_id").alias("kept_score"),
            F.max("score").alias("best_score"),
        )
        .filter(col("copies") > 1)
    )


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leads with no valid row in the latest snapshot and their consecutive weeks blocked."""
    history = Warehouse(spark, data_dir).table("crm_history")
    snapshot_dates = distinct_dates(history, "snapshot_date")
    weekly_outcomes = (
        validate(history.filter(is_filled("crm_id")))
        .groupBy("crm_id", "snapshot_date")
        .agg(
            bool_and(~is_accepted()).alias("blocked"),
            min_by("reason", "line_id").alias("reason"),
        )
    )
    # A snapshot is in the current streak if the lead is blocked in it and in every later snapshot.
    latest_first_window = Window.partitionBy("crm_id").orderBy(desc("snapshot_date"))
    recency_rank = len(snapshot_dates) - snapshot_number(snapshot_dates) + 1
    in_current_streak = count_if("blocked").over(latest_first_window) == recency_rank
    snapshot_date = col("snapshot_date")
    return (
        weekly_outcomes.withColumn("in_run", in_current_streak)
        .groupBy("crm_id")
        .agg(
            max_by("reason", snapshot_date).alias("reason"),
            count_if("in_run").alias("snapshots_blocked"),
            F.min(when(col("in_run"), snapshot_date)).alias("blocked_since"),
            F.max(when(~col("blocked"), snapshot_date)).alias("last_valid"),
        )
        .filter(col("snapshots_blocked") > 0)
    )


def dead_letter_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejected CRM rows, stratified by snapshot and reason.

    Rows are selected by a hash of their id, so partitioning does not change the sample. ``weight``
    is the number of rejected rows that each sampled row represents.
    """
    stratum_keys = ["snapshot_date", "reason"]
    validated = validate_and_flag_duplicates(
        Warehouse(spark, data_dir).table("crm_history"), "snapshot_date"
    )
    rejected = materialize(
        validated.filter(~is_accepted()).select("line_id", *stratum_keys)
    )
    stratum_sizes = rejected.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_rows")
    )
    # Spark applies the limit in every task before the shuffle, so large strata do not cause skew.
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "line_id"), "line_id"
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return (
        rejected.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select("line_id", *stratum_keys, "stratum_rows", weight.alias("weight"))
    )
