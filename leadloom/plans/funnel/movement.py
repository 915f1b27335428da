"""Lead changes and status transitions between CRM snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from leadloom.bounded import distinct_dates
from leadloom.functions.dates import date_array
from leadloom.functions.labels import all_matching_labels, first_matching_label
from leadloom.functions.text import zero_if_null, trimmed
from leadloom.operators.classification import is_converted
from leadloom.operators.markov import compute_first_passage_probabilities
from leadloom.operators.snapshots import (
    first_row_per_crm_id,
    get_lead_statuses,
    get_status_transitions,
)
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize

# last_interaction_days changes every week, so it is excluded from change detection.
_TRACKED_COLUMNS = (USER_ID_COLUMN, "status", "date", "lead_score", "product_interest")


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return one row per ``crm_id`` added, removed or changed between two full snapshots."""

    def prepare_snapshot(df: DataFrame, alias: str) -> DataFrame:
        leads = first_row_per_crm_id(df).withColumn(
            USER_ID_COLUMN, trimmed(USER_ID_COLUMN)
        )
        return leads.select("crm_id", struct(*_TRACKED_COLUMNS).alias(alias))

    old, new = col("old"), col("new")
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, otherwise="changed"
    )
    changed_columns = all_matching_labels(
        {column: old[column] != new[column] for column in _TRACKED_COLUMNS}
    )
    return (
        prepare_snapshot(old_snapshot, "old")
        .join(prepare_snapshot(new_snapshot, "new"), "crm_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "crm_id",
            change_type.alias("change_type"),
            changed_columns.alias("changed_cells"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
        )
    )


def crm_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leads added, removed or changed since the latest historical snapshot."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.table("crm_history")
    latest_date = history.agg(F.max("snapshot_date")).first()[0]
    previous_snapshot = history.filter(col("snapshot_date") == latest_date)
    return diff_snapshots(previous_snapshot, warehouse.table("crm_leads"))


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive weekly snapshots."""
    from_status_window = Window.partitionBy("snapshot_date", "from_status")
    return (
        get_status_transitions(Warehouse(spark, data_dir).table("crm_history"))
        .groupBy("snapshot_date", "from_status", "to_status")
        .agg(count("*").alias("leads"))
        .withColumn("share", col("leads") / F.sum("leads").over(from_status_window))
    )


def cohort_conversion_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative conversion rates by snapshot for each weekly cohort of new open leads."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.table("crm_history")
    snapshot_date = col("snapshot_date")
    converted_on = col("converted_on")
    cohorts = (
        get_lead_statuses(history)
        .groupBy("crm_id")
        .agg(
            F.min(snapshot_date).alias("cohort_date"),
            F.min(when(is_converted(warehouse.rules()), snapshot_date)).alias(
                "converted_on"
            ),
        )
        .filter(~converted_on.eqNullSafe(col("cohort_date")))
        .groupBy("cohort_date", converted_on)
        .count()
    )
    exploded_dates = explode(date_array(distinct_dates(history, snapshot_date)))
    return (
        cohorts.withColumn("snapshot_date", exploded_dates)
        .filter(snapshot_date >= col("cohort_date"))
        .groupBy("cohort_date", snapshot_date)
        .agg(
            F.sum("count").alias("cohort_size"),
            zero_if_null(
                F.sum(when(converted_on <= snapshot_date, col("count")))
            ).alias("converted"),
        )
        .withColumn("conversion_rate", col("converted") / col("cohort_size"))
    )


def status_conversion_outlook(
    spark: SparkSession, data_dir: str, weeks: int = 12
) -> DataFrame:
    """Forecast each open status's cumulative conversion probability by week from past transitions."""
    warehouse = Warehouse(spark, data_dir)
    rules = warehouse.rules()
    transitions = materialize(
        get_status_transitions(warehouse.table("crm_history"))
        .selectExpr("from_status AS source", "to_status AS target")
        .dropna()
        .filter(~is_converted(rules, "source"))
        .groupBy("source", "target")
        .count()
        .withColumn("moves", F.sum("count").over(Window.partitionBy("source")))
        .withColumn("weight", col("count") / col("moves"))
        .withColumn("is_goal", is_converted(rules, "target"))
    )
    cumulative_probability = F.sum(zero_if_null("chance")).over(
        Window.partitionBy("source").orderBy("steps")
    )
    return (
        transitions.select("source", "moves")
        .distinct()
        .withColumn("steps", explode(sequence(lit(1), lit(weeks))))
        .join(
            compute_first_passage_probabilities(transitions, weeks),
            ["source", "steps"],
            "left",
        )
        .withColumn("probability", least(cumulative_probability, lit(1.0)))
        .selectExpr("source AS status", "steps AS weeks", "moves", "probability")
    )
