"""Propensity model that predicts which open leads will convert in the next week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    floor,
    lead,
    lit,
    log,
    when,
)

from leadloom.bounded import distinct_dates
from leadloom.functions.dates import date_array
from leadloom.functions.labels import log2_bucket
from leadloom.functions.text import (
    is_filled,
    lower_cased,
    or_empty,
    zero_if_null,
    parse_integer,
    trimmed,
)
from leadloom.operators.classification import is_converted
from leadloom.operators.crm import MAX_SCORE, MIN_SCORE, get_accepted_leads
from leadloom.operators.grouping import lookup_join, salted_lookup_join
from leadloom.operators.sessions import has_campaign, has_user
from leadloom.operators.snapshots import snapshot_number
from leadloom.rules import LeadRules
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize

# Web activity lookback window by load date, up to and including the snapshot date.
_ACTIVITY_LOOKBACK_DAYS = 7

# Pseudocount of leads used to smooth each status's conversion rate towards the base rate.
_SMOOTHING_LEADS = 5


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each open lead in the latest snapshot converts by the next.

    Trains a logistic regression on pairs of consecutive snapshots. Features are point-in-time
    correct: they use only data loaded on or before their snapshot date.
    """
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.table("crm_history")
    snapshot_dates = distinct_dates(history, "snapshot_date")
    examples = materialize(
        _build_examples(
            history, warehouse.sessions(), warehouse.rules(), snapshot_dates
        )
    )
    leads_to_score = examples.filter(col("snapshot_date").isin(snapshot_dates[-1:]))
    return _predict(examples.filter(col("label").isNotNull()), leads_to_score)


def _binned_features() -> dict[str, Column]:
    """Return feature expressions, coarsely binned so that many leads share the same values."""
    has_score = col("lead_score").between(MIN_SCORE + 1, MAX_SCORE)
    return {
        "stage": lower_cased(trimmed("status")),
        "score": when(has_score, floor(col("lead_score") / 5)).otherwise(0),
        "lacks_score": (~has_score).cast("double"),
        "idle": log2_bucket("idle_days"),
        "visits": log2_bucket("recent_rows"),
        "saw_campaign": col("saw_campaign").eqNullSafe(True).cast("double"),
        "fell_back": col("ever_converted").cast("double"),
    }


def _build_examples(
    history: DataFrame,
    sessions: DataFrame,
    rules: LeadRules,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Build one row per open lead and snapshot. ``label`` is null if the next snapshot lacks the lead."""
    join_keys = ["crm_id", "snapshot_date"]
    parsed_history = history.withColumn(
        "idle_days", parse_integer("last_interaction_days")
    )
    leads = materialize(
        get_accepted_leads(parsed_history, "snapshot_date", need_crm_id=True)
        .filter(~is_converted(rules))
        .select(*join_keys, USER_ID_COLUMN, "status", "lead_score", "idle_days")
    )
    activity = _aggregate_recent_activity(sessions, snapshot_dates)
    return (
        salted_lookup_join(
            leads, activity, USER_ID_COLUMN, "snapshot_date", spread_by="crm_id"
        )
        .join(_get_lead_outcomes(history, rules, snapshot_dates), join_keys)
        .select(
            *join_keys,
            "label",
            *(feature.alias(name) for name, feature in _binned_features().items()),
        )
    )


def _aggregate_recent_activity(
    sessions: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    def is_within_lookback(snapshot_date: Column) -> Column:
        return datediff(snapshot_date, "load_date").between(
            0, _ACTIVITY_LOOKBACK_DAYS - 1
        )

    return (
        sessions.filter(has_user())
        .withColumn(
            "snapshot_date",
            explode(F.filter(date_array(snapshot_dates), is_within_lookback)),
        )
        .groupBy(USER_ID_COLUMN, "snapshot_date")
        .agg(
            count("*").alias("recent_rows"),
            bool_or(has_campaign()).alias("saw_campaign"),
        )
    )


def _get_lead_outcomes(
    history: DataFrame, rules: LeadRules, snapshot_dates: Sequence[date]
) -> DataFrame:
    lead_window = Window.partitionBy("crm_id").orderBy("snapshot_date")
    snapshot_index = snapshot_number(snapshot_dates)
    is_in_next_snapshot = lead(snapshot_index).over(lead_window) == snapshot_index + 1
    return (
        history.filter(is_filled("crm_id"))
        .withColumn("status", or_empty("status"))
        .groupBy("crm_id", "snapshot_date")
        .agg(bool_or(is_converted(rules)).alias("converted"))
        .withColumns(
            {
                "ever_converted": bool_or("converted").over(lead_window),
                "label": when(
                    is_in_next_snapshot,
                    lead("converted").over(lead_window).cast("double"),
                ),
            }
        )
    )


def _predict(labelled_examples: DataFrame, leads_to_score: DataFrame) -> DataFrame:
    feature_names = list(_binned_features())
    # Aggregate identical examples into weighted rows to keep optimizer iterations cheap at scale.
    training = materialize(
        labelled_examples.groupBy("label", *feature_names).agg(
            count("*").alias("weight")
        )
    )
    lead_count = F.sum("weight")
    conversion_count = F.sum(col("weight") * col("label"))
    num_examples, num_positives = training.agg(
        zero_if_null(lead_count), zero_if_null(conversion_count)
    ).first()
    base_rate = (num_positives + 1) / (num_examples + 2)
    if num_positives in (0, num_examples):
        # Fall back to the smoothed base rate if the training set is empty or has only one class.
        return leads_to_score.select("crm_id", lit(base_rate).alias("probability"))

    # Statuses are free text, so target-encode each as the log-odds of its conversion rate.
    smoothed_rate = (conversion_count + _SMOOTHING_LEADS * base_rate) / (
        lead_count + _SMOOTHING_LEADS
    )
    stage_rates = training.groupBy("stage").agg(smoothed_rate.alias("rate"))
    rate = coalesce("rate", lit(base_rate))
    features = [
        log(rate / (1 - rate)),
        *(col(name) for name in feature_names if name != "stage"),
    ]

    training_vectors = training.join(stage_rates, "stage").withColumn(
        "features", array_to_vector(array(*features))
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1 / num_examples, tol=1e-4
    ).fit(training_vectors)
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        coef * feature for coef, feature in zip(coefficients, features, strict=True)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    leads_with_rates = lookup_join(
        leads_to_score, stage_rates, "stage", spread_by="crm_id"
    )
    return leads_with_rates.select("crm_id", probability.alias("probability"))
