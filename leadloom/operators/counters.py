"""Per-run data quality counters and alerts for low match rates.

The counters use aggregations rather than accumulators, so task retries and speculative
execution cannot cause double counting.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    substring_index,
    try_divide,
)

from leadloom.functions.dates import date_array
from leadloom.functions.text import zero_if_null
from leadloom.operators.classification import CLASSES
from leadloom.operators.crm import DUPLICATE, is_accepted
from leadloom.schemas import FEEDS

logger = logging.getLogger(__name__)

# Alert when the fraction of a run's leads found in the feeds is below this threshold.
MATCH_RATE_THRESHOLD = 0.70


def replicate_per_run(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Replicate each row once per run date, added as ``processing_date``."""
    return df.withColumn("processing_date", explode(date_array(run_dates)))


def compute_run_counters(
    feed_sizes: DataFrame,
    validated_crm: DataFrame,
    leads: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return ten counters per run as ``processing_date``, ``namespace``, ``name`` and ``value``.

    ``feed_sizes`` holds partial row counts in one column per feed. Both it and the enriched
    ``leads`` have a ``processing_date`` column; ``validated_crm`` is the same for every run.
    Duplicates passed validation, so they are not counted as discarded.
    """
    is_valid = is_accepted() | (col("reason") == DUPLICATE)
    crm_conditions = {
        "crm/records_processed": is_valid,
        "crm/records_discarded": ~is_valid,
    }
    feed_counts = [F.sum(feed).alias(f"{feed}/records_processed") for feed in FEEDS]
    lead_conditions = {
        "join/crm_matched": col("matched"),
        "join/crm_no_match": ~col("matched"),
        **{
            f"classify/{name.lower()}": col("lead_classification") == name
            for name in CLASSES
        },
    }
    date_col = "processing_date"
    return (
        replicate_per_run(
            validated_crm.agg(*_conditional_counts(crm_conditions)), run_dates
        )
        .join(feed_sizes.groupBy(date_col).agg(*feed_counts), date_col, "left")
        .join(
            leads.groupBy(date_col).agg(*_conditional_counts(lead_conditions)),
            date_col,
            "left",
        )
        .unpivot(date_col, None, "counter", "value")
        .select(
            date_col,
            substring_index("counter", "/", 1).alias("namespace"),
            substring_index("counter", "/", -1).alias("name"),
            zero_if_null("value").alias("value"),
        )
    )


def _conditional_counts(conditions: dict[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def with_match_rate(counts: DataFrame) -> DataFrame:
    """Add ``match_rate`` and ``alert``, computed from the ``matched`` and ``leads`` counts."""
    rate = try_divide("matched", "leads")
    alert = coalesce(rate < MATCH_RATE_THRESHOLD, lit(False))
    return counts.withColumns({"match_rate": rate, "alert": alert})


def log_match_rate_alerts(rates: DataFrame) -> None:
    """Log a warning for each alert in :func:`with_match_rate` output (one row per ``load_date``)."""
    for row in sorted(
        rates.filter("alert").select("load_date", "matched", "leads").collect()
    ):
        log_low_match_rate(*row)


def log_low_match_rate(run_date: date, matched_count: int, lead_count: int) -> None:
    """Log the low match rate warning that monitoring should alert on."""
    logger.warning(
        "%s: match rate %.1f%% is below the threshold of %.0f%% (%d of %d leads matched)",
        run_date,
        100 * matched_count / lead_count,
        100 * MATCH_RATE_THRESHOLD,
        matched_count,
        lead_count,
    )
