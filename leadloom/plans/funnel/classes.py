"""Lead classification reports for the current and historical rule versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from leadloom.functions.text import or_empty, zero_if_null
from leadloom.operators.classification import (
    CLASSES,
    classify_leads,
    has_qualified_status,
    is_converted,
    lead_class,
)
from leadloom.operators.crm import (
    MAX_SCORE,
    MIN_SCORE,
    get_accepted_leads,
    deduplicate_leads_by_user,
)
from leadloom.operators.ordering import with_preceding_sum
from leadloom.rules import RuleVersion
from leadloom.schemas import CRM, USER_ID_COLUMN
from leadloom.sources.config import read_rules
from leadloom.sources.warehouse import Warehouse


def lead_classification(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Classify the current leads using the latest stored rules, or ``rules_path`` if given."""
    warehouse = Warehouse(spark, data_dir)
    rules = read_rules(spark, rules_path) if rules_path else warehouse.rules()
    leads = classify_leads(
        warehouse.leads().withColumn("source_system", lit(CRM)), rules
    )
    return leads.select(
        USER_ID_COLUMN, "crm_id", "status", "lead_score", "lead_classification"
    )


def lead_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead score statistics per class, deriving the exact median from a histogram."""
    score = col("lead_score")
    count = col("count")
    preceding_count = col("ahead")
    histogram = (
        lead_classification(spark, data_dir)
        .groupBy("lead_classification", score)
        .count()
    )
    histogram = with_preceding_sum(
        histogram, "ahead", count, [score], ["lead_classification"]
    )
    class_sizes = histogram.groupBy("lead_classification").agg(
        F.sum(count).alias("leads")
    )

    def score_at(index_expr: str) -> Column:
        return F.max(when(preceding_count <= expr(index_expr), score)).cast(
            "decimal(20, 0)"
        )

    middle_scores_sum = score_at("(leads - 1) DIV 2") + score_at("leads DIV 2")
    total_score = F.sum(score.cast("decimal(20, 0)") * count)
    is_out_of_range = ~score.between(MIN_SCORE, MAX_SCORE)
    return (
        histogram.join(class_sizes, "lead_classification")
        .groupBy("lead_classification", "leads")
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            (total_score.cast("double") / col("leads")).alias("mean_score"),
            (middle_scores_sum.cast("double") / 2).alias("median_score"),
            zero_if_null(F.sum(when(is_out_of_range, count))).alias("out_of_range"),
        )
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by their class under each earlier rule version and under the latest version."""
    warehouse = Warehouse(spark, data_dir)
    versions = warehouse.rule_versions()
    latest = versions[-1]
    classifications = array(
        *(_classification_struct(version, "old_class") for version in versions)
    )
    old_class_window = Window.partitionBy("rules_version", "old_class")
    return (
        warehouse.leads()
        .select(inline(classifications), lead_class(latest.rules).alias("new_class"))
        .filter(col("rules_version") != latest.version)
        .groupBy("rules_version", "old_class", "new_class")
        .agg(F.count("*").alias("leads"))
        .withColumn("share", col("leads") / F.sum("leads").over(old_class_window))
    )


def weekly_funnel_as_of_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads per class in each weekly snapshot, using the rules effective on that date."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.table("crm_history")
    versions_desc = sorted(
        warehouse.rule_versions(), key=lambda v: (v.valid_from, v.version), reverse=True
    )
    snapshot_date = col("snapshot_date")
    effective_version = coalesce(
        *(
            when(snapshot_date >= v.valid_from, _version_literal(v))
            for v in versions_desc
        )
    )
    effective_class = coalesce(
        *(
            when(snapshot_date >= v.valid_from, lead_class(v.rules))
            for v in versions_desc
        )
    )

    counts = (
        deduplicate_leads_by_user(
            get_accepted_leads(history, "snapshot_date"), "snapshot_date"
        )
        .groupBy(snapshot_date, effective_class.alias("lead_classification"))
        .count()
    )
    class_window = Window.partitionBy("lead_classification").orderBy(snapshot_date)
    return (
        history.select(snapshot_date)
        .distinct()
        .withColumn("rules_version", effective_version)
        .filter(col("rules_version").isNotNull())
        .withColumn("lead_classification", explode(lit(list(CLASSES))))
        .join(counts, ["snapshot_date", "lead_classification"], "left")
        .withColumn("leads", zero_if_null("count"))
        .withColumn("weekly_change", col("leads") - lag("leads").over(class_window))
        .drop("count")
    )


def score_threshold_backtest(
    spark: SparkSession, data_dir: str, step: int = 5
) -> DataFrame:
    """Backtest QUALIFIED score thresholds on the first snapshot against later conversions."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.table("crm_history")
    rules = warehouse.rules()
    snapshot_date = col("snapshot_date")
    start_date = history.agg(F.min("snapshot_date")).first()[0]
    later_conversions = (
        history.withColumn("status", or_empty("status"))
        .filter((snapshot_date > start_date) & is_converted(rules))
        .select("crm_id", lit(True).alias("converts"))
        .distinct()
    )
    candidates = (
        get_accepted_leads(
            history.filter(snapshot_date == start_date), need_crm_id=True
        )
        .filter(has_qualified_status(rules) & ~is_converted(rules))
        .join(later_conversions, "crm_id", "left")
    )

    def evaluate_threshold(threshold: int) -> Column:
        meets_threshold = col("lead_score") >= threshold
        return struct(
            lit(threshold).alias("threshold"),
            count_if(meets_threshold).alias("qualified"),
            count_if(meets_threshold & col("converts")).alias("converted"),
        )

    threshold_metrics = array(
        *map(evaluate_threshold, range(MIN_SCORE, MAX_SCORE + 1, step))
    )
    return (
        candidates.agg(
            threshold_metrics.alias("trials"),
            F.count("converts").alias("all_converted"),
        )
        .select(inline("trials"), "all_converted")
        .withColumn("hit_rate", try_divide("converted", "qualified"))
        .withColumn("recall", try_divide("converted", "all_converted"))
        .drop("all_converted")
    )


def _version_literal(version: RuleVersion) -> Column:
    return lit(version.version).cast("bigint")


def _classification_struct(version: RuleVersion, field_name: str) -> Column:
    return struct(
        _version_literal(version).alias("rules_version"),
        lead_class(version.rules).alias(field_name),
    )
