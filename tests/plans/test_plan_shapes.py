"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from leadloom import bounded
from leadloom.catalog import QUERIES
from leadloom.operators.crm import validate_and_flag_duplicates
from leadloom.operators.sessions import decode_ga4_lines
from leadloom.plans.attribution.journeys import channel_touches
from leadloom.plans.attribution.multi_touch import campaign_touches
from leadloom.plans.daily import load
from leadloom.sources.lines import add_line_numbers
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import ExecutorCache, materialize
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    name_of,
    rows_of,
    session,
    make_session_df,
    settings,
)


@pytest.fixture
def plan_of(spark, capsys):
    """Disable automatic broadcast joins and yield a function that returns a DataFrame's physical plan."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_attribution_prunes_columns_and_reuses_shuffles(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["first_touch_attribution"](spark, small_dir))
    assert (
        "struct<date:string,custom_dimension_user_id:string,campaign_name:string>"
        in plan
    )
    assert "product_interest" not in plan
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        3,
        3,
    )
    assert not re.search("Window|Python|Broadcast|Cartesian", plan)


def test_account_and_load_date_filters_are_pushed_down_to_both_feed_scans(
    spark, small_dir, plan_of
):
    plan = plan_of(Warehouse(spark, small_dir).ingested_sessions([day(31)]))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert len(pushed_filters) == 2
    assert all(
        "In(folder_account" in filters and "load_date,2025-03-31" in filters
        for filters in pushed_filters
    )


def test_duplicate_detection_uses_partial_aggregation_instead_of_window(
    spark, small_dir, plan_of
):
    plan = plan_of(
        validate_and_flag_duplicates(Warehouse(spark, small_dir).table("crm_leads"))
    )
    assert re.findall(r"Left keys \[1\]: \[(\w+)#", plan) == ["line_id"]
    assert "partial_min" in plan and "Window" not in plan


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("touches", [campaign_touches, channel_touches], ids=name_of)
def test_non_lead_visitors_are_filtered_before_single_feed_shuffle(
    spark, small_dir, plan_of, touches, broadcast_limit
):
    warehouse = Warehouse(spark, small_dir)
    leads_df = materialize(warehouse.leads())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        touches_df = touches(warehouse.sessions(), leads_df)
        plan = plan_of(touches_df)
    assert re.findall(r"Location: .*/(\w+)_sessions.parquet", plan) == ["ga4", "adobe"]
    assert len(re.findall(r"hashpartitioning\(analytics_user_id", plan)) == 1
    assert (
        plan.index("Exchange") < plan.index("BroadcastHashJoin")
        and "SortMerge" not in plan
    )
    assert touches_df.join(leads_df, "analytics_user_id", "left_anti").isEmpty()


def test_feed_rows_are_counted_and_shuffled_before_any_sort(spark, plan_of):
    sessions_df = make_session_df(
        spark,
        *[session("ada", 2, "spring", loaded=5)] * 2,
        session("ada", 3, "autumn", loaded=5),
        session("ada", 1, loaded=5),
        session("ada", 1, "summer", loaded=6, date=""),
        session("stranger", 1, "winter", loaded=5),
    ).withColumnRenamed("load_date", "processing_date")
    visits_df = load._aggregate_visits_per_run(
        sessions_df, make_df(spark, [("ada",)], "analytics_user_id string")
    )
    assert (
        re.search(r"^\(\d+\) (Sort|Exchange)", plan_of(visits_df), re.MULTILINE)[1]
        == "Exchange"
    )
    assert rows_of(visits_df, "analytics_user_id", "ga4", "touch.campaign_name") == [
        ("", 1, None),
        ("ada", 1, None),
        ("ada", 4, "spring"),
    ]


def test_replicated_leads_are_ordered_by_date_within_each_partition(spark):
    run_dates = [day(1), day(2), day(3)]
    leads_df = make_df(
        spark, [(f"u{n}",) for n in range(20)], "analytics_user_id string"
    )
    sessions_df = make_session_df(spark, session("u1", 1, "spring"))
    visits_df = load._aggregate_visits_per_run(
        sessions_df.withColumnRenamed("load_date", "processing_date"), leads_df
    )
    with ExecutorCache() as cache:
        attributed_df = load._attribute_per_run(leads_df, visits_df, run_dates, cache)
        partition_dates = attributed_df.selectExpr(
            "spark_partition_id()", "processing_date"
        ).collect()
    assert len(partition_dates) == 60 and partition_dates == sorted(partition_dates)


def test_line_numbering_does_not_shuffle_records(spark, tmp_path, plan_of):
    (tmp_path / "lines.csv").write_text("one\ntwo\n")
    lines_df = spark.read.text(str(tmp_path))
    plan = plan_of(add_line_numbers(lines_df, [lines_df["value"]]))
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "SortMergeJoin"),
    ) == (1, 0)


def test_filter_on_decoded_lines_does_not_reparse_json(spark, small_dir, plan_of):
    decoded_df = decode_ga4_lines(Warehouse(spark, small_dir).table("ga4_lines"))
    plan = plan_of(decoded_df.filter("reason IS NULL AND sessions > 1"))
    assert plan.count("from_json(ArrayType(MapType") == 1


@pytest.mark.parametrize(
    "name",
    [
        "campaign_audience_overlap",
        "conversion_paths",
        "deleted_user_erasure",
        "enriched_leads_report",
        "identity_clusters",
        "lookalike_visitors",
        "multi_touch_attribution",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    expected = rows_of(QUERIES[name](spark, awkward_dir))
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name", ["top_campaigns_per_account", "dead_letter_review_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, small_dir))
    )
