"""Tests for exact queries that are hard to express in SQL, using plain Python as the reference."""

import json
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from leadloom.catalog import QUERIES
from leadloom.plans.statements import get_query_sql
from leadloom.schemas import CRM_COLUMNS
from tests.support import (
    assert_same_rows,
    make_crm_row,
    day,
    connect_duckdb,
    edit_distance,
    make_ga4_record,
    rows_of,
    select,
    settings,
    write_warehouse,
)


def test_dead_letters_contain_every_rejected_row(spark, awkward_dir):
    result_df = QUERIES["daily_dead_letters"](spark, awkward_dir)
    expected = select(
        awkward_dir,
        """SELECT reason, if(fault IS NULL, user_id, analytics_user_id), crm_id,
                  if(fault IS NULL, score::VARCHAR, lead_score)
           FROM screened_rows WHERE origin = 'current' AND reason IS NOT NULL""",
    )
    assert_same_rows(
        result_df.select("reason", "analytics_user_id", "crm_id", "lead_score"),
        expected,
    )


def test_dead_letter_report_covers_all_runs_newest_first(spark, awkward_dir):
    report_df = QUERIES["dead_letter_report"](spark, awkward_dir)
    rejected_rows_sql = (
        "FROM screened_rows WHERE origin = 'history' AND reason IS NOT NULL"
    )
    expected = select(
        awkward_dir, f"SELECT snapshot_date, reason, crm_id {rejected_rows_sql}"
    )
    assert_same_rows(report_df.select("run_date", "reason", "crm_id"), expected)
    rows = report_df.collect()
    timestamps = [row.error_timestamp for row in rows]
    assert timestamps == sorted(
        (f"{row.run_date}T00:00:00+00:00" for row in rows), reverse=True
    )
    assert all(json.loads(row.raw_record)["crm_id"] == row.crm_id for row in rows)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_campaign_name_repair_matches_brute_force_search(spark, request, tables):
    def normalize(name):
        return (
            unicodedata.normalize("NFC", name.split("&")[0].strip())
            .lower()
            .replace("-", "_")
        )

    data_dir = request.getfixturevalue(tables)
    known_names = [
        name for (name,) in select(data_dir, "SELECT campaign_name FROM campaigns")
    ]
    expected = []
    for raw_name, row_count in select(
        data_dir, "SELECT campaign_name, count(*) FROM feed_rows GROUP BY 1"
    ):
        if raw_name and raw_name not in known_names:
            distance, name = min(
                (edit_distance(normalize(raw_name), normalize(name)), name)
                for name in known_names
            )
            expected.append(
                (
                    raw_name,
                    row_count,
                    *((name, distance) if distance <= 2 else (None, None)),
                )
            )
    assert_same_rows(QUERIES["campaign_name_repair"](spark, data_dir), expected)


@pytest.fixture
def many_channels_dir(tmp_path):
    """Write a warehouse with short journeys across 320 channels and a shared login that visits all of them."""
    rng = random.Random(0)
    touches = [
        (f"u{rng.randrange(150)}", rng.randint(1, 9), rng.randrange(320))
        for _ in range(900)
    ]
    touches += [
        ("u0", visit_day, channel) for visit_day in (1, 2) for channel in range(320)
    ]
    partition = {"folder_account": "north", "load_date": day(10)}
    visits = [
        {
            **partition,
            **make_ga4_record(
                user, str(day(visit_day)), source_medium=f"site {channel}"
            ),
        }
        for user, visit_day, channel in touches
    ]
    leads = [
        make_crm_row(n, f"u{n}", status="new" if n % 3 else "won") for n in range(150)
    ]
    return write_warehouse(tmp_path, ga4_sessions=visits, crm_leads=leads)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "many_channels_dir"])
def test_removal_effects_match_brute_force_channel_removal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    journeys = select(
        data_dir,
        """SELECT list(source_medium ORDER BY day, source_medium), class = 'CONVERTED'
           FROM (SELECT DISTINCT user_id, class, day, source_medium
                 FROM leads JOIN feed_rows ON feed_rows.analytics_user_id = user_id
                 WHERE source_medium <> '' AND day <= lead_day)
           GROUP BY user_id, class""",
    )
    channels = sorted({channel for path, _ in journeys for channel in path})
    start, lost, won = range(len(channels), len(channels) + 3)
    transition_counts = np.zeros((won + 1, won + 1))
    for path, converted in journeys:
        for transition in pairwise(
            [start, *map(channels.index, path), won if converted else lost]
        ):
            transition_counts[transition] += 1

    def compute_conversion_probability(removed_state):
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        ).clip(min=1)
        transition_matrix[removed_state] = 0
        return np.linalg.solve(
            np.eye(won + 1) - transition_matrix, np.eye(won + 1)[won]
        )[start]

    baseline_probability = compute_conversion_probability(lost)
    effects = [
        1 - compute_conversion_probability(state) / baseline_probability
        for state in range(len(channels))
    ]
    expected = [
        (name, effect, effect / sum(effects)) for name, effect in zip(channels, effects)
    ]
    assert_same_rows(QUERIES["markov_channel_attribution"](spark, data_dir), expected)


def test_removal_effects_are_null_without_conversions(spark, tmp_path):
    visit = {
        "folder_account": "north",
        "load_date": day(2),
        **make_ga4_record("u1", "2025-03-01"),
    }
    data_dir = write_warehouse(
        tmp_path, ga4_sessions=[visit], crm_leads=[make_crm_row(1)]
    )
    result_df = QUERIES["markov_channel_attribution"](spark, data_dir)
    assert rows_of(result_df) == [("search / paid", None, None)]


def test_user_id_links_at_most_twenty_crm_ids(spark, tmp_path):
    rows = [make_crm_row(n, "person") for n in range(100, 120)]
    rows += [make_crm_row(n, "kiosk") for n in range(200, 221)]
    clusters_df = QUERIES["identity_clusters"](
        spark, write_warehouse(tmp_path, crm_leads=rows)
    )
    assert Counter(row.cluster_size for row in clusters_df.collect()) == {20: 20, 1: 21}


def test_review_sample_is_stratified_deterministic_and_unbiased(spark, tmp_path):
    rows = [make_crm_row(n, "", snapshot_date=day(n % 12)) for n in range(1200)]
    rows += [
        make_crm_row(n, score="x", snapshot_date=day(1)) for n in range(2000, 2003)
    ]
    data_dir = write_warehouse(tmp_path, crm_history=rows)
    sample = rows_of(QUERIES["dead_letter_review_sample"](spark, data_dir))
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert rows_of(QUERIES["dead_letter_review_sample"](spark, data_dir)) == sample

    expected_strata = {
        (day(n), "missing_analytics_user_id", 100, 5.0): 20 for n in range(12)
    }
    expected_strata[day(1), "invalid_lead_score", 3, 1.0] = 3
    assert Counter(row[1:] for row in sample) == expected_strata
    relative_positions = {line_id / 1200 for line_id, *_ in sample if line_id < 1200}
    assert len(relative_positions) == 240
    assert 0.4 < sum(relative_positions) / 240 < 0.6


def test_audit_table_preserves_raw_values_and_explains_each_error(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, crm_leads=[make_crm_row(1, " u1", status="won", score="101")]
    )
    QUERIES["silver_lead_audit"](spark, data_dir, f"{tmp_path}/audit")
    row = spark.read.parquet(f"{tmp_path}/audit").first()
    assert [row[column] for column in CRM_COLUMNS] == [
        " u1",
        "L1",
        "won",
        "2025-03-20",
        "101",
        "",
        "",
    ]
    assert dict(zip(row.errors, row.messages, strict=True)) == {
        "score_out_of_range": "The score 101 is outside 0-100.",
        "not_in_analytics": "The user 'u1' is in neither analytics feed.",
    }


def test_dashboard_retains_all_records_and_reconciles_with_reports(spark, awkward_dir):
    records_by_type = defaultdict(list)
    for row in QUERIES["gold_dashboard_table"](spark, awkward_dir).collect():
        assert row.has_errors == bool(row.errors)
        assert row.is_counted or row.has_errors
        records_by_type[row.record_type].append(row)

    def query_scalar(sql):
        return select(awkward_dir, f"SELECT {sql}")[0][0]

    def run_reference_sql(query_name):
        return (
            connect_duckdb(awkward_dir)
            .execute(get_query_sql(QUERIES[query_name]))
            .fetchall()
        )

    assert len(records_by_type["session"]) == query_scalar("count(*) FROM feed_rows")
    assert len(records_by_type["ad_report"]) == query_scalar("count(*) FROM ad_spend")
    assert len(records_by_type["lead"]) == query_scalar("count(*) FROM crm_leads")
    counted_spend = sum(
        row.spend_cents or 0 for row in records_by_type["ad_report"] if row.is_counted
    )
    assert counted_spend == query_scalar("sum(spend_cents) FROM final_reports")
    anonymous_count = sum(
        "anonymous_user" in row.errors for row in records_by_type["session"]
    )
    assert anonymous_count == query_scalar(
        "count(*) FROM feed_rows WHERE analytics_user_id = ''"
    )

    errors_by_id = {row.record_id: set(row.errors) for row in records_by_type["lead"]}
    assert all(
        errors_by_id[row[0]] >= set(row[2])
        for row in run_reference_sql("silver_lead_audit")
    )
    leads = [row for row in records_by_type["lead"] if row.is_counted]
    expected_classes = {
        row[0]: row[4] for row in run_reference_sql("lead_classification")
    }
    assert {
        row.analytics_user_id: row.lead_classification for row in leads
    } == expected_classes
    costs = Counter(
        (row.campaign_name, row.lead_cost_cents) for row in leads if row.campaign_name
    )
    assert costs == {
        (row[0], row[4]): row[2]
        for row in run_reference_sql("campaign_cost_per_lead")
        if row[2]
    }
