"""Report tests on small edge-case inputs, with hand-calculated expected results."""

import math

import pytest

from leadloom.catalog import QUERIES
from tests.support import (
    make_adobe_record,
    assert_same_rows,
    make_crm_row,
    day,
    make_ga4_record,
    write_warehouse,
)


def make_visit(
    user, visit_day, campaign=None, loaded=None, account="north", **overrides
):
    """Build a GA4 row; ``visit_day`` and ``loaded`` are day numbers passed to :func:`day`."""
    loaded = visit_day + 1 if loaded is None else loaded
    load_metadata = {"folder_account": account, "load_date": day(loaded)}
    return {
        **load_metadata,
        **make_ga4_record(user, str(day(visit_day)), campaign, **overrides),
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        return QUERIES[name](spark, write_warehouse(tmp_path, **tables))

    return run_report


def test_last_touch_lookback_includes_day_30_and_excludes_day_31(report):
    visits = [
        make_visit("in", -10, "edge"),
        make_visit("out", -11, "old"),
        make_visit("out", 21, "after"),
    ]
    visits += [
        make_visit("tie", 20, "b"),
        make_visit("tie", 20, "a"),
        make_visit("tie", 19, "A"),
    ]
    leads = [make_crm_row(n, user) for n, user in enumerate(["in", "out", "tie"])]
    assert_same_rows(
        report("last_touch_attribution", ga4_sessions=visits, crm_leads=leads),
        [
            ("in", "L0", "edge", day(-10), 30),
            ("out", "L1", None, None, None),
            ("tie", "L2", "a", day(20), 0),
        ],
    )


def test_multi_touch_credit_for_one_two_and_three_touches(report):
    visits = [make_visit("one", 1, "solo")] * 2 + [
        make_visit("open", 1, "solo"),
        make_visit("nobody", 1, "x"),
    ]
    visits += [make_visit("two", 1, "p"), make_visit("two", 8, "q")]
    visits += [
        make_visit("three", 1, "x"),
        make_visit("three", 8, "y"),
        make_visit("three", 15, "z"),
    ]
    leads = [
        make_crm_row(n, user, status="won")
        for n, user in enumerate(["one", "two", "three"])
    ]
    leads.append(make_crm_row(3, "open"))
    assert_same_rows(
        report("multi_touch_attribution", ga4_sessions=visits, crm_leads=leads),
        [
            ("solo", 1, 1.0, 1.0, 1.0, 1.0),
            ("p", 1, 1.0, 0.5, 0.5, 1 / 3),
            ("q", 1, 0.0, 0.5, 0.5, 2 / 3),
            ("x", 1, 1.0, 1 / 3, 0.4, 1 / 7),
            ("y", 1, 0.0, 1 / 3, 0.2, 2 / 7),
            ("z", 1, 0.0, 1 / 3, 0.4, 4 / 7),
        ],
    )


def test_conversion_paths_collapse_consecutive_duplicates_and_end_on_lead_creation_date(
    report,
):
    touches = [
        ("u1", 1, "mail"),
        ("u1", 2, "mail"),
        ("u1", 20, "ads"),
        ("u1", 21, "late"),
    ]
    touches += [
        ("u2", 5, "mail"),
        ("u2", 6, "ads"),
        ("u3", 5, "mail"),
        ("u3", 5, "ads"),
    ]
    visits = [
        make_visit(user, visit_day, source_medium=channel)
        for user, visit_day, channel in touches
    ]
    leads = [
        make_crm_row(1, "u1", status="won"),
        make_crm_row(2, "u2"),
        make_crm_row(3, "u3"),
        make_crm_row(4, "u4"),
    ]
    assert_same_rows(
        report("conversion_paths", ga4_sessions=visits, crm_leads=leads),
        [("mail > ads", 2, 1, 0.5), ("ads > mail", 1, 0, 0.0)],
    )


def test_rollup_counts_distinct_users_at_every_level(report):
    visits = [
        make_visit("u1", 1, source_medium=None),
        make_visit("u1", 1, source_medium="mail", sessions=-2),
    ]
    visits += [make_visit(None, 1, source_medium="", sessions=5)]
    adobe = [
        {
            "folder_account": "north",
            "load_date": day(2),
            **make_adobe_record("u1", visits=None),
        }
    ]
    assert_same_rows(
        report("traffic_rollup", ga4_sessions=visits, adobe_sessions=adobe),
        [
            (0, None, None, None, 4, 4, 5, 1),
            (1, "ga4", None, None, 3, 4, 5, 1),
            (2, "ga4", "north", None, 3, 4, 5, 1),
            (3, "ga4", "north", "", 2, 6, 5, 1),
            (3, "ga4", "north", "mail", 1, -2, 0, 1),
            (1, "adobe", None, None, 1, 0, 0, 1),
            (2, "adobe", "north", None, 1, 0, 0, 1),
            (3, "adobe", "north", "Banners", 1, 0, 0, 1),
        ],
    )


def test_two_day_delay_is_late_and_whitespace_user_id_is_not_anonymous(report):
    visits = [make_visit("u1", 4, "c", 5)] * 2 + [make_visit("u1", 4, "c", 6)]
    visits += [
        make_visit(" ", 3, "", 5, sessions=0),
        make_visit("", 6, "c", 5, sessions=-1),
    ]
    visits += [make_visit("u2", 5, "c", 5, date="soon", sessions=None)]
    assert_same_rows(
        report("feed_quality_daily", ga4_sessions=visits),
        [
            ("ga4", "north", day(5), 5, 1, 1, 1, 1, 1, 2, 1, 0),
            ("ga4", "north", day(6), 1, 0, 0, 0, 1, 0, 0, 0, 1),
        ],
    )


def test_volume_at_exactly_twice_or_half_baseline_is_not_anomalous(report):
    last_day_counts = {"twice": 8, "more": 9, "half": 2, "less": 1, "silent": 0}
    visits = [
        make_visit("u1", 0, loaded=load_day, account=account)
        for account, last_day_count in last_day_counts.items()
        for load_day, row_count in enumerate([4] * 7 + [last_day_count], 1)
        for _ in range(row_count)
    ]
    assert_same_rows(
        report("feed_volume_anomalies", ga4_sessions=visits),
        [
            ("ga4", "more", day(8), 9, 4, "spike"),
            ("ga4", "less", day(8), 1, 4, "drop"),
            ("ga4", "silent", day(8), 0, 4, "drop"),
        ],
    )


def test_blocked_streak_resets_when_lead_is_absent_and_clears_on_valid_row(report):
    snapshots = [
        ("A", 3, "5"),
        ("A", 10, "x"),
        ("A", 17, "x"),
        ("B", 3, "x"),
        ("B", 17, "x"),
    ]
    snapshots += [("C", 17, "x"), ("C", 17, "5"), ("D", 10, "x")]
    history = [
        make_crm_row(n, crm_id=crm_id, score=score, snapshot_date=day(snapshot_day))
        for n, (crm_id, snapshot_day, score) in enumerate(snapshots)
    ]
    assert_same_rows(
        report("dead_letter_backlog", crm_history=history),
        [
            ("A", "invalid_lead_score", 2, day(10), day(3)),
            ("B", "invalid_lead_score", 1, day(17), None),
        ],
    )


def test_spend_response_model_fits_square_root_relationship(report):
    daily_spend = [
        ("root", 1, 999),
        ("root", 1, 100),
        ("root", 2, 400),
        ("root", 3, 900),
        ("root", 4, 0),
    ]
    daily_spend += [("flat", 1, 50), ("flat", 2, 50)]
    spend_rows = [
        (
            n,
            day(9),
            "any",
            len(name) + (name == "flat"),
            day(spend_day),
            name,
            1,
            1,
            cents,
            0,
        )
        for n, (name, spend_day, cents) in enumerate(daily_spend)
    ]
    visits = [
        make_visit("u1", n, name, sessions=20 * n)
        for name in ("root", "flat")
        for n in range(5)
    ]
    campaigns = [("root", "search"), ("flat", "video")]
    assert_same_rows(
        report(
            "spend_response_model",
            ga4_sessions=visits,
            ad_spend=spend_rows,
            campaigns=campaigns,
        ),
        [("search", 3, 0.5, math.log(2), 1.0), ("video", 2, None, None, None)],
    )


def test_daily_attribution_gap_counts_matching_different_and_missing_first_touches(
    report,
):
    users = ["same", "other", "gone"]
    visits = [make_visit(user, 1, "first") for user in users]
    visits += [
        make_visit("same", 2, "first"),
        make_visit("other", 2, "second"),
        make_visit("nobody", 0, "first"),
    ]
    tables = {
        "crm_leads": [make_crm_row(*pair) for pair in enumerate(users)],
        "ga4_sessions": visits,
    }
    assert_same_rows(
        report("daily_attribution_gap", ingest_accounts=[("north",)], **tables),
        [(day(1), 0, 0, 0, None), (day(2), 3, 0, 0, 1.0), (day(3), 1, 1, 1, 1 / 3)],
    )


def test_arrival_delays_exclude_future_dated_rows(report):
    visits = [make_visit("u1", 5, loaded=load_day) for load_day in (4, 5, 6, 6, 15)]
    assert_same_rows(
        report("feed_arrival_delays", ga4_sessions=visits),
        [("ga4", 0, 1, 0.25), ("ga4", 1, 2, 0.75), ("ga4", 10, 1, 1.0)],
    )


def test_exposure_window_includes_snapshot_date_and_excludes_next_snapshot_date(report):
    next_statuses = {
        "on": "won",
        "inside": "new",
        "next": "won",
        "before": "new",
        "never": "new",
    }
    snapshots = [(user, 3, "new") for user in next_statuses] + [
        (user, 10, status) for user, status in next_statuses.items()
    ]
    snapshots += [("alone", 3, "demo"), ("alone", 10, "won")]
    history = [
        make_crm_row(n, user, user, status, snapshot_date=day(snapshot_day))
        for n, (user, snapshot_day, status) in enumerate(snapshots)
    ]
    visit_days = {"on": 3, "inside": 9, "next": 10, "before": 2, "alone": 5}
    visits = [make_visit(*pair, "c") for pair in visit_days.items()] * 2
    tables = {
        "crm_history": history,
        "ga4_sessions": visits,
        "campaigns": [("c", "mail")],
    }
    assert_same_rows(
        report("campaign_conversion_lift", **tables), [("c", 2, 3, 1, 2 / 3, 1.5)]
    )
