from dataclasses import replace

import pytest

from leadloom.operators.attribution import attribute_leads
from leadloom.operators.classification import classify_leads
from leadloom.operators.counters import log_match_rate_alerts, with_match_rate
from tests.support import RULES, day, make_df, rows_of, session, make_session_df

# Each case is (sessions, expected campaign, expected matched flag) for lead "u1".
ATTRIBUTION_CASES = {
    "oldest": ([session("u1", 9, "new"), session("u1", 2, "old")], "old", True),
    "tie": ([session("u1", 2, "b"), session("u1", 2, "a")], "a", True),
    "untagged": (
        [session("u1", 1), session("u1", 1, ""), session("u1", 5, "c")],
        "c",
        True,
    ),
    "undated": (
        [session("u1", 1, "a", date=""), session("u1", 1, "b", date=None)],
        None,
        True,
    ),
    "text order": (
        [session("u1", 1, "a"), session("u1", 9, "b", date="(odd)")],
        "b",
        True,
    ),
    "other users": ([session("U1", 1, "a"), session(" u1", 1, "a")], None, False),
}


@pytest.mark.parametrize("case", ATTRIBUTION_CASES)
def test_attributes_lead_to_first_touch_campaign(spark, case):
    sessions, expected_campaign, expected_matched = ATTRIBUTION_CASES[case]
    leads_df = make_df(spark, [("u1",)], "analytics_user_id string")
    result_df = attribute_leads(leads_df, make_session_df(spark, *sessions))
    assert rows_of(result_df, "campaign_name", "matched") == [
        (expected_campaign, expected_matched)
    ]


def get_classifications(spark, leads, rules=RULES):
    rows = [(n, "crm", status, score) for n, (status, score) in enumerate(leads)]
    leads_df = make_df(
        spark, rows, "n int, source_system string, status string, lead_score bigint"
    )
    return [
        row.lead_classification
        for row in classify_leads(leads_df, rules).orderBy("n").collect()
    ]


def test_classification_uses_first_matching_rule(spark):
    cases = {
        ("won", 0): "CONVERTED",
        ("renewed", 99): "CONVERTED",
        ("demo", 70): "QUALIFIED",
        ("demo", 69): "COLD",
        ("quote", 70): "QUALIFIED",
        ("quote", 69): "NURTURING",
        ("opened", 100): "NURTURING",
        ("WON", 100): "COLD",
        ("won ", 100): "COLD",
        ("", 100): "COLD",
        (None, 100): "COLD",
    }
    assert get_classifications(spark, cases) == list(cases.values())


def test_classification_applies_custom_rules(spark):
    rules = replace(RULES, converted_statuses=(), qualified_lead_score_threshold=10)
    assert get_classifications(spark, [("won", 50), ("demo", 10)], rules) == [
        "COLD",
        "QUALIFIED",
    ]


def test_non_crm_records_pass_through_unchanged(spark):
    rows = [("adobe", "won", 90, "kept"), ("ga4", "won", 90, "")]
    schema = "source_system string, status string, lead_score bigint, lead_classification string"
    assert rows_of(classify_leads(make_df(spark, rows, schema), RULES)) == rows


def test_alerts_only_when_match_rate_is_strictly_below_threshold(spark, caplog):
    counts = [(day(1), 69, 100), (day(2), 7, 10), (day(3), 2100, 3000), (day(4), 0, 0)]
    rates_df = with_match_rate(
        make_df(spark, counts, "load_date date, matched bigint, leads bigint")
    )
    assert [
        row[1:] for row in rows_of(rates_df, "load_date", "match_rate", "alert")
    ] == [
        (0.69, True),
        (0.7, False),
        (0.7, False),
        (None, False),
    ]
    log_match_rate_alerts(rates_df)
    assert caplog.messages == [
        "2025-03-01: match rate 69.0% is below the threshold of 70% (69 of 100 leads matched)"
    ]
