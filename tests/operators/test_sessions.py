"""Test session parsing and normalization. The malformed input lines are synthetic."""

import json

from leadloom.operators.sessions import decode_ga4_lines, normalize_adobe, normalize_ga4
from leadloom.schemas import GA4_RECORD_SCHEMA, SESSION_SCHEMA, WAREHOUSE_TABLES
from tests.support import make_adobe_record, day, make_df, make_ga4_record, rows_of

PARTITION_VALUES = {"folder_account": "north", "load_date": day(31)}


def decode(spark, *lines):
    lines_df = make_df(spark, list(enumerate(lines)), "n int, line string")
    return decode_ga4_lines(lines_df).orderBy("n")


def test_normalize_ga4_maps_to_session_schema(spark):
    rows = [{**PARTITION_VALUES, **make_ga4_record("u1", campaign="spring")}]
    result_df = normalize_ga4(make_df(spark, rows, WAREHOUSE_TABLES["ga4_sessions"]))
    assert result_df.columns == SESSION_SCHEMA.names
    expected_fields = ("u1", "2025-03-30", "p1", "Shop", "search / paid", "spring", 1)
    assert rows_of(result_df) == [("ga4", "north", day(31), *expected_fields, day(30))]


def test_normalize_adobe_maps_to_session_schema_with_iso_date(spark):
    rows = [{**PARTITION_VALUES, **make_adobe_record("u1", "Mar 4, 2025", "spring")}]
    result_df = normalize_adobe(
        make_df(spark, rows, WAREHOUSE_TABLES["adobe_sessions"])
    )
    assert result_df.columns == SESSION_SCHEMA.names
    expected_fields = ("u1", "2025-03-04", "r1", "Group", "Banners", "spring", 2)
    assert rows_of(result_df) == [("adobe", "north", day(31), *expected_fields, day(4))]


def test_normalize_ga4_fills_only_null_user_id_and_preserves_invalid_date(spark):
    df = make_df(
        spark, [{**PARTITION_VALUES, "date": "soon"}], WAREHOUSE_TABLES["ga4_sessions"]
    )
    assert rows_of(normalize_ga4(df)) == [
        ("ga4", "north", day(31), "", "soon", *[None] * 6)
    ]


def test_unparseable_adobe_date_becomes_empty_string(spark):
    rows = [
        {**PARTITION_VALUES, **make_adobe_record(None, visit_date)}
        for visit_date in ("Total", "", None)
    ]
    result_df = normalize_adobe(
        make_df(spark, rows, WAREHOUSE_TABLES["adobe_sessions"])
    )
    assert (
        rows_of(result_df, "analytics_user_id", "date", "day") == [("", "", None)] * 3
    )


def test_missing_keys_get_defaults_and_explicit_nulls_are_preserved(spark):
    missing_keys_line = json.dumps({"property_id": 123, "property_name": "Shop"})
    all_nulls_line = json.dumps(dict.fromkeys(GA4_RECORD_SCHEMA.names))
    assert decode(spark, missing_keys_line, all_nulls_line).select(
        *GA4_RECORD_SCHEMA.names, "reason"
    ).collect() == [
        ("123", "Shop", "", None, "", None, 0, None),
        (None,) * 8,
    ]


def test_session_count_accepts_numeric_strings_and_whole_number_floats(spark):
    counts = [4, "4", 3.0, 2.5, "several", True, [1], 10**30]
    lines = [json.dumps(make_ga4_record("u1", sessions=count)) for count in counts]
    assert [row.sessions for row in decode(spark, *lines).collect()] == [4, 4, 3] + [
        None
    ] * 5


def test_invalid_lines_report_first_rejection_reason(spark):
    cases = {
        " \u3000": "blank_line",
        '{"property_id": "p1", "prop': "malformed_json",
        "export interrupted": "malformed_json",
        "null": "not_an_object",
        '[{"property_id": "p1", "property_name": "Shop"}]': "not_an_object",
        '{"device": {"property_id": "p1"}}': "missing_property_id",
        '{"Property_ID": "p1", "property_name": "Shop"}': "missing_property_id",
        '{"property_id": null}': "missing_property_name",
    }
    assert [row.reason for row in decode(spark, *cases).collect()] == list(
        cases.values()
    )


def test_session_count_is_parsed_exactly_without_rounding(spark):
    cases = {"1e-20": None, "3.0000000000000001": None, "9007199254740993.0": 2**53 + 1}
    cases |= {
        "1e-400": None,
        '"3.0"': 3,
        "-2": -2,
        "30E-1": 3,
        "[3]": None,
        "true": None,
    }
    line_template = '{"property_id": "\\" 1.5 \\\\", "a": {"sessions": 7.0}, "property_name": 2.5, %s}'
    lines = [line_template % f'"s\\u0065ssions" : {count}' for count in cases]
    assert [row.sessions for row in decode(spark, *lines).collect()] == list(
        cases.values()
    )
