import json

from pyspark.sql.functions import lit

from leadloom.operators import crm
from leadloom.schemas import CRM_COLUMNS, WAREHOUSE_TABLES
from tests.support import make_crm_df, make_crm_row, day, make_df, rows_of


def get_rejection_reasons(spark, *rows, **options):
    validated_df = crm.validate_and_flag_duplicates(
        make_crm_df(spark, *rows), **options
    )
    return [reason for _, reason in rows_of(validated_df, "line_id", "reason")]


def dead_letters(spark, *rows):
    rejected_df = crm.to_dead_letters(
        crm.validate_and_flag_duplicates(make_crm_df(spark, *rows)),
        lit("then"),
        "line_id",
    )
    return rejected_df.orderBy("line_id").collect()


def test_parses_valid_row_into_typed_lead(spark):
    row = make_crm_row(
        1, "\u3000u1 ", score=" 8_5", last_interaction_days="x", product_interest="bike"
    )
    assert crm.get_accepted_leads(make_crm_df(spark, row)).first().asDict() == {
        "line_id": 1,
        "analytics_user_id": "u1",
        "crm_id": "L1",
        "status": "new",
        "date": "2025-03-20",
        "lead_score": 85,
        "product_interest": "bike",
    }


def test_empty_fields_default_to_zero_score_null_interest_and_empty_strings(spark):
    leads_df = crm.get_accepted_leads(
        make_crm_df(spark, {"line_id": 1, "analytics_user_id": "u1"})
    )
    columns = ["crm_id", "status", "date", "lead_score", "product_interest"]
    assert rows_of(leads_df, *columns) == [("", "", "", 0, None)]


def test_missing_user_takes_precedence_over_invalid_score(spark):
    rows = [
        make_crm_row(1, None),
        make_crm_row(2, " \t", score="x"),
        make_crm_row(3, score="71.0"),
    ]
    assert get_rejection_reasons(spark, *rows) == [
        crm.MISSING_USER,
        crm.MISSING_USER,
        crm.INVALID_SCORE,
    ]


def test_deduplication_keeps_first_valid_row_per_crm_id(spark):
    rows = [make_crm_row(n, crm_id="A") for n in (4, 2, 3)] + [
        make_crm_row(1, crm_id="A", score="x")
    ]
    assert get_rejection_reasons(spark, *rows) == [
        crm.INVALID_SCORE,
        None,
        crm.DUPLICATE,
        crm.DUPLICATE,
    ]


def test_deduplicates_on_exact_crm_id_including_empty_id(spark):
    rows = [
        make_crm_row(n, crm_id=crm_id) for n, crm_id in enumerate(["A", "a", "A ", ""])
    ]
    rows.append({**make_crm_row(4), "crm_id": None})
    assert get_rejection_reasons(spark, *rows) == [
        None,
        None,
        None,
        None,
        crm.DUPLICATE,
    ]
    assert (
        get_rejection_reasons(spark, *rows, need_crm_id=True)[3:]
        == [crm.MISSING_CRM_ID] * 2
    )


def test_same_crm_id_in_different_snapshots_is_not_duplicate(spark):
    rows = [make_crm_row(n, crm_id="A", snapshot_date=day(n // 2)) for n in range(3)]
    validated_df = crm.validate_and_flag_duplicates(
        make_crm_df(spark, *rows, table="crm_history"), "snapshot_date"
    )
    assert rows_of(validated_df, "line_id", "reason") == [
        (0, None),
        (1, crm.DUPLICATE),
        (2, None),
    ]


def test_dead_letter_for_invalid_row_preserves_raw_fields(spark):
    row = make_crm_row(1, " u1", score="high", product_interest='a "b" \\ é')
    (dead_letter,) = dead_letters(spark, row)
    assert (dead_letter.source_system, dead_letter.error_timestamp) == ("crm", "then")
    assert json.loads(dead_letter.raw_record) == {
        column: row.get(column, "") for column in CRM_COLUMNS
    }


def test_dead_letter_for_duplicate_contains_normalized_lead(spark):
    (dead_letter,) = dead_letters(
        spark, make_crm_row(1, crm_id="A"), make_crm_row(2, " u2", "A", score="")
    )
    assert json.loads(dead_letter.raw_record) == {
        "analytics_user_id": "u2",
        "crm_id": "A",
        "status": "new",
        "date": "2025-03-20",
        "lead_score": 0,
        "product_interest": None,
    }


def test_deduplication_keeps_first_accepted_lead_per_user(spark):
    rows = [
        make_crm_row(1, "u1", "A"),
        make_crm_row(2, "u2", "A"),
        make_crm_row(3, " u2"),
        make_crm_row(4, "u2"),
    ]
    leads_df = crm.deduplicate_leads_by_user(
        crm.get_accepted_leads(make_crm_df(spark, *rows))
    )
    assert rows_of(leads_df, "analytics_user_id", "line_id") == [("u1", 1), ("u2", 3)]


def test_parses_csv_by_position_and_skips_headers_and_empty_lines(spark):
    lines = ["any,header", "", "u1,A", "u2,B,won,d,5,3,bike,extra", " "]
    rows = [(n, "a.csv", n, line) for n, line in enumerate(lines, 1)]
    assert rows_of(
        crm.parse_csv_lines(make_df(spark, rows, WAREHOUSE_TABLES["crm_lines"]))
    ) == [
        (3, "u1", "A", "", "", "", "", ""),
        (4, "u2", "B", "won", "d", "5", "3", "bike"),
        (5, " ", "", "", "", "", "", ""),
    ]


def test_line_ids_may_restart_in_each_snapshot(spark):
    keys = [(3, 1, "A"), (3, 2, "A"), (10, 1, "A"), (10, 2, "B")]
    rows = [
        make_crm_row(line_id, crm_id=crm_id, snapshot_date=day(snapshot_day))
        for snapshot_day, line_id, crm_id in keys
    ]
    validated_df = crm.validate_and_flag_duplicates(
        make_crm_df(spark, *rows, table="crm_history"), "snapshot_date"
    )
    reasons = [
        row.reason for row in validated_df.orderBy("snapshot_date", "line_id").collect()
    ]
    assert reasons == [None, crm.DUPLICATE, None, None]
