"""Tests that upserts give the same result for split, reordered, repeated or interrupted batches."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from leadloom.errors import InvalidInputError
from leadloom.operators.crm import (
    get_accepted_leads,
    validate_and_flag_duplicates,
    to_dead_letters,
)
from leadloom.plans.statements import get_query_sql
from leadloom.plans.upserts import (
    ad_spend,
    corrections,
    first_touch,
    lead_archive,
    status_periods,
)
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sinks.keyed import KeyedTable
from leadloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_adobe_record,
    assert_matches_sql,
    assert_same_rows,
    make_crm_row,
    day,
    read_files_under,
    make_ga4_record,
    name_of,
    rows_of,
    select,
    stopping_at,
    write_warehouse,
)


@pytest.fixture
def warehouse(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


def test_spend_upsert_handles_overlap_retry_and_out_of_order_batches(
    spark, warehouse, tmp_path
):
    spend_df = warehouse.table("ad_spend")
    table = ad_spend.SpendTable(spark, str(tmp_path))
    later_df = spend_df.filter(col("load_date") > day(20))
    with stopping_at(DatePartitionedTable, "replace"):
        table.apply(later_df)
    table.apply(later_df)
    earlier_df = spend_df.filter(col("load_date") < day(30))
    table.apply(earlier_df.union(earlier_df))
    reference_sql = get_query_sql(ad_spend.ad_spend_upsert)
    assert_matches_sql(table.read(), warehouse.data_dir, reference_sql)


def test_first_touch_merge_is_independent_of_batch_boundaries(
    spark, warehouse, tmp_path
):
    sessions_df = warehouse.sessions()
    for start_day, end_day in [(-9, 3), (4, 4), (4, 4), (5, 29), (3, 21), (30, 40)]:
        table = first_touch.FirstTouchTable(spark, str(tmp_path))
        table.merge(sessions_df, day(start_day), day(end_day))
    reference_sql = get_query_sql(first_touch.first_touch_daily_merge)
    assert_matches_sql(table.read(), warehouse.data_dir, reference_sql)


def test_snapshot_import_is_idempotent_in_any_order_and_after_failure(
    spark, warehouse, tmp_path
):
    history_df = warehouse.table("crm_history")
    archive = lead_archive.LeadArchive(spark, str(tmp_path))
    archive.import_snapshots(history_df.filter(col("snapshot_date") == day(31)))
    with stopping_at(KeyedTable, "upsert", call=2):
        archive.import_snapshots(history_df)
    assert archive.import_snapshots(history_df) == [day(10), day(17)]
    assert archive.import_snapshots(history_df) == []

    reference_sql = get_query_sql(lead_archive.crm_history_import)
    assert_matches_sql(archive.read(), warehouse.data_dir, reference_sql)
    rejected_df = archive.outputs.dead_letters().read()
    assert (
        archive.outputs.lead_history.read().count() + rejected_df.count()
        == history_df.count()
    )
    assert ("missing_crm_id",) in rows_of(rejected_df, "reason")


def test_status_periods_skip_repeated_and_reject_out_of_order_snapshots(
    spark, warehouse, tmp_path
):
    history_df = warehouse.table("crm_history")
    periods = status_periods.StatusPeriods(spark, str(tmp_path))
    periods.apply(history_df.filter(col("snapshot_date") <= day(10)))
    periods.apply(history_df)
    periods.apply(history_df)
    with pytest.raises(InvalidInputError):
        periods.apply(history_df.withColumn("snapshot_date", lit(day(4))))
    reference_sql = get_query_sql(status_periods.lead_status_history)
    assert_matches_sql(periods.read(), warehouse.data_dir, reference_sql)


def test_merge_keeps_latest_correction_across_batches(spark, warehouse, tmp_path):
    corrections_df = warehouse.table("crm_corrections")
    leads = corrections.CorrectedLeads(spark, str(tmp_path))
    with pytest.raises(InvalidInputError):
        leads.merge(corrections_df)
    leads.store_base(warehouse.table("crm_leads"))
    leads.merge(corrections_df.filter("correction_id > 60"))
    leads.merge(corrections_df.filter("correction_id <= 60"))
    files_before = read_files_under(tmp_path)
    assert not leads.store_base(warehouse.table("crm_leads"))
    leads.merge(corrections_df)
    assert read_files_under(tmp_path) == files_before

    reference_sql = get_query_sql(corrections.crm_corrections_merge)
    assert_matches_sql(leads.read(), warehouse.data_dir, reference_sql)
    invalid_filter = "origin = 'correction' AND (fault IS NOT NULL OR crm_id = '')"
    sql = "SELECT DISTINCT correction_id, coalesce(fault, 'missing_crm_id') FROM checked_rows"
    quarantined_df = leads.quarantine.read().select("correction_id", "reason")
    assert_same_rows(
        quarantined_df, select(warehouse.data_dir, f"{sql} WHERE {invalid_filter}")
    )


@pytest.mark.parametrize(
    "query",
    [
        ad_spend.ad_spend_upsert,
        corrections.crm_corrections_merge,
        first_touch.first_touch_daily_merge,
    ],
    ids=name_of,
)
def test_persisted_table_picks_up_new_warehouse_rows(
    spark, awkward_dir, tmp_path, query
):
    tables = generate_edge_case_tables(seed=1)
    for name in ("ga4_sessions", "adobe_sessions", "ad_spend"):
        tables[name] = [row for row in tables[name] if row[1] <= day(12)]
    tables["crm_corrections"] = [
        row for row in tables["crm_corrections"] if row[0] <= 40
    ]
    query(spark, write_warehouse(tmp_path, **tables), f"{tmp_path}/kept")
    result_df = query(spark, awkward_dir, f"{tmp_path}/kept")
    assert_matches_sql(result_df, awkward_dir, get_query_sql(query))


def test_second_vendor_delivery_corrects_already_merged_date(spark, tmp_path_factory):
    def add_load_metadata(load_day, record):
        return {"folder_account": "north", "load_date": day(load_day), **record}

    def run_merge(folder, **tables):
        data_dir = write_warehouse(tmp_path_factory.mktemp("tables"), **tables)
        return rows_of(first_touch.first_touch_daily_merge(spark, data_dir, folder))

    target_dir = str(tmp_path_factory.mktemp("kept"))
    ga4 = [
        add_load_metadata(10 + n, make_ga4_record("u1", str(day(9 - n)), "late"))
        for n in range(3)
    ]
    adobe = [
        add_load_metadata(11, make_adobe_record(user, "Mar 1, 2025", "early"))
        for user in ("u1", "u2")
    ]
    assert run_merge(target_dir, ga4_sessions=ga4) == [
        ("u1", "2025-03-07", "late", day(12), 2)
    ]
    for folder in (target_dir, None):
        assert run_merge(folder, ga4_sessions=ga4, adobe_sessions=adobe) == [
            ("u1", "2025-03-01", "early", day(11), 1),
            ("u2", "2025-03-01", "early", day(11), 0),
        ]
    with pytest.raises(InvalidInputError, match="adobe/2025-03-11"):
        run_merge(target_dir, ga4_sessions=ga4, adobe_sessions=adobe[:1])


def test_redelivery_with_same_row_count_is_merged_or_rejected(spark, tmp_path_factory):
    def merge_visits(*visits):
        load_metadata = {"folder_account": "north", "load_date": day(10)}
        rows = [
            load_metadata | make_ga4_record(user, str(day(visit_day)), "spring")
            for user, visit_day in visits
        ]
        data_dir = write_warehouse(tmp_path_factory.mktemp("tables"), ga4_sessions=rows)
        table.merge(Warehouse(spark, data_dir).sessions())

    table = first_touch.FirstTouchTable(spark, str(tmp_path_factory.mktemp("kept")))
    merge_visits(("u1", 5), ("u1", 6), ("u2", 5))
    merge_visits(("u1", 5), ("u3", 6), ("u2", 4))
    with pytest.raises(InvalidInputError, match="2025-03-10 has lost merged touches"):
        merge_visits(("u1", 6), ("u3", 1), ("u2", 4))
    assert rows_of(table.read(), "analytics_user_id", "touch_date", "revisions") == [
        ("u1", "2025-03-05", 0),
        ("u2", "2025-03-04", 0),
        ("u3", "2025-03-06", 0),
    ]


def test_persisted_table_picks_up_new_snapshot_and_corrections(spark, tmp_path_factory):
    def run_merge(leads, corrected_crm_id):
        correction = (
            1,
            datetime(2025, 4, 1, tzinfo=UTC),
            "u",
            corrected_crm_id,
            "demo",
            "",
            "5",
        )
        tables = {"crm_leads": leads, "crm_corrections": [correction]}
        data_dir = write_warehouse(tmp_path_factory.mktemp("tables"), **tables)
        result_df = corrections.crm_corrections_merge(spark, data_dir, target_dir)
        return rows_of(result_df, "crm_id", "status", "action")

    target_dir = str(tmp_path_factory.mktemp("kept"))
    new_snapshot = [make_crm_row(1, status="won"), make_crm_row(2)]
    assert run_merge([make_crm_row(1)], "L2") == [
        ("L1", "new", "kept"),
        ("L2", "demo", "inserted"),
    ]
    assert run_merge(new_snapshot, "L2") == [
        ("L1", "won", "kept"),
        ("L2", "demo", "updated"),
    ]
    assert run_merge(new_snapshot, "L1") == [
        ("L1", "demo", "updated"),
        ("L2", "demo", "updated"),
    ]


def test_replay_deduplicates_recovered_leads_and_separates_unresolved(
    spark, warehouse, tmp_path
):
    leads_df = warehouse.table("crm_leads")
    corrections_df = warehouse.table("crm_corrections")
    dead_letters_df = to_dead_letters(
        validate_and_flag_duplicates(leads_df), lit("then")
    )
    replayed_rows = corrections.replay_dead_letters(
        dead_letters_df.union(dead_letters_df),
        get_accepted_leads(leads_df),
        corrections_df,
        str(tmp_path),
    ).collect()
    recovered_ids = sorted(
        {(row.crm_id,) for row in replayed_rows if row.outcome == "recovered"}
    )
    assert recovered_ids
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/recovered"), "crm_id") == recovered_ids
    )
    remaining_count = sum(row.outcome in ("open", "no_crm_id") for row in replayed_rows)
    assert spark.read.json(f"{tmp_path}/remaining").count() == remaining_count
