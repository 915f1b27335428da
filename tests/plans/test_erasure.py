"""Tests for erasing users from stored tables. All data is synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from leadloom.cli import main
from leadloom.plans.ingest.crm import store_snapshots
from leadloom.plans.upserts.erasure import UserErasure, find_deleted_users
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sinks.outputs import Outputs, to_leads_table
from tests.support import (
    assert_same_rows,
    make_crm_df,
    make_crm_row,
    day,
    read_files_under,
    make_df,
    rows_of,
    session,
    make_session_df,
    stopping_at,
)

EXPECTED_ERASURE_COUNTS = [
    ("sessions", day(2), 2, 1, 2),
    ("sessions", day(4), 1, 1, 0),
    ("leads", day(2), 2, 1, 2),
    ("lead_history", day(3), 1, 1, 1),
    ("dead_letter", day(3), 1, 1, 1),
]


def populate_outputs(outputs):
    visits = [
        ("gone", 1),
        (" gone\t", 1),
        ("GONE", 1),
        ("", 1),
        ("stays", 2),
        ("gone", 3),
    ]
    sessions_df = make_session_df(outputs.spark, *(session(*visit) for visit in visits))
    outputs.sessions.replace(sessions_df, [day(2), day(3), day(4)])
    leads_df = to_leads_table(
        sessions_df.withColumnRenamed("load_date", "processing_date")
    )
    outputs.leads.replace(leads_df.filter("processing_date = '2025-03-02'"), [day(2)])
    user_scores = [("gone", "1"), ("stays", "1"), ("gone ", "x"), ("stays", "x")]
    rows = [
        make_crm_row(n, user, score=score, snapshot_date=day(3))
        for n, (user, score) in enumerate(user_scores)
    ]
    store_snapshots(
        make_crm_df(outputs.spark, *rows, table="crm_history"), [day(3)], outputs
    )
    return outputs


def read_all_content(folder):
    return "".join(
        str(
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else content
        )
        for path, content in read_files_under(folder).items()
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "root"))


@pytest.fixture
def users(spark):
    return make_df(
        spark, [("gone",), ("gone",), ("unknown",), ("",), (None,)], "id string"
    )


def test_erases_user_from_all_files_and_skips_unaffected_partitions(outputs, users):
    unaffected_files = read_files_under(
        f"{populate_outputs(outputs).sessions.path}/load_date={day(3)}"
    )
    assert "gone" in read_all_content(outputs.root)
    assert_same_rows(
        UserErasure(outputs).erase(users),
        [*EXPECTED_ERASURE_COUNTS, ("sessions", day(3), 0, 0, 1)],
    )
    assert "gone" not in read_all_content(outputs.root)
    assert rows_of(outputs.sessions.read(), "analytics_user_id") == [
        ("",),
        ("GONE",),
        ("stays",),
    ]

    files_after = read_files_under(outputs.root)
    assert unaffected_files.items() <= files_after.items()
    assert UserErasure(outputs).erase(users).filter("erased_rows > 0").isEmpty()
    assert read_files_under(outputs.root) == files_after


def test_restores_partition_lost_in_interrupted_rewrite(outputs, users):
    erasure = UserErasure(populate_outputs(outputs))
    with stopping_at(DatePartitionedTable, "replace", call=2):
        erasure.erase(users)
    # Simulate the worst-case crash: the old files are deleted but the new ones are not yet committed.
    outputs.sessions.clear([day(2)])

    erasure.erase(users)
    assert rows_of(outputs.sessions.read(), "analytics_user_id") == [
        ("",),
        ("GONE",),
        ("stays",),
    ]
    assert_same_rows(erasure.log.read().drop("logged_at"), EXPECTED_ERASURE_COUNTS)
    assert "gone" not in read_all_content(outputs.root)


def test_cli_erases_users_from_catalog_table(outputs, tmp_path):
    outputs = populate_outputs(replace(outputs, leads_table="erased_leads"))
    (tmp_path / "users.txt").write_text("gone\n")
    options = ["--users", str(tmp_path / "users.txt"), "--leads-table", "erased_leads"]
    assert main(["erase", "--root", outputs.root, *options]) == 0
    assert rows_of(outputs.leads.read(), "analytics_user_id") == [("",), ("GONE",)]


def test_missing_lead_counts_as_deleted_only_if_at_most_one_year_old(spark):
    history = [
        make_crm_row(1, " deleted", score="x", date="2024-03-31"),
        make_crm_row(2, "aged", date="2024-03-30"),
        make_crm_row(3, "renamed"),
        make_crm_row(4, "renumbered"),
        make_crm_row(5, "nameless", crm_id=""),
    ]
    current_df = make_crm_df(
        spark, make_crm_row(3, "other"), make_crm_row(9, "renumbered ")
    )
    assert rows_of(
        find_deleted_users(make_crm_df(spark, *history), current_df, day(31))
    ) == [("deleted",)]
