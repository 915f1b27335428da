"""Streaming job tests that restart for each delivery and replay micro-batches as after a crash."""

import os
from datetime import UTC, datetime
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadloom.cli import main
from leadloom.plans.daily.load import LoadOptions, run_daily_load
from leadloom.schemas import SESSION_SCHEMA, WAREHOUSE_TABLES
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sinks.keyed import KeyedTable
from leadloom.sources.landing import LandingZone
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming import ingest
from leadloom.streaming.ingest import CrmUploads, SessionIngest, UploadTriggeredLoad
from leadloom.streaming.leads import LeadClassChanges, LeadFirstTouch, MatchRate
from leadloom.streaming.traffic import CampaignTraffic, SessionDedup, VisitEpisodes
from tests.support import (
    RULES,
    LandingZoneWriter,
    make_adobe_record,
    make_arrow_table,
    assert_same_rows,
    day,
    read_files_under,
    make_df,
    make_ga4_record,
    rows_of,
    session,
    stopping_at,
)


class Inbox:
    """A streaming file source directory with one Parquet file per delivery."""

    def __init__(self, spark, folder, schema):
        self.path, self.schema = folder / "inbox", schema
        self.path.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(self.path))

    def land(self, rows):
        file_name = f"{len(list(self.path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.path / file_name)

    def feed(self, make_job, *batches):
        """Run a new job instance for each batch, replaying the first after a simulated crash."""
        for batch_index, rows in enumerate(batches):
            self.land(rows)
            job = make_job()
            job.run()
            if batch_index == 0:
                simulate_crash_before_commit(job)
        return job


def simulate_crash_before_commit(job):
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path, SESSION_SCHEMA)


@pytest.fixture
def leads(spark):
    rows = [("u1", "A", "new", 10), ("u2", "B", "won", 10), ("u3", "C", "new", 10)]
    schema = "analytics_user_id string, crm_id string, status string, lead_score bigint"
    return make_df(spark, rows, schema)


def test_feed_files_are_ingested_exactly_once_and_streamed_downstream(
    spark, tmp_path, folder
):
    landing = LandingZoneWriter(tmp_path)
    job = SessionIngest(
        LandingZone(spark, landing.root), ["north"], f"{tmp_path}/streams/sessions"
    )
    assert job.read().isEmpty()
    # The second line is intentionally malformed JSON.
    landing.ga4(
        day(1),
        [
            make_ga4_record("u1"),
            "{",
            make_ga4_record("u1"),
            make_ga4_record(None, None),
        ],
    )
    landing.ga4(day(1), [make_ga4_record("u9")], "unlisted")
    job.run()
    simulate_crash_before_commit(job)
    landing.adobe(day(2), [make_adobe_record("u2", "Total")], without=["visits"])
    (backdated_file,) = tmp_path.glob("raw/adobe/**/*.parquet")
    os.utime(backdated_file, (1, 1))
    assert main(["watch-sessions", "--root", landing.root]) == 0

    assert rows_of(job.summary()) == [
        ("adobe", "north", day(2), 1, 0, 0, 1),
        ("ga4", "north", day(1), 3, 3, 1, 1),
    ]
    assert rows_of(job.read().filter("source_system = 'adobe'"), "sessions") == [(0,)]
    assert rows_of(job.quarantine()) == [("north", day(1), "malformed_json", "{")]
    assert not any(
        b"unlisted" in content for content in read_files_under(job.folder).values()
    )
    downstream_job = VisitEpisodes(job.stream(), folder)
    downstream_job.run()
    assert rows_of(downstream_job.read()) == [("u1", day(30), day(30), 2, 2)]


def test_upload_is_validated_as_a_whole_across_micro_batches(spark, tmp_path):
    landing = LandingZoneWriter(tmp_path)
    job = CrmUploads(
        LandingZone(spark, landing.root), f"{tmp_path}/streams/crm-uploads"
    )
    landing.crm(["late,A", ",B"], "crm/uploads/snapshot_date=2025-03-03/2.csv")
    job.run()
    simulate_crash_before_commit(job)
    landing.crm(
        ["early,A", "u3,C,new,,x"], "crm/uploads/snapshot_date=2025-03-03/1.csv"
    )
    landing.crm(["next,A"], "crm/uploads/snapshot_date=2025-03-10/1.csv")
    assert main(["watch-crm", "--root", landing.root]) == 0

    assert_same_rows(job.summary(), [(day(3), 1, 1, 1, 1), (day(10), 1, 0, 0, 0)])
    assert rows_of(job.read(), "analytics_user_id") == [("early",), ("next",)]


def test_completed_upload_triggers_same_load_as_manual_run(spark, tmp_path):
    landing = LandingZoneWriter(tmp_path)
    options = LoadOptions(multi_line_crm=True)
    job = UploadTriggeredLoad(
        spark, landing.root, f"{tmp_path}/streams/upload-loads", options
    )
    uploads_dir = "crm/uploads/snapshot_date=2025-03-03"
    landing.ga4(day(3), [make_ga4_record("u1", campaign="spring")])
    landing.crm(["u0,Z,new"], f"{uploads_dir}/morning/1.csv")
    os.utime(landing.write(f"{uploads_dir}/morning.done", "complete"), (1, 1))
    landing.crm(['u1,A,won,,,,"two\nlines"'], f"{uploads_dir}/evening/1.csv")
    landing.crm(["u9,Y"], "crm/uploads/snapshot_date=2025-03-10/unfinished/1.csv")
    with stopping_at(
        DatePartitionedTable, "replace", call=2, seen_as=StreamingQueryException
    ):
        job.run()
    assert (job.outputs.lead_history.dates(), job.outputs.leads.dates()) == (
        [day(3)],
        [],
    )
    job.run()
    assert rows_of(job.read(), "processing_date", "crm_id") == [
        (day(3), ""),
        (day(3), "Z"),
    ]

    landing.crm(["u2,A"], f"{uploads_dir}/evening/2.csv")
    landing.write(f"{uploads_dir}/evening.done", "complete")
    assert main(["watch-uploads", "--root", landing.root, "--multi-line-crm"]) == 0
    assert rows_of(job.outputs.lead_history.read(), "product_interest") == [
        ("two\nlines",)
    ]
    assert rows_of(job.outputs.dead_letters().read(), "reason") == [
        ("duplicate_crm_id",)
    ]
    assert job.outputs.counters.read().count() == 10
    paths = {
        "crm_path": f"{tmp_path}/{uploads_dir}/evening",
        "leads_path": f"{tmp_path}/manual",
    }
    manual_options = LoadOptions(multi_line_crm=True, **paths)
    run_daily_load(spark, landing.root, day(3), manual_options)
    assert rows_of(job.read()) == rows_of(
        manual_options.outputs(spark, landing.root).leads.read()
    )


@pytest.mark.parametrize(
    ("table", "at_once"), [(None, 2), ("default.uploaded_leads", 1)]
)
def test_upload_backlog_loads_at_expected_concurrency(
    spark, tmp_path, monkeypatch, table, at_once
):
    landing = LandingZoneWriter(tmp_path)
    start_barrier = Barrier(at_once, timeout=20)
    landing.ga4(day(3), [make_ga4_record("u1", campaign="spring")])
    for snapshot_day in (3, 10):
        upload_dir = f"crm/uploads/snapshot_date={day(snapshot_day)}/weekly"
        landing.crm(
            [f"u1,L{snapshot_day}", f"u2,L{snapshot_day}"], f"{upload_dir}/1.csv"
        )
        landing.write(f"{upload_dir}.done", "complete")

    def run_load_after_barrier(*args):
        start_barrier.wait()
        return run_daily_load(*args)

    monkeypatch.setattr(ingest, "run_daily_load", run_load_after_barrier)
    options = LoadOptions(leads_table=table)
    job = UploadTriggeredLoad(
        spark, landing.root, f"{tmp_path}/streams/upload-loads", options
    )
    job.run()
    assert rows_of(job.read(), "crm_id", "processing_date", "campaign_name") == [
        ("", day(3), "spring"),
        ("L10", day(10), None),
        ("L3", day(3), "spring"),
    ]
    assert_same_rows(
        job.outputs.dead_letters().read().select("date"), [(day(3),), (day(10),)]
    )
    assert (
        job.outputs.lead_history.read().count(),
        job.outputs.counters.read().count(),
    ) == (2, 20)


def test_campaign_traffic_filters_each_row_by_its_own_dates(spark, inbox, folder):
    job = inbox.feed(
        lambda: CampaignTraffic(inbox.stream, folder),
        [
            session("u1", 5, "spring"),
            session("u1", 9000, "spring", loaded=6),
            session("u1", 5),
        ],
        [
            session("", 5, "spring", loaded=8, sessions=None),
            session("u1", 4, "spring", loaded=8),
            session("u1", 8, "spring", loaded=8, sessions=-2),
            session("u1", 7, "spring", day=None),
        ],
    )
    assert rows_of(job.read()) == [(day(5), "spring", 2, 1), (day(8), "spring", 1, -2)]
    rejected_df = spark.read.parquet(job.set_aside_path)
    assert rows_of(rejected_df, "reason") == [("future",), ("late",), ("undated",)]
    assert not list(Path(folder).glob("progress/*/state"))


def test_session_dedup_removes_arbitrarily_late_duplicates(spark, tmp_path, folder):
    def make_row(load_day, user, visit_date="2025-03-01", account="north"):
        return {
            "folder_account": account,
            "load_date": day(load_day),
            **make_ga4_record(user, visit_date),
        }

    inbox = Inbox(spark, tmp_path, WAREHOUSE_TABLES["ga4_sessions"])
    job = inbox.feed(
        lambda: SessionDedup(inbox.stream, folder),
        [
            make_row(3, "u1"),
            make_row(2, "u1"),
            make_row(2, "u1"),
            make_row(2, None),
            make_row(2, "u1", "(unknown)"),
        ],
        [
            make_row(400, "u1"),
            make_row(400, None),
            make_row(400, ""),
            make_row(400, "u1", "(unknown)"),
        ],
        [make_row(401, "u1", account="south")],
    )
    expected = [
        ("north", day(2), 3, 3),
        ("north", day(400), 1, 1),
        ("south", day(401), 1, 1),
    ]
    assert_same_rows(job.summary(), expected)


def test_cli_watch_streams_warehouse_table(spark, awkward_dir, tmp_path, folder):
    sessions_df = Warehouse(spark, awkward_dir).table("ga4_sessions")
    command = ["watch", "session_dedup", "--data-dir", awkward_dir, "--folder", folder]
    for run_name in ("first", "again"):
        sessions_df.write.mode("append").parquet(f"{tmp_path}/ga4_sessions.parquet")
        output_path = f"{tmp_path}/{run_name}"
        assert (
            main([*command, "--inbox-dir", str(tmp_path), "--output", output_path]) == 0
        )
        deduped_df = spark.read.parquet(output_path)
        assert rows_of(deduped_df.drop("load_date")) == rows_of(
            sessions_df.drop("load_date").distinct()
        )


def test_late_rows_extend_and_merge_episodes(inbox, folder):
    job = inbox.feed(
        lambda: VisitEpisodes(inbox.stream, folder),
        [session("u1", n) for n in (4, 10, 10, 14)]
        + [session("u2", 5), session("", 5)],
        [session("u1", 7), session("u2", 3), session("u2", 9, day=None)],
        [session("u1", 10, sessions=None), session("u1", 4), session("u2", 9)],
    )
    assert_same_rows(
        job.read(),
        [
            ("u1", day(4), day(10), 6, 5),
            ("u1", day(14), day(14), 1, 1),
            ("u2", day(3), day(5), 2, 2),
            ("u2", day(9), day(9), 1, 1),
        ],
    )


def test_late_session_corrects_first_touch(inbox, leads, folder):
    job = inbox.feed(
        lambda: LeadFirstTouch(inbox.stream, leads, folder),
        [session("u1", 9, "later"), session("u2", 1), session("nobody", 1, "x")],
        [
            session("u1", 2, "early", loaded=20),
            session("u1", 1, ""),
            session("u1", 9, "later"),
        ],
    )
    expected = [("u1", "A", "2025-03-02", "early", 4), ("u2", "B", None, None, 1)]
    assert rows_of(job.read()) == expected


def test_match_rate_is_published_after_each_batch(inbox, leads, folder, caplog):
    job = inbox.feed(
        lambda: MatchRate(inbox.stream, leads, folder),
        [session("u1", 1), session("u1", 2), session("", 3)],
        [session("u2", 5), session("u3", 5), session("u1", 5)],
        [session("u2", 2)],
    )
    assert_same_rows(
        job.read(),
        [
            (day(2), 1, 1, 1 / 3, True),
            (day(3), 1, 2, 2 / 3, True),
            (day(4), 0, 2, 2 / 3, True),
            (day(6), 1, 3, 1.0, False),
        ],
    )
    assert "(2 of 3 leads matched)" in caplog.messages[-1]


def test_match_rate_does_not_double_count_after_failure_between_writes(
    inbox, leads, folder
):
    job = MatchRate(inbox.stream, leads, folder)
    for rows in ([session("u1", 5), session("u2", 5)], [session("u1", 1)]):
        inbox.land(rows)
        with stopping_at(KeyedTable, "upsert", call=2, seen_as=StreamingQueryException):
            job.run()
        job.run()
    assert rows_of(job.read(), "load_date", "matched") == [(day(2), 1), (day(6), 2)]


def test_class_changes_skip_stale_duplicate_and_invalid_corrections(
    spark, tmp_path, leads, folder
):
    def make_correction(correction_id, crm_id, hour, status, score="90"):
        return (
            correction_id,
            datetime(2025, 4, 1, hour, tzinfo=UTC),
            "u",
            crm_id,
            status,
            "",
            score,
        )

    inbox = Inbox(spark, tmp_path, WAREHOUSE_TABLES["crm_corrections"])
    job = LeadClassChanges(inbox.stream, leads, RULES, folder)
    initial_rows = [
        make_correction(1, "A", 5, "opened"),
        make_correction(2, "A", 5, "demo"),
        make_correction(3, "B", 1, "renewed"),
    ]
    inbox.land([*initial_rows, *initial_rows, make_correction(4, "A", 4, "won")])
    with stopping_at(KeyedTable, "upsert", call=2, seen_as=StreamingQueryException):
        job.run()
    stale_row = make_correction(5, "A", 3, "won")
    invalid_row = make_correction(6, "A", 9, "won", "x")
    inbox.land(
        [initial_rows[0], stale_row, invalid_row, make_correction(7, "Z", 1, "new")]
    )
    job.run()
    inbox.land([make_correction(8, "A", 5, "won")])
    job.run()
    assert rows_of(job.read()) == [
        (1, "A", "COLD", "NURTURING"),
        (2, "A", "NURTURING", "QUALIFIED"),
        (7, "Z", None, "COLD"),
        (8, "A", "QUALIFIED", "CONVERTED"),
    ]
