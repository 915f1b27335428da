"""End-to-end tests of the daily job, from raw files to stored outputs. All data is synthetic."""

import json
import logging
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from leadloom import workspace
from leadloom.cli import main
from leadloom.errors import MissingDeliveryError, ConfigError, InvalidInputError
from leadloom.plans.daily import load
from leadloom.plans.daily.load import (
    LoadOptions,
    RunReport,
    run_backfill,
    run_daily_load,
)
from leadloom.plans.daily.reports import dead_letters_newest_first, leads_report
from leadloom.plans.daily.warehouse_runs import reload_delivery_guard
from leadloom.plans.ingest.sessions import ingest_sessions
from leadloom.schemas import DEAD_LETTER_SCHEMA, LEADS_TABLE_SCHEMA
from leadloom.sinks.outputs import Outputs
from tests.support import (
    RULES,
    LandingZoneWriter,
    make_adobe_record,
    make_crm_row,
    day,
    executed_plans,
    read_files_under,
    make_ga4_record,
    rows_of,
    get_write_input_nodes,
    stopping_at,
    write_warehouse,
)

RUN_DATE = day(31)

CRM_LINES = [
    "ada,L1,won,2025-03-01,95,5,bike",
    ' ben\t,L2,demo,2025-03-02,70,2,"home, ""plus"""',
    "cy,L3,demo,2025-03-03,69,1,",
    "dee,L4,opened,2025-03-04,,9,bike",
    "eli,L5,lost,2025-03-05,5,90,bike",
    "ada,L6,lost,2025-03-06,1,1,",
    "flo,L1,won,2025-03-07,50,1,",
    ",L7,won,2025-03-08,50,1,",
    "gus,L8,won,2025-03-09,high,1,",
]


def populate_landing_zone(folder):
    landing = LandingZoneWriter(folder, accounts=["north", "south", "silent"])
    landing.crm(CRM_LINES)
    north_records = [make_ga4_record("ada", campaign="spring")] * 2 + [
        make_ga4_record("cy"),
        make_ga4_record(None),
    ]
    landing.ga4(RUN_DATE, north_records)
    landing.ga4(RUN_DATE, [make_ga4_record("ben", campaign="summer")], "south")
    landing.ga4(
        RUN_DATE, [make_ga4_record("dee", campaign="hidden"), "broken"], "unlisted"
    )
    landing.adobe(
        RUN_DATE,
        [
            make_adobe_record("ada", "Mar 2, 2025", "winter"),
            make_adobe_record("zoe", "Total"),
        ],
    )
    landing.ga4(day(30), [make_ga4_record("eli", "2025-03-29", "autumn")])
    return landing


@pytest.fixture
def landing(tmp_path):
    return populate_landing_zone(tmp_path)


@pytest.fixture
def outputs(spark, landing):
    return Outputs(spark, landing.root)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Return the report and outputs of one successful run."""
    root = populate_landing_zone(tmp_path_factory.mktemp("daily")).root
    return run_daily_load(spark, root, RUN_DATE), Outputs(spark, root)


def test_leads_are_attributed_and_classified(finished):
    leads_df = finished[1].leads.read().filter("source_system = 'crm'")
    columns = ["analytics_user_id", "crm_id", "product_interest", "campaign_name"]
    assert rows_of(leads_df, *columns, "lead_classification") == [
        ("ada", "L1", "bike", "winter", "CONVERTED"),
        ("ben", "L2", 'home, "plus"', "summer", "QUALIFIED"),
        ("cy", "L3", None, None, "COLD"),
        ("dee", "L4", "bike", None, "NURTURING"),
        ("eli", "L5", "bike", None, "COLD"),
    ]


def test_feed_rows_and_leads_share_one_table(finished):
    leads_df = finished[1].leads.read()
    assert leads_df.columns == LEADS_TABLE_SCHEMA.names
    rows = rows_of(leads_df)
    assert Counter(row[13] for row in rows) == {"ga4": 5, "adobe": 2, "crm": 5}
    visit = ("zoe", "", "", "", 0, None, None, "r1", "Group", "Banners", 2)
    assert (*visit, 0, 0.0, "adobe", "", RUN_DATE, "") in rows
    lead = ("ada", "2025-03-01", "L1", "won", 95, "bike", "winter", "", "", "", 0)
    assert (*lead, 0, 0.0, "crm", "CONVERTED", RUN_DATE, "") in rows


def test_run_report_lists_all_counters_sorted_by_name(finished):
    report = finished[0]
    assert list(report.counters.items()) == [
        ("adobe/records_processed", 2),
        ("classify/cold", 2),
        ("classify/converted", 1),
        ("classify/nurturing", 1),
        ("classify/qualified", 1),
        ("crm/records_discarded", 2),
        ("crm/records_processed", 7),
        ("ga4/records_processed", 5),
        ("join/crm_matched", 3),
        ("join/crm_no_match", 2),
    ]
    assert (report.match_rate, report.alert) == (0.6, True)


@pytest.mark.parametrize(("matched", "unmatched"), [(7, 3), (0, 0)])
def test_no_alert_at_match_rate_threshold_or_without_leads(matched, unmatched):
    assert not RunReport(
        RUN_DATE, {"join/crm_matched": matched, "join/crm_no_match": unmatched}
    ).alert


def test_dead_letters_are_written_as_ndjson_to_run_date_partition(finished):
    part_files = read_files_under(f"{finished[1].root}/dead-letter/date=2025-03-31")
    lines = b"".join(
        content for path, content in part_files.items() if path.suffix == ".json"
    ).splitlines()
    dead_letters = [json.loads(line) for line in lines]
    assert all(list(record) == DEAD_LETTER_SCHEMA.names for record in dead_letters)
    assert {
        json.loads(record["raw_record"])["crm_id"]: record["reason"]
        for record in dead_letters
    } == {
        "L1": "duplicate_crm_id",
        "L7": "missing_analytics_user_id",
        "L8": "invalid_lead_score",
    }
    (error_timestamp,) = {
        datetime.fromisoformat(record["error_timestamp"]) for record in dead_letters
    }
    assert error_timestamp.tzinfo == UTC


def test_leads_report_is_sorted_by_classification_and_descending_score(finished):
    report_df = leads_report(finished[1], RUN_DATE).select(
        "lead_classification", "lead_score", "sort_rank"
    )
    assert report_df.collect() == [
        *[("", 0, 1)] * 7,
        ("COLD", 69, 8),
        ("COLD", 5, 9),
        ("CONVERTED", 95, 10),
        ("NURTURING", 0, 11),
        ("QUALIFIED", 70, 12),
    ]


def test_rerun_overwrites_only_its_own_partition(spark, landing, outputs):
    run_backfill(spark, landing.root, day(1), RUN_DATE)
    previous_day_files = {
        file
        for file in read_files_under(landing.root).items()
        if "2025-03-30" in str(file[0])
    }
    landing.crm(CRM_LINES[:1] + CRM_LINES[-1:])
    stricter_rules_path = landing.rules(
        replace(RULES, converted_statuses=()), "stricter.json"
    )

    run_daily_load(
        spark, landing.root, RUN_DATE, LoadOptions(rules_path=stricter_rules_path)
    )
    leads_df = outputs.leads.read([RUN_DATE]).filter("source_system = 'crm'")
    assert rows_of(leads_df, "crm_id", "lead_classification") == [("L1", "COLD")]
    dead_letter_dates = [
        row.run_date for row in dead_letters_newest_first(outputs).collect()
    ]
    assert dead_letter_dates == [RUN_DATE, day(30), day(30), day(30)]
    assert previous_day_files <= read_files_under(landing.root).items()


def test_empty_result_still_overwrites_partition(spark, landing, outputs):
    run_daily_load(spark, landing.root, RUN_DATE)
    landing.crm([])
    no_accounts_options = LoadOptions(
        accounts_path=landing.write("nobody.json", '{"account_ids": []}')
    )
    report = run_daily_load(spark, landing.root, RUN_DATE, no_accounts_options)
    assert outputs.leads.read().isEmpty()
    assert outputs.dead_letters().read().isEmpty()
    assert list(report.counters.values()) == [0] * 10


def test_restart_after_failure_matches_clean_run(
    spark, landing, outputs, finished, caplog
):
    with stopping_at(load, "write_dead_letters"):
        run_daily_load(spark, landing.root, RUN_DATE)
    assert (outputs.leads.dates(), outputs.dead_letters().dates()) == ([RUN_DATE], [])

    with caplog.at_level(logging.INFO, "leadloom"):
        assert run_daily_load(spark, landing.root, RUN_DATE) == finished[0]
    assert rows_of(outputs.leads.read()) == rows_of(finished[1].leads.read())
    assert outputs.dead_letters().read().count() == 3
    assert "2025-03-31: join/crm_matched = 3" in caplog.messages
    assert "match rate 60.0%" in caplog.messages[-1]


def test_killed_run_leaves_only_committed_output(spark, landing, monkeypatch):
    shared_dir = workspace.get_shared_folder(spark).removeprefix("file:")
    shared_paths_before = read_files_under(shared_dir).keys()
    input_files = read_files_under(landing.root)
    with monkeypatch.context() as patch, stopping_at(load, "write_dead_letters"):
        patch.setattr(workspace, "_remove", lambda *_: None)
        patch.setattr(workspace.ExecutorCache, "__exit__", lambda *_: None)
        run_daily_load(spark, landing.root, RUN_DATE)
    # Killing an application also terminates its executors, dropping their cached data.
    spark.catalog.clearCache()
    changed_files = read_files_under(landing.root).items() ^ input_files.items()
    assert changed_files and all(
        "leads_enriched" in path.parts for path, _ in changed_files
    )
    run_daily_load(spark, landing.root, RUN_DATE)
    assert read_files_under(shared_dir).keys() == shared_paths_before


def test_missing_delivery_fails_only_its_own_date_before_any_write(
    spark, tmp_path, capsys
):
    landing = LandingZoneWriter(tmp_path, accounts=["north", "south"])
    landing.crm(CRM_LINES)
    for account in ("north", "south"):
        landing.ga4(RUN_DATE, [make_ga4_record("ada")], account)
        landing.adobe(RUN_DATE, [], account)
    landing.ga4(day(30), [make_ga4_record("ada")])
    landing.ga4(day(30), [make_ga4_record("ada")], "south", name="_hidden.json")
    landing.adobe(day(30), [], "south")
    run_daily_load(spark, landing.root, day(30))
    landing.crm(CRM_LINES[:1])
    files_before = read_files_under(landing.root)

    command = [
        "daily",
        "--root",
        landing.root,
        "--date",
        str(day(30)),
        "--require-deliveries",
    ]
    assert main(command) == 1
    assert "2025-03-30: adobe/north, ga4/south" in capsys.readouterr().err
    assert read_files_under(landing.root) == files_before

    with pytest.raises(MissingDeliveryError) as exc_info:
        run_backfill(
            spark, landing.root, day(30), RUN_DATE, LoadOptions(require_deliveries=True)
        )
    assert exc_info.value.absent == {day(30): ["adobe/north", "ga4/south"]}
    assert files_before.items() <= read_files_under(landing.root).items()
    assert Outputs(spark, landing.root).leads.read([RUN_DATE]).count() == 3


def test_guarded_reload_does_not_sort_before_either_write(spark, tmp_path):
    partitions = [
        {"folder_account": "north", "load_date": day(day_number)}
        for day_number in (29, 30, 31)
    ]
    data_dir = write_warehouse(
        tmp_path,
        ga4_sessions=[
            partition | make_ga4_record("u1", campaign="spring")
            for partition in partitions
        ],
        adobe_sessions=[
            partition | make_adobe_record("zoe") for partition in partitions[1:]
        ],
        crm_leads=[make_crm_row(1)],
        ingest_accounts=[("north",)],
    )
    with executed_plans(spark) as plans:
        runs_df = reload_delivery_guard(spark, data_dir)
    write_input_nodes = get_write_input_nodes(plans, "leads_enriched")
    assert len(write_input_nodes) == 2 and "Sort" not in write_input_nodes
    assert rows_of(
        runs_df, "processing_date", "outcome", "feed_rows", "attributed"
    ) == [
        (day(29), "stopped", 1, 1),
        (day(30), "replaced", 2, 1),
        (day(31), "replaced", 2, 1),
    ]


def test_backfill_isolates_deliveries_by_date(spark, landing, finished, tmp_path):
    options = LoadOptions(leads_path=str(tmp_path / "elsewhere"))
    landing.ga4(day(29), [make_ga4_record("ada")])
    reports = run_backfill(spark, landing.root, day(30), day(40), options)
    assert [(report.run_date, report.matched) for report in reports] == [
        (day(30), 1),
        (RUN_DATE, 3),
    ]

    table = Outputs(spark, landing.root, options.leads_path).leads
    assert rows_of(table.read([RUN_DATE])) == rows_of(finished[1].leads.read())
    attributed_df = table.read([day(30)]).filter(
        "source_system = 'crm' AND campaign_name IS NOT NULL"
    )
    assert rows_of(attributed_df, "analytics_user_id", "campaign_name") == [
        ("eli", "autumn")
    ]
    with pytest.raises(ConfigError):
        run_backfill(spark, landing.root, day(2), day(1))


def test_malformed_line_fails_strict_run_before_any_write(spark, landing):
    landing.ga4(RUN_DATE, ['{"property_id": "cut off'], name="more.json")
    files_before = read_files_under(landing.root)
    with pytest.raises(InvalidInputError, match="malformed_json in account_id=north"):
        run_daily_load(spark, landing.root, RUN_DATE)
    assert read_files_under(landing.root) == files_before


def test_session_ingest_quarantines_invalid_lines_until_fixed(spark, landing, outputs):
    landing.ga4(RUN_DATE, ["[1]"], name="more.json")
    assert ingest_sessions(spark, landing.root, strict=False).count() == 8
    assert rows_of(outputs.ga4_quarantine().read()) == [
        ("north", RUN_DATE, "not_an_object", "[1]")
    ]

    landing.ga4(RUN_DATE, [make_ga4_record("new")], name="more.json")
    assert (
        main(["ingest-sessions", "--root", landing.root, "--date", str(RUN_DATE)]) == 0
    )
    stored_rows = outputs.sessions.read().collect()
    assert Counter(row.load_date for row in stored_rows) == {day(30): 1, RUN_DATE: 8}
    assert outputs.ga4_quarantine().read().isEmpty()


def test_crm_ingest_accounts_for_every_row(landing, outputs):
    assert main(["ingest-crm", "--root", landing.root, "--date", str(RUN_DATE)]) == 0
    assert rows_of(outputs.lead_history.read(), "crm_id") == [
        (f"L{n}",) for n in range(1, 7)
    ]
    assert outputs.dead_letters().read().count() == len(CRM_LINES) - 6


def test_cli_runs_daily_job_and_queries_outputs(spark, landing, finished, capsys):
    assert main(["daily", "--root", landing.root, "--date", str(RUN_DATE)]) == 0
    assert json.loads(capsys.readouterr().out)["counters"] == finished[0].counters

    sql = (
        "SELECT count(*) AS n FROM leads_enriched WHERE processing_date = '2025-03-31'"
    )
    assert (
        main(["sql", "--root", landing.root, "--output", f"{landing.root}/out", sql])
        == 0
    )
    assert rows_of(spark.read.parquet(f"{landing.root}/out")) == [(12,)]
    assert main(["dead-letters", "--root", landing.root]) == 0
    assert "invalid_lead_score" in capsys.readouterr().out


def test_leads_can_be_stored_in_catalog_table(spark, landing, finished):
    options = [
        "--root",
        landing.root,
        "--date",
        str(RUN_DATE),
        "--leads-table",
        "default.leads",
    ]
    assert main(["daily", *options]) == 0
    assert rows_of(spark.table("leads"), *LEADS_TABLE_SCHEMA.names) == rows_of(
        finished[1].leads.read()
    )
    assert main(["report", *options, "--output", f"{landing.root}/report"]) == 0
    assert spark.read.parquet(f"{landing.root}/report").count() == 12


def test_cli_passes_parameters_to_query(spark, awkward_dir, tmp_path, capsys):
    command = ["query", "top_campaigns_per_account", "--data-dir", awkward_dir]
    assert main([*command, "--set", "places=1", "--output", f"{tmp_path}/out"]) == 0
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out").select("place").distinct()
    ) == [(1,)]
    assert main([*command, "--set", "places=many"]) == 1
    assert "takes places=5" in capsys.readouterr().err
    assert main(["query", "retargeting_audience", "--data-dir", awkward_dir]) == 1
    assert "needs --set run_date=" in capsys.readouterr().err


def test_cli_reports_invalid_config(spark, tmp_path, capsys):
    assert main(["daily", "--root", str(tmp_path), "--date", str(RUN_DATE)]) == 1
    assert "expected exactly one document" in capsys.readouterr().err
