import csv
import io
import json
import random
from dataclasses import asdict, replace

import pytest

from leadloom import files
from leadloom.errors import ConfigError, InvalidInputError
from leadloom.rules import LeadRules
from leadloom.sources.config import read_accounts, read_rules
from leadloom.sources.landing import LandingZone
from leadloom.sources.lines import add_line_numbers
from leadloom.sources.warehouse import Warehouse
from tests.support import (
    RULES,
    LandingZoneWriter,
    make_adobe_record,
    day,
    rows_of,
    settings,
    write_warehouse,
)

RULES_JSON = json.dumps(asdict(RULES))


@pytest.fixture
def landing(tmp_path):
    return LandingZoneWriter(tmp_path, accounts=["north", "south", "north", 7])


@pytest.fixture
def zone(spark, landing):
    return LandingZone(spark, landing.root)


def test_reads_config_from_json(spark, zone):
    assert read_rules(spark, zone.rules_path) == RULES
    assert read_accounts(spark, f"file:{zone.accounts_path}") == ["7", "north", "south"]


@pytest.mark.parametrize(
    "text",
    [
        "",
        f"{RULES_JSON}\n{RULES_JSON}",
        f"[{RULES_JSON}]",
        json.dumps({**asdict(RULES), "converted_statuses": "won"}),
        json.dumps({**asdict(RULES), "qualified_lead_score_threshold": "70"}),
    ],
    ids=["none", "two", "array", "statuses not a list", "threshold not a number"],
)
def test_read_rules_requires_exactly_one_valid_document(spark, landing, text):
    with pytest.raises(ConfigError):
        read_rules(spark, landing.write("rules.json", text))


@pytest.mark.parametrize("path", ["nowhere.json", "config/*.json", "config"])
def test_config_path_must_match_exactly_one_file(spark, landing, path):
    with pytest.raises(ConfigError):
        read_accounts(spark, f"{landing.root}/{path}")


def test_rules_table_requires_exactly_one_latest_version(spark, tmp_path):
    version = {"rules_version": 1, "valid_from": day(1), **asdict(RULES)}
    for rows in ([], [version, version]):
        with pytest.raises(ConfigError):
            Warehouse(spark, write_warehouse(tmp_path, lead_rules=rows)).rules()


def test_nulls_in_status_list_are_ignored():
    document = {
        **json.loads(RULES_JSON),
        "converted_statuses": ["won", None, "renewed"],
    }
    assert LeadRules.from_document(document) == RULES


def test_line_numbers_preserve_order_across_splits_and_files(spark, landing):
    lines_by_file = {
        "a.csv": ["", *(f"a{n}" for n in range(700))],
        "b.csv": ["b0"],
        "c.csv": ["c0", ""],
    }
    for name, lines in lines_by_file.items():
        landing.write(f"parts/{name}", "".join(f"{line}\r\n" for line in lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        lines_df = spark.read.text(f"{landing.root}/parts")
        actual = (
            add_line_numbers(lines_df, [lines_df["value"]]).drop("file_name").collect()
        )
    numbered_lines = [
        pair for lines in lines_by_file.values() for pair in enumerate(lines, 1)
    ]
    assert sorted(actual) == [
        (line_id, *pair) for line_id, pair in enumerate(numbered_lines, 1)
    ]


def test_first_line_of_each_crm_file_is_skipped_as_header(landing, zone):
    landing.write(
        "crm/files/data.csv/1.csv", "\ufeffVisitor,Lead\nu1,A\nVisitor,Lead\n"
    )
    landing.write("crm/files/data.csv/2.csv", "\nu2,B")
    assert rows_of(zone.crm_rows(), "line_id", "crm_id") == [
        (2, "A"),
        (3, "Lead"),
        (5, "B"),
    ]


def test_multiline_csv_fields_round_trip(landing, zone):
    rng, buffer = random.Random(0), io.StringIO()
    fragments = ["\n", "\r", "\r\n", '"', ",", "\\", " ", "#", "é", "a"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(7)]
        for _ in range(300)
    ]
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
        [["header"], *rows]
    )
    landing.write("crm/files/data.csv", buffer.getvalue())
    actual = sorted(replace(zone, multi_line_crm=True).crm_rows().collect())
    assert [list(row[1:]) for row in actual] == rows


def test_partition_glob_matches_only_requested_accounts(spark, landing):
    for folder in ["a", "b", "a,b", "{b}", "x%2Fy", "%2A", "ab"]:
        landing.write(f"feed/account_id={folder}/part.json", "")
    for accounts in (["a,b", "{b}", "x/y", "*"], ["a"], []):
        pattern = files.build_partition_glob(spark, "account_id", accounts)
        paths = files.glob(spark, f"{landing.root}/feed/{pattern}")
        assert sorted(
            files.get_partition_value(path, "account_id") for path in paths
        ) == sorted(accounts)


def test_missing_crm_snapshot_or_empty_folder_raises(landing, zone):
    with pytest.raises(InvalidInputError):
        zone.crm_rows()
    (landing.path / "crm/files/data.csv").mkdir(parents=True)
    with pytest.raises(InvalidInputError):
        zone.crm_rows()


def test_reads_only_requested_account_and_date_partitions(landing, zone, caplog):
    for account in ("north", "west"):
        for load_day in (30, 31):
            landing.ga4(day(load_day), [f"{account} {load_day}"], account)
    landing.ga4(day(31), ["notes"], name="README.txt")
    lines_df = zone.ga4_lines(["north", "south"], [day(31)])
    assert rows_of(lines_df) == [("north", day(31), "north 31")]
    assert len(lines_df.inputFiles()) == 1
    assert caplog.messages == ["no ga4 delivery from: south"]
    assert zone.load_dates() == [day(30), day(31)]


def test_feed_without_input_files_is_empty(zone):
    assert zone.ga4_lines().isEmpty()
    assert zone.adobe_rows(["north"], [day(31)]).isEmpty()


def test_account_names_may_contain_special_characters(landing, zone):
    folder_by_account = {"a b+c": "a b+c", "x/y%": "x%2Fy%25", "shop[1]": "shop[1]"}
    for folder in folder_by_account.values():
        landing.ga4(day(31), ["line"], folder)
    assert rows_of(zone.ga4_lines(folder_by_account), "folder_account") == [
        (account,) for account in sorted(folder_by_account)
    ]


def test_partition_date_does_not_overwrite_record_date(landing, zone):
    landing.adobe(day(31), [make_adobe_record("u1", "Mar 4, 2025")])
    columns = ["folder_account", "report_suite_id", "load_date", "date"]
    assert rows_of(zone.adobe_rows(), *columns) == [
        ("north", "r1", day(31), "Mar 4, 2025")
    ]


def test_missing_adobe_columns_get_defaults_per_file(landing, zone):
    optional_columns = [
        "report_suite_id",
        "account_name",
        "marketing_channel",
        "campaign",
        "visits",
    ]
    landing.adobe(
        day(31),
        [make_adobe_record("absent")],
        name="old.parquet",
        without=optional_columns,
    )
    landing.adobe(
        day(31),
        [make_adobe_record("partly")],
        name="mid.parquet",
        without=optional_columns[:2],
    )
    landing.adobe(day(31), [{"custom_user_id": "null"}], name="new.parquet")
    assert rows_of(zone.adobe_rows(), "custom_user_id", *optional_columns) == [
        ("absent", "", "", "", None, 0),
        ("null", None, None, None, None, None),
        ("partly", "", "", "Banners", None, 2),
    ]


def test_rejects_non_vectorized_parquet_reader_that_misapplies_defaults(spark, zone):
    non_vectorized_conf = {"spark.sql.parquet.enableVectorizedReader": "false"}
    with settings(spark, non_vectorized_conf), pytest.raises(ConfigError):
        zone.adobe_rows()
