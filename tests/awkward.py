"""Test data for a small warehouse in which nearly every row is an edge case.

All values are synthetic, and the malformed ones are intentional.
"""

import csv
import io
import json
import random
from dataclasses import asdict, replace
from datetime import UTC, datetime
from itertools import cycle

from leadloom.schemas import CRM_COLUMNS
from tests.support import RULES, day

ACCOUNTS = ["north", "north", "south", "far east/1+1%", "unlisted"]
USERS = [f"u{n}" for n in range(40)]
EDGE_CASE_USERS = [None, "", " ", "U1", " u2", "u3\u00a0", "\u3000", "Ünï", "ünï"]
LISTED_CAMPAIGNS = ["spring", "summer", "été_sale", "秋", "ab"]
UNLISTED_CAMPAIGNS = [
    "Spring",
    "sprng",
    " summer ",
    "e\u0301te\u0301-sale",
    "spring&trk=1",
    "zzz",
    "😀",
    "&",
]
CHANNELS = ["search", "mail", "start", "won", "a > b", " ", "", None]
STATUSES = [
    "won",
    "renewed",
    "demo",
    "quote",
    "opened",
    "new",
    "lost",
    "WON",
    " demo",
    "",
    None,
]
EDGE_CASE_SCORES = [
    None,
    "",
    " ",
    " 71 ",
    "+5",
    "-3",
    "1_0",
    "1__0",
    "70.0",
    "1e2",
    "9" * 18,
    "9" * 20,
]
EDGE_CASE_ISO_DATES = [
    None,
    "",
    "(unknown)",
    "2025-02-30",
    "2025-3-4",
    "20250304",
    "1970-01-01",
    "2052-03-09",
]
EDGE_CASE_MONTH_NAME_DATES = [
    None,
    "",
    "Total",
    "Feb 30, 2025",
    "MAR  4, 2025",
    "Mar 4, 2025 ",
    "March 4, 2025",
]
PRODUCTS = ["bike", "home", "", None, 'bike, "plus" \\ tier']
LINE_BREAKS = ["\n", "\r", "\r\n"]
LOAD_DAYS = [-2, 3, 4, 5, 6, 9, 12, 20, 21, 22, 23, 24, 25, 30, 31, 31, 31]


def generate_edge_case_tables(seed):
    """Generate rows for every warehouse table, skewed toward one user id and one CRM id."""
    rng = random.Random(seed)

    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else value

    def make_user_id():
        return (
            "guest"
            if rng.random() < 0.25
            else maybe_edge_case(rng.choice(USERS), EDGE_CASE_USERS)
        )

    def make_campaign():
        return rng.choice(
            [*LISTED_CAMPAIGNS * 4, *UNLISTED_CAMPAIGNS, "", "", None, None]
        )

    def make_feed_row(date_format, edge_case_dates):
        load_day = rng.choice(LOAD_DAYS)
        visit_date = day(load_day - rng.choice([-1, 0, 1, 1, 1, 2, 3, 4, 9])).strftime(
            date_format
        )
        site = (maybe_edge_case("p1", ["", None]), maybe_edge_case("Shop", ["", None]))
        session_count = maybe_edge_case(rng.randint(1, 3), [None, 0, -2, 400])
        record = (
            maybe_edge_case(visit_date, edge_case_dates),
            make_user_id(),
            rng.choice(CHANNELS),
            make_campaign(),
            session_count,
        )
        return (rng.choice(ACCOUNTS), day(load_day), *site, *record)

    def make_feed(size, date_format, edge_case_dates):
        rows = [make_feed_row(date_format, edge_case_dates) for _ in range(size)]
        redelivered_rows = [(row[0], day(31), *row[2:]) for row in rng.sample(rows, 25)]
        return rows + rng.sample(rows, 25) + redelivered_rows

    def make_crm_fields():
        crm_id = (
            "HOT"
            if rng.random() < 0.2
            else maybe_edge_case(f"L{rng.randrange(60)}", ["", None, "l1 "])
        )
        created_date = maybe_edge_case(
            str(day(rng.randint(-5, 45))), EDGE_CASE_ISO_DATES
        )
        score = maybe_edge_case(
            str(rng.choice([0, 30, 69, 70, 71, 100, 101])), EDGE_CASE_SCORES
        )
        user_id = maybe_edge_case(make_user_id(), ["nobody", "U7", "stranger"])
        return (
            user_id,
            crm_id,
            rng.choice(STATUSES),
            created_date,
            score,
            "3",
            rng.choice(PRODUCTS),
        )

    def make_csv_line():
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(make_crm_fields())
        line = buffer.getvalue()
        return maybe_edge_case(
            line, ["", " ", line[:7], f"{line},extra", 'u1,"L99', "u2;L98;won", ',"']
        )

    def make_json_line():
        keys = ["property_id", "property_name", "date", "custom_dimension_user_id"]
        keys += ["source_medium", "campaign_name", "sessions"]
        record = dict(
            zip(keys, make_feed_row("%Y-%m-%d", EDGE_CASE_ISO_DATES)[2:], strict=True)
        )
        record["sessions"] = maybe_edge_case(
            record["sessions"], ["4", 3.0, 2.5, "many", ""]
        )
        record["property_id"] = maybe_edge_case(record["property_id"], [123])
        record = {key: value for key, value in record.items() if rng.random() > 0.1}
        line = json.dumps({"device": {"property_id": "nested"}, **record})
        return maybe_edge_case(
            line, ["", " \t", "null", "7", "oops", f"[{line}]", line[:-9], f"{line} x"]
        )

    def make_spend_report(report_id):
        spend_day = rng.choice([2, 3, 20, 21, 22, 30])
        metrics = [
            maybe_edge_case(rng.randint(1, 900), [None, 0, -50]) for _ in range(4)
        ]
        dimensions = ("search", rng.randrange(12), day(spend_day), make_campaign())
        return (report_id, day(spend_day + rng.randint(1, 20)), *dimensions, *metrics)

    def shuffled(rows):
        return rng.sample(rows, len(rows))

    corrections = [
        (n, datetime(2025, 4, rng.randint(1, 4), tzinfo=UTC), *make_crm_fields())
        for n in range(1, 120)
    ]
    old_rules = replace(
        RULES, converted_statuses=("won",), qualified_lead_score_threshold=30
    )
    tables = {
        "ga4_sessions": make_feed(500, "%Y-%m-%d", EDGE_CASE_ISO_DATES),
        "adobe_sessions": make_feed(200, "%b %d, %Y", EDGE_CASE_MONTH_NAME_DATES),
        "ga4_lines": [
            (n, rng.choice(ACCOUNTS), day(rng.choice([30, 31])), make_json_line())
            for n in range(200)
        ],
        "crm_leads": [(3 * n, *make_crm_fields()) for n in range(140)],
        "crm_history": [
            (n, day(rng.choice([3, 10, 17, 31])), *make_crm_fields())
            for n in range(400)
        ],
        "crm_lines": [
            (
                n,
                f"{'ba'[n % 2]}.csv",
                n // 2 + 1,
                make_csv_line() if n > 1 else ",".join(CRM_COLUMNS),
            )
            for n in range(140)
        ],
        "crm_corrections": corrections + rng.sample(corrections, 15),
        "ad_spend": [make_spend_report(report_id) for report_id in range(120)],
        "campaigns": [
            ("spring", "search", "bike", day(4), day(22)),
            ("summer", "search", "home", None, day(10)),
            ("été_sale", "video", None, day(20), None),
            ("秋", "video", "", None, None),
            ("ab", "mail", "bike", None, None),
        ],
        "ingest_accounts": [(name,) for name in [*ACCOUNTS[:-1], "silent"]],
        "lead_rules": [
            {"rules_version": 1, "valid_from": day(5), **asdict(old_rules)},
            {
                "rules_version": 2,
                "valid_from": day(17),
                **asdict(old_rules),
                "nurturing_statuses": [],
            },
            {"rules_version": 7, "valid_from": day(17), **asdict(RULES)},
        ],
    }
    for name in ("crm_leads", "crm_history"):
        tables[name][::9] = map(
            _with_line_breaks, tables[name][::9], cycle(LINE_BREAKS)
        )
    return {name: shuffled(rows) for name, rows in tables.items()}


def _with_line_breaks(row, line_break):
    """Append ``line_break`` to the user id and embed a CSV-like second line in the product."""
    metadata, (user_id, *fields, _) = row[: -len(CRM_COLUMNS)], row[-len(CRM_COLUMNS) :]
    return (
        *metadata,
        f"{user_id or ''}{line_break}",
        *fields,
        f"bike{line_break}call back, L9, won",
    )
