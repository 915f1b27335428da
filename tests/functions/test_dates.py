import itertools
from datetime import date, datetime

from leadloom.functions.dates import iso_day, month_name_day, week_start
from tests.support import evaluate


def test_iso_day_requires_strict_format_and_valid_date(spark):
    cases = {"2025-03-04": date(2025, 3, 4), "2024-02-29": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["2025-02-29", "2025-3-4", "20250304", "2025-03-04T00:00:00"]
    )
    cases |= dict.fromkeys(
        [" 2025-03-04", "2025-03-04\n", "0000-01-01", "２０２５-03-04", "", None]
    )
    assert evaluate(spark, iso_day, cases) == list(cases.values())


def test_month_name_day_matches_strptime(spark):
    def parse_with_strptime(text):
        try:
            return datetime.strptime(text, "%b %d, %Y").date()
        except ValueError:
            return None

    parts = [
        ["Jan", "FEB", "mar", "dEc", "March", "mär", "an,", "Xyz", " Jan"],
        [" ", "  ", "\t", "\u00a0", ""],
        ["4", "04", "29", "30", "0", "010", ""],
        [", ", ",  ", ",", " "],
        ["2024", "2025", "0000", "25", "2025 ", "2025\n"],
    ]
    texts = ["".join(choice) for choice in itertools.product(*parts)] + [
        "",
        "Total",
        "2025-03-04",
    ]
    assert evaluate(spark, month_name_day, texts) == [
        parse_with_strptime(text) for text in texts
    ]


def test_month_name_day_parses_all_months(spark):
    days = [date(2025, month, 1) for month in range(1, 13)]
    assert (
        evaluate(spark, month_name_day, [day.strftime("%b %d, %Y") for day in days])
        == days
    )


def test_weeks_start_on_monday(spark):
    actual = evaluate(
        spark, lambda text: week_start(iso_day(text)), ["2025-03-09", "2025-03-10"]
    )
    assert actual == [date(2025, 3, 3), date(2025, 3, 10)]
