import random
import sys
import unicodedata

from leadloom.functions import text
from tests.support import evaluate


def test_whitespace_constant_matches_unicode_whitespace():
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces


def test_trimmed_strips_only_leading_and_trailing_whitespace(spark):
    texts = [f"{space}a{space}b{space}{space}" for space in text.WHITE_SPACE] + [
        "\u200ba",
        "",
        " ",
    ]
    assert evaluate(spark, text.trimmed, texts) == [value.strip() for value in texts]


def test_is_filled_is_false_only_for_null_and_empty(spark):
    assert evaluate(spark, text.is_filled, [None, "", " ", "a"]) == [
        False,
        False,
        True,
        True,
    ]


def test_parse_integer_handles_valid_and_invalid_formats(spark):
    cases = {
        " 42 ": 42,
        "\t7\u00a0": 7,
        "+5": 5,
        "-0": 0,
        "007": 7,
        "1_000": 1000,
        "-9223372036854775808": -(2**63),
        "0" * 5000 + "1": 1,
        **dict.fromkeys(
            ["9223372036854775808", "70.0", "1e2", "_1", "1__0", "1_", "--1"]
        ),
        **dict.fromkeys(["", " ", "1 0", "abc", "٣", "1_" * 5000, None]),
    }
    assert evaluate(spark, text.parse_integer, cases) == list(cases.values())


def test_parse_integer_matches_python_int_on_random_input(spark):
    def parse_with_python(value):
        try:
            return int(value)
        except ValueError:
            return None

    rng = random.Random(0)
    texts = [
        "".join(rng.choices("0123456789__+-. e\n", k=rng.randint(0, 6)))
        for _ in range(3000)
    ]
    assert evaluate(spark, text.parse_integer, texts) == [
        parse_with_python(value) for value in texts
    ]


def test_parse_whole_number_accepts_zero_fraction_or_exponent(spark):
    cases = {
        "4": 4,
        "-3.00": -3,
        "1.2E7": 12_000_000,
        "1e2": 100,
        "9007199254740993": 2**53 + 1,
    }
    cases |= {
        "9007199254740993.0": 2**53 + 1,
        "1200e-2": 12,
        "-0.0e-99999999999": 0,
        "0.1e1": 1,
    }
    cases |= dict.fromkeys(["1e-20", "3.0000000000000001", "1e99999999999", "9.3e18"])
    cases |= dict.fromkeys(
        ["2.5", "1.5E0", "1.0E30", "", "many", "true", "4 ", "NaN", None]
    )
    assert evaluate(spark, text.parse_whole_number, cases) == list(cases.values())


def test_lower_cased_handles_non_ascii(spark):
    assert evaluate(spark, text.lower_cased, ["AbZ-9", "ÜNÏ", None]) == [
        "abz-9",
        "ünï",
        None,
    ]


def test_composed_lower_normalizes_composed_and_decomposed_accents(spark):
    decomposed = unicodedata.normalize("NFD", "ÉTÉ")
    assert evaluate(spark, text.composed_lower, [decomposed, "Été", None]) == [
        "été",
        "été",
        None,
    ]
