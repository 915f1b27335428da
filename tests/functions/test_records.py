"""Tests for CSV and JSON line parsing. All malformed lines are synthetic."""

import csv
import json
import random

from leadloom.functions.records import csv_cells, is_json_value, with_json_fields
from tests.support import evaluate, make_df


def test_csv_quoting_applies_only_at_field_start(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi"""': ["a,b", 'say "hi"'],
        'a"b, "c",d\\': ['a"b', ' "c"', "d\\"],
        '"a\\",b': ["a\\", "b"],
        'a,"never closed, really': ["a", "never closed, really"],
        'a,"': ["a", ""],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    assert evaluate(spark, csv_cells, cases) == list(cases.values())


def test_csv_cells_matches_stdlib_on_random_lines(spark):
    def has_no_text_after_closing_quote(line):
        try:
            next(csv.reader([line], strict=True))
        except csv.Error as error:
            return "expected after" not in str(error)
        return True

    rng = random.Random(0)
    lines = [
        "".join(rng.choices('ab,,"" \\é', k=rng.randint(1, 12))) for _ in range(4000)
    ]
    lines = list(filter(has_no_text_after_closing_quote, lines))
    assert evaluate(spark, csv_cells, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def parse_json_fields(spark, lines):
    lines_df = make_df(spark, list(enumerate(lines)), "n int, line string")
    return [row.fields for row in with_json_fields(lines_df).orderBy("n").collect()]


def test_json_fields_distinguish_missing_from_null_and_preserve_nested_objects(spark):
    line = ' {"a": null, "b": 12, "c": "caf\\u00e9", "d": {"e": 1}} '
    assert parse_json_fields(spark, [line]) == [
        {"a": None, "b": "12", "c": "café", "d": '{"e":1}'}
    ]


def test_json_parsing_rejects_trailing_content_and_nonstandard_syntax(spark):
    lines = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        '{"a":1},{"end":"1"}]',
    ]
    lines += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"tab\there"}',
        "1 2",
        "",
        "{",
    ]
    assert not any(evaluate(spark, is_json_value, lines))
    assert parse_json_fields(spark, lines) == [None] * len(lines)


def test_json_validation_matches_stdlib_on_corrupted_lines(spark):
    def get_json_type(line):
        try:
            return type(json.loads(line))
        except ValueError:
            return None

    def corrupt(line):
        pos = rng.randint(0, len(line))
        return (
            line[:pos]
            + rng.choice(["", *'{}[],:" \\1e.-'])
            + line[pos + rng.choice([0, 1, 99]) :]
        )

    rng = random.Random(0)
    valid_lines = ['{"a":"x\\n","b":[1,{"c":null}],"y":{"z":"\\t"},"d":-1.5e3}']
    valid_lines += ['{"y":"skipped\\n"}', "{}", "[{}]", '"s"', '""', "null", "12"]
    lines = valid_lines + [
        corrupt(rng.choice([*valid_lines, *valid_lines[:1] * 8])) for _ in range(20_000)
    ]
    assert evaluate(spark, is_json_value, lines) == [
        get_json_type(line) is not None for line in lines
    ]
    is_object = [fields is not None for fields in parse_json_fields(spark, lines)]
    assert is_object == [get_json_type(line) is dict for line in lines]
