"""Tests for chat threading and formatting. All chat turns are synthetic."""

import random
import re

import pytest

from leadloom.llm.chat import format_conversations, thread_messages
from tests.llm.support import generate_text, rows_equal, with_conflicting_columns

LONG_TEXT = "\n".join(generate_text(n, 8) for n in range(5000))


def messages(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df).withColumnsRenamed(
        {"key": "thread", "row": "number"}
    )


def quote_lines(text):
    return re.sub("(?m)^", "> ", text)


@pytest.fixture(scope="module")
def threaded(spark):
    rows = [
        (1, 0, "ana", "Shall we meet\non Monday?\n\nBring the maps."),
        (
            1,
            1,
            "bo",
            "Ana wrote:\r\n> shall we  MEET on\r\n> Monday?\r\n\r\nYes, at noon.",
        ),
        (1, 2, "cy", "Which ones?\n\n>Bring the maps."),
        (
            1,
            3,
            "ana",
            ">> Shall we meet on Monday?\n> Yes, at noon.\nGood.\n> unknown\n2 > 1",
        ),
        (1, 4, "bo", "> > Which ones?\n> words that nobody sent\nAll."),
        (1, 5, None, "No quote.\n"),
        (2, 0, "ana", "> said only later\nFirst."),
        (2, 1, "bo", "said only later"),
        (2, 1, "bo", "said only later"),
        (2, 1, "cy", None),
        (2, None, "bo", "> Bring the maps."),
        (None, 0, "ana", LONG_TEXT),
        (None, 1, "bo", ""),
        (None, 2, "cy", f"{quote_lines(LONG_TEXT)}\nToo long."),
    ]
    return thread_messages(messages(spark, rows)).cache()


def test_quotes_link_replies_and_are_removed(threaded):
    conversation_df = threaded.filter("conv_id = 1").orderBy("position")
    actual = conversation_df.select(
        "turn", "parent_turn", "quote_level", "depth", "text"
    ).collect()
    assert list(map(tuple, actual)) == [
        (0, None, None, 0, "Shall we meet\non Monday?\n\nBring the maps."),
        (1, 0, 1, 1, "Yes, at noon."),
        (3, 1, 1, 2, "Good.\n2 > 1"),
        (2, 0, 1, 1, "Which ones?"),
        (4, 2, 2, 2, "All."),
        (5, 4, None, 3, "No quote.\n"),
    ]


def test_edge_case_rows(threaded):
    assert rows_equal(
        threaded.filter("conv_id IS DISTINCT FROM 1").collect(),
        [
            (2, 0, "ana", "First.", None, None, 0, 0),
            (2, 1, "bo", "said only later", 0, None, 1, 1),
            (2, 1, "cy", "", 1, None, 2, 2),
            (2, None, "bo", "", 1, None, 3, 3),
            (None, 0, "ana", LONG_TEXT, None, None, 0, 0),
            (None, 1, "bo", "", 0, None, 1, 1),
            (None, 2, "cy", "Too long.", 0, 1, 1, 2),
        ],
    )


def test_long_conversations_are_rendered_in_parts(threaded):
    parts_df = format_conversations(
        threaded.filter("conv_id = 1"), "[%s] %s|", part_messages=4
    )
    first, second = parts_df.orderBy("part").collect()
    assert first[:5] == (1, 0, [0, 1, 3, 2], [None, 0, 1, 0], 3)
    assert tuple(second) == (
        1,
        1,
        [4, 5],
        [2, 4],
        1,
        "[bo] All.|[unknown] No quote.\n|",
    )


def test_deep_and_wide_tree_is_traversed_depth_first(spark):
    rng = random.Random(0)
    parents = {
        n: rng.choice([0, n - 1, n - 1, rng.randrange(n)]) for n in range(1, 300)
    }
    rows = [
        (7, n, "user", f"> message {parent}\nmessage {n}")
        for n, parent in parents.items()
    ]

    def walk(turn, depth):
        yield turn, depth
        for child in (n for n, parent in parents.items() if parent == turn):
            yield from walk(child, depth + 1)

    result_df = thread_messages(messages(spark, [(7, 0, "user", "message 0"), *rows]))
    expected = [(position, *node) for position, node in enumerate(walk(0, 0))]
    assert rows_equal(result_df.select("position", "turn", "depth").collect(), expected)


def test_branch_replies_are_ordered_after_long_reply_chain(spark):
    rows = [(7, n, "user", f"message {n}") for n in range(2000)]
    late_reply_parents = {
        2000: 5,
        2001: 1500,
        2002: 2001,
        2003: 5,
        2004: 1999,
        2005: 2001,
    }
    rows += [
        (7, n, "user", f"> message {parent}\nmessage {n}")
        for n, parent in late_reply_parents.items()
    ]
    actual = (
        thread_messages(messages(spark, rows))
        .select("position", "turn", "depth")
        .collect()
    )
    expected_tail = [
        (2004, 2000),
        (2001, 1501),
        (2002, 1502),
        (2005, 1502),
        (2000, 6),
        (2003, 6),
    ]
    expected = [(n, n) for n in range(2000)] + expected_tail
    assert sorted(actual) == [
        (position, *node) for position, node in enumerate(expected)
    ]


def test_empty_input(spark):
    assert format_conversations(thread_messages(messages(spark, []))).collect() == []
