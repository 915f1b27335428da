"""Reconstruct conversation threads from quoted messages using only built-in DataFrame functions.

A *passage* is a sequence of non-blank lines with the same ``>`` prefix; the number of markers is
its quote level. Passages and their individual lines are normalised and hashed, so a quote still
matches after it is rewrapped or trimmed to a few lines. Each quoted hash is joined to the first
message in the conversation that contains it unquoted. The reply tree is then ordered depth first by
list ranking the Euler tour of its consecutive reply runs, so no task holds a whole conversation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    format_string,
    inline,
    isnull,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadloom.llm.documents import text_or_empty
from leadloom.operators.grouping import salted_lookup_join
from leadloom.operators.ordering import with_preceding_max, with_preceding_sum
from leadloom.workspace import materialize

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKER_PATTERN = r"(?:[ \t]*+>)"
_PASSAGE_PATTERN = rf"(?md)^({_QUOTE_MARKER_PATTERN}*+)[ \t]*+\S.*+(?:\n\1(?!{_QUOTE_MARKER_PATTERN})[ \t]*+\S.*+)*+"
# Matches quoted lines, an optional attribution line such as "Kim wrote:" and trailing blank lines.
_QUOTE_BLOCK_PATTERN = rf"(?md)^(?:.*\b(?:wrote|writes):\s*\n)?(?:{_QUOTE_MARKER_PATTERN}.*+\n?)++(?:[ \t\r]*+\n)*+"
# Characters ignored when matching a quote to its source passage. Case is also ignored.
_IGNORED_CHARS = " \t\r\xa0>"
_JUMPS_PER_PASS = 3


def thread_messages(messages_df: DataFrame) -> DataFrame:
    """Link each ``(conv_id, turn, role, text)`` row to its parent message and strip its quotes.

    The parent is the source of the least nested quote that matches an earlier message. Ties are
    broken by longest quote, then by latest source. If no quote matches, the parent is the previous
    turn and ``quote_level`` is null. The result also includes ``parent_turn``, ``depth`` and
    ``position``, which orders each message directly before its replies, oldest first.

    Null text is treated as empty, and text without quotes is unchanged. Exact duplicate rows are
    deduplicated. Other rows that share a turn are ordered by role and text hash, and null turns
    sort last. Rows with a null ``conv_id`` form one conversation.
    """
    parsed_df = materialize(_parse_messages(messages_df))
    keys_df = parsed_df.select("thread", "name").distinct()
    numbered_df = materialize(
        with_preceding_sum(keys_df, "number", lit(1), ["name"], ["thread"])
    )
    deduped_df = parsed_df.dropDuplicates(["thread", "name"]).join(
        numbered_df, ["thread", "name"]
    )

    tree_df = numbered_df.join(
        _find_quoted_parents(deduped_df), ["thread", "number"], "left"
    )
    tree_df = materialize(
        tree_df.withColumn("parent", coalesce("parent", col("number") - 1))
    )
    parents_df = numbered_df.selectExpr(
        "thread", "number AS parent", "name.turn AS parent_turn"
    )
    links_df = salted_lookup_join(
        tree_df, parents_df, "thread", "parent", spread_by="number"
    )
    tree_cols = ["parent_turn", "quote_level", "depth", "position"]
    return (
        parsed_df.dropDuplicates(["thread", "name"])
        .join(_with_depth_first_order(links_df), ["thread", "name"])
        .select("thread.conv_id", "name.turn", "name.role", "text", *tree_cols)
    )


def format_conversations(
    threaded_df: DataFrame, turn_format: str = TURN_FORMAT, part_messages: int = 256
) -> DataFrame:
    """Render the result of :func:`thread_messages` as training text, in reply order.

    Conversations are split into rows of at most ``part_messages`` messages, numbered by ``part``.
    Each row also lists its ``turns`` and ``parent_turns``; ``quote_links`` counts the parent links
    derived from quotes. ``turn_format`` takes the role (``unknown`` if null) and the text.
    """
    rendered = format_string(turn_format, coalesce("role", lit("unknown")), "text")
    message = struct("position", "turn", "parent_turn", rendered.alias("text"))
    part = expr(f"position DIV {part_messages:d}").alias("part")
    parts_df = threaded_df.groupBy("conv_id", part).agg(
        sort_array(collect_list(message)).alias("messages"),
        count("quote_level").alias("quote_links"),
    )
    return parts_df.select(
        "conv_id",
        "part",
        col("messages.turn").alias("turns"),
        col("messages.parent_turn").alias("parent_turns"),
        "quote_links",
        array_join("messages.text", "").alias("text"),
    )


def _strip_quotes(text: Column) -> Column:
    stripped = btrim(regexp_replace(text, _QUOTE_BLOCK_PATTERN, ""), lit("\r\n"))
    return when(text.rlike(f"(?md)^{_QUOTE_MARKER_PATTERN}"), stripped).otherwise(text)


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages into a compact sort key (``name``), unquoted text and hashed ``passages``."""
    text = text_or_empty()
    message_key = struct(
        isnull("turn").alias("last"), "turn", "role", xxhash64(text).alias("print")
    )
    passages = transform(
        regexp_extract_all(text, lit(_PASSAGE_PATTERN), 0), _hash_passage
    )
    return messages_df.select(
        struct("conv_id").alias("thread"),
        message_key.alias("name"),
        _strip_quotes(text).alias("text"),
        flatten(passages).alias("passages"),
    )


def _hash_passage(passage: Column) -> Column:
    """Return ``(level, hash, length)`` structs for a passage and each of its distinct lines."""
    level = regexp_count(
        regexp_extract(passage, f"^{_QUOTE_MARKER_PATTERN}*+", 0), lit(">")
    )
    normalized = lower(reduce(replace, map(lit, _IGNORED_CHARS), passage))

    def hash_segments(parsed: Column) -> Column:
        segments = array_union(parsed["lines"], array(array_join(parsed["lines"], "")))
        return transform(
            segments,
            lambda segment: struct(
                parsed["level"].alias("level"),
                xxhash64(segment).alias("hash"),
                octet_length(segment).alias("length"),
            ),
        )

    # Bind the level and lines to a lambda argument so they are evaluated only once.
    parsed = struct(level.alias("level"), split(normalized, "\n").alias("lines"))
    return transform(array(parsed), hash_segments)[0]


def _find_quoted_parents(messages_df: DataFrame) -> DataFrame:
    passages_df = messages_df.select("thread", "number", inline("passages"))
    unquoted_df = passages_df.filter("level = 0")
    sources_df = unquoted_df.groupBy("thread", "hash").agg(
        F.min("number").alias("parent")
    )
    quotes_df = passages_df.filter("level > 0")
    linked_df = salted_lookup_join(
        quotes_df, sources_df, "thread", "hash", spread_by="number"
    )
    best_parent = max_by("parent", struct(-col("level"), "length", "parent"))
    return (
        linked_df.filter("parent < number")
        .groupBy("thread", "number")
        .agg(best_parent.alias("parent"), F.min("level").alias("quote_level"))
    )


def _with_depth_first_order(tree_df: DataFrame) -> DataFrame:
    """Add each message's ``position`` and ``depth`` in a depth-first traversal of its reply tree.

    A reply to the immediately preceding message is always that message's first child. A *run* of
    such messages, identified by its first message number, is therefore contiguous in the traversal.
    Only runs are ranked, and a conversation without branches is a single run regardless of length.
    """
    run_start = when(expr("number = 0 OR parent != number - 1"), col("number"))
    messages_df = with_preceding_max(tree_df, "run", run_start, ["number"], ["thread"])
    messages_df = materialize(messages_df.withColumn("run", coalesce(run_start, "run")))
    runs_df = messages_df.groupBy("thread", "run").agg(
        count("*").alias("size"), F.min("parent").alias("parent")
    )
    parent_runs_df = messages_df.selectExpr(
        "thread", "number AS parent", "run AS above"
    )
    runs_df = salted_lookup_join(
        runs_df, parent_runs_df, "thread", "parent", spread_by="run"
    ).fillna(-1, "above")
    run_starts_df = _compute_run_starts(materialize(runs_df))
    offset = col("number") - col("run")
    return salted_lookup_join(
        messages_df, run_starts_df, "thread", "run", spread_by="number"
    ).withColumns({name: col(name) + offset for name in ("position", "depth")})


def _build_euler_tour(runs_df: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list in which step 2n enters run n and step 2n + 1 exits it.

    Each step has a predecessor pointer (``back``), the number of messages it visits (``entered``)
    and its change in depth (``down``). The root run has no exit step.
    """
    # The traversal backtracks through a run, so replies to its later messages are visited first.
    runs_df = runs_df.withColumn("rank", expr("struct(-parent AS height, run)"))
    siblings_df = with_preceding_max(
        runs_df, "elder", "rank", ["rank"], ["thread", "above"]
    )
    entry_steps_df = siblings_df.selectExpr(
        "thread",
        "2 * run",
        "coalesce(2 * elder.run + 1, 2 * above)",
        "size",
        "parent - above + 1",
    )
    last_child_df = runs_df.groupBy("thread", col("above").alias("run")).agg(
        F.max("rank")["run"].alias("child")
    )
    exit_steps_df = runs_df.filter("run > 0").join(
        last_child_df, ["thread", "run"], "left"
    )
    exit_steps_df = exit_steps_df.selectExpr(
        "thread",
        "2 * run + 1",
        "coalesce(2 * child + 1, 2 * run)",
        "0L",
        "above - parent - 1",
    )
    return entry_steps_df.union(exit_steps_df).toDF(
        "thread", "step", "back", "entered", "down"
    )


def _compute_run_starts(runs_df: DataFrame) -> DataFrame:
    """Compute each run's starting ``position`` and ``depth`` as prefix sums over the Euler tour.

    Pointer jumping multiplies the distance each pointer spans on every pass. A step that reaches
    the start of the tour is excluded from later passes and gets a unique negative pointer, which
    avoids join key skew.
    """
    steps_df = materialize(
        _build_euler_tour(runs_df).withColumn("size", col("entered"))
    )
    resolved_df = steps_df.filter("back < 0")
    pending_df = steps_df.filter("back >= 0")
    while not pending_df.isEmpty():
        predecessors_df = resolved_df.union(pending_df).drop("size")
        predecessors_df = predecessors_df.toDF(
            "thread", "back", "further", "entries", "descent"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending_df = pending_df.join(
                predecessors_df, ["thread", "back"], "left"
            ).selectExpr(
                "thread",
                "step",
                "if(further >= 0, further, -1 - step) AS back",
                "entered + zeroifnull(entries) AS entered",
                "down + zeroifnull(descent) AS down",
                "size",
            )
        steps_df = materialize(pending_df)
        resolved_df = resolved_df.union(steps_df.filter("back < 0"))
        pending_df = steps_df.filter("back >= 0")
    return resolved_df.filter("step % 2 = 0").selectExpr(
        "thread", "step DIV 2 AS run", "entered - size AS position", "down - 1 AS depth"
    )
