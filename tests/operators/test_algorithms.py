"""Test the distributed algorithms against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from leadloom import bounded
from leadloom.operators import membership
from leadloom.operators.components import connected_components
from leadloom.operators.cooccurrence import count_shared_members
from leadloom.operators.grouping import first_per_key, last_per_key, lookup_join
from leadloom.operators.markov import (
    compute_first_passage_probabilities,
    compute_absorption_stats,
)
from leadloom.operators.ordering import with_preceding_max, with_preceding_sum
from leadloom.operators.spelling import find_nearest_terms
from tests.support import assert_same_rows, edit_distance, make_df, rows_of, settings

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def test_first_and_last_per_key_return_whole_row_including_nulls(spark):
    rows = [("k", 2, "b"), ("k", 1, None), ("k", 3, "c")]
    df = make_df(spark, rows, "key string, n int, v string")
    assert rows_of(first_per_key(df, ["key"], "n")) == [("k", 1, None)]
    assert rows_of(last_per_key(df, ["key"], "n", F.count("*"))) == [("k", 3, "c", 3)]


@pytest.mark.parametrize(
    "broadcast_limit", [1_000_000, 10], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_left_join_and_avoids_partition_skew(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", broadcast_limit)
    df = spark.range(4000, numPartitions=8)
    df = df.selectExpr("id", "CASE WHEN id > 9 THEN 0 WHEN id > 0 THEN id END AS key")
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup_join(df, lookup_df, "key", spread_by="id")
        actual = rows_of(joined_df, "key", "id", "value", spark_partition_id())
    assert [row[:3] for row in actual] == rows_of(df.join(lookup_df, "key", "left"))
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4


def test_running_aggregates_span_range_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("hhhhab"), position, rng.randint(-5, 500))
        for position in range(600)
    ]
    df = make_df(
        spark, rng.sample(rows, len(rows)), "key string, place int, value bigint"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        sums_df = with_preceding_sum(df, "total", "value", [desc("place")])
        maxima_df = with_preceding_max(df, "best", "value", ["place"], ["key"])
    assert_same_rows(
        sums_df, [(*row, sum(v for _, p, v in rows if p > row[1])) for row in rows]
    )
    preceding_values = [
        [v for k, p, v in rows if k == row[0] and p < row[1]] for row in rows
    ]
    assert_same_rows(
        maxima_df,
        [
            (*row, max(values, default=None))
            for row, values in zip(rows, preceding_values)
        ],
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    hub = [(f"h{n}", "hub") for n in range(200)]
    ring = [(f"r{n}", f"r{(n + 1) % 5}") for n in range(5)] * 2
    edges_df = make_df(
        spark, [*chain, *hub, *ring, ("loop", "loop")], "a string, b string"
    )
    labels = rows_of(connected_components(edges_df))
    component_sizes = Counter((node[0], component) for node, component in labels)
    assert sorted(component_sizes.values()) == [5, 201, 301]
    assert len({component for _, component in labels}) == 3


@pytest.mark.parametrize("max_distance", [1, 2])
def test_nearest_terms_match_brute_force_edit_distance(spark, max_distance):
    rng = random.Random(max_distance)

    def generate_words(count):
        return {
            "".join(rng.choices("abé😀", k=rng.randint(0, 9))) for _ in range(count)
        }

    texts = generate_words(500)
    terms = generate_words(40) | {"", "a"}
    nearest = {
        text: min((edit_distance(text, term), term) for term in terms) for text in texts
    }
    result_df = find_nearest_terms(
        make_df(spark, [(text,) for text in texts], "text string"),
        make_df(spark, [(term, term) for term in terms], "term string, name string"),
        max_distance,
    )
    expected = [
        (text, term, distance)
        for text, (distance, term) in nearest.items()
        if distance <= max_distance
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("words_per_pass", [16, 2])
def test_shared_member_counts_are_exact_for_single_and_multiple_blocks(
    spark, words_per_pass
):
    rng = random.Random(0)
    item_sets = [set(rng.choices(range(130), k=4)) for _ in range(200)] + [
        set(range(130))
    ]
    rows = [
        (member, item) for member, items in enumerate(item_sets) for item in items
    ] * 2
    pair_counts = Counter(
        pair
        for items in item_sets
        for pair in itertools.combinations_with_replacement(sorted(items), 2)
    )
    result_df = count_shared_members(
        make_df(spark, rows, "member int, item bigint"), 130, words_per_pass
    )
    assert_same_rows(result_df, [(*pair, count) for pair, count in pair_counts.items()])


@pytest.mark.parametrize("block_states", [100, 7])
@pytest.mark.parametrize("density", [0.05, 1])
def test_absorption_stats_match_matrix_power_series(spark, density, block_states):
    rng, size = np.random.default_rng(0), 40
    transition_matrix = rng.random((size, size + 1)) * (
        rng.random((size, size + 1)) < density
    )
    transition_matrix *= 0.8 / transition_matrix.sum(axis=1, keepdims=True).clip(
        min=1e-9
    )
    expected_visits = sum(
        np.linalg.matrix_power(transition_matrix[:, :size], steps)
        for steps in range(200)
    )

    state_names = [*map(str, range(size)), None]
    rows = [
        (state_names[i], state_names[j], weight)
        for (i, j), weight in np.ndenumerate(transition_matrix)
        if weight
    ]
    transitions_df = make_df(spark, rows, "source string, target string, weight double")
    states_df = make_df(spark, zip(state_names[:size]), "source string")
    expected = zip(
        state_names,
        expected_visits @ transition_matrix[:, size],
        expected_visits.diagonal(),
    )
    assert_same_rows(
        compute_absorption_stats(states_df, transitions_df, block_states), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(membership, "FILTER_WORDS", 200)
    users_df = spark.range(50_000).selectExpr("CAST(id AS string) AS user")
    filtered_rows = membership.apply_bloom_filter(
        users_df, users_df.filter("user % 50 = 0"), "user"
    ).collect()
    assert {row.user for row in filtered_rows} >= {str(n) for n in range(0, 50_000, 50)}
    assert len(filtered_rows) < 2000


def test_first_passage_probabilities_stop_at_goal_state(spark):
    rows = [
        ("a", "a", 0.5, False),
        ("a", "goal", 0.25, True),
        ("a", "stuck", 0.25, False),
    ]
    transitions_df = make_df(
        spark, rows, "source string, target string, weight double, is_goal boolean"
    )
    expected = [("a", 1, 0.25), ("a", 2, 0.125), ("a", 3, 0.0625)]
    assert_same_rows(compute_first_passage_probabilities(transitions_df, 3), expected)
