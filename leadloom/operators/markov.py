"""Markov chains represented as edge lists of ``source``, ``target`` and ``weight``."""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.errors import InvalidInputError

BLOCK_STATES = 512

# Every task holds the sparse chain in memory; it is broadcast at 24 bytes per transition.
MAX_TRANSITIONS = 4_000_000

_GOAL_STATE = None

# Pickle this module by value so that executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_absorption_stats(
    states: DataFrame, transitions: DataFrame, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Compute each state's absorption probability (``goal_chance``) and expected ``own_visits``.

    A null ``target`` is the goal. If a state's weights sum to less than 1, the remainder is the
    probability of absorption elsewhere; every walk must terminate. The ``source`` values in
    ``states`` are partitioned into blocks. Each block's task reduces the chain by eliminating other
    states, which preserves both statistics, then solves the reduced chain for its own states.
    """
    chain = transitions.selectExpr(
        "xxhash64(source)", "if(target IS NULL, NULL, xxhash64(target))", "weight"
    )
    chain = chain.limit(MAX_TRANSITIONS + 1).toArrow()
    if chain.num_rows > MAX_TRANSITIONS:
        raise InvalidInputError(
            f"the chain has more than {MAX_TRANSITIONS} distinct transitions"
        )
    broadcast_chain = states.sparkSession.sparkContext.broadcast(chain)

    num_blocks = states.count() // block_size + 1
    states_with_block = states.selectExpr(
        "source", "xxhash64(source) AS id", f"pmod(id, {num_blocks}) AS block"
    )
    return (
        states_with_block.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _solve_block(broadcast_chain.value, block),
            "source string, goal_chance double, own_visits double",
        )
    )


def _solve_block(chain: pa.Table, block: pa.Table) -> pa.Table:
    state_ids = block["id"].to_pylist()
    out_edges = _eliminate_states(chain, set(state_ids))
    index = {
        state: i
        for i, state in enumerate(
            [*state_ids, *(out_edges.keys() - set(state_ids)), _GOAL_STATE]
        )
    }
    transition_matrix = np.zeros((len(index), len(index)))
    for source, weights in out_edges.items():
        transition_matrix[index[source], [index[target] for target in weights]] = list(
            weights.values()
        )
    visits = np.linalg.solve(
        (np.eye(len(index)) - transition_matrix).T, np.eye(len(index), len(state_ids))
    )
    columns = [
        block["source"],
        visits[index[_GOAL_STATE]].clip(min=0),
        visits.diagonal(),
    ]
    return pa.table(columns, names=["source", "goal_chance", "own_visits"])


def _eliminate_states(
    chain: pa.Table, retained_states: set[int]
) -> dict[int, dict[int | None, float]]:
    """Eliminate states, lowest in-degree times out-degree first, while the chain stays sparse."""
    out_edges = defaultdict(dict)
    in_edges = defaultdict(set)
    for source, target, weight in zip(
        *(column.to_pylist() for column in chain.columns)
    ):
        out_edges[source][target] = weight
        in_edges[target].add(source)

    def estimate_fill_in(state: int) -> int:
        return len(in_edges[state]) * len(out_edges[state])

    queue = sorted(
        (estimate_fill_in(state), state)
        for state in {*out_edges, *in_edges} - retained_states - {_GOAL_STATE}
    )
    while queue:
        queued_fill_in, state = heapq.heappop(queue)
        if queued_fill_in < estimate_fill_in(state):
            heapq.heappush(queue, (estimate_fill_in(state), state))
        elif estimate_fill_in(state) <= min(len(out_edges), BLOCK_STATES):
            exit_weights = out_edges.pop(state)
            exit_probability = 1 - exit_weights.pop(state, 0)
            sources = in_edges.pop(state) - {state}
            for target in exit_weights:
                in_edges[target].remove(state)
                in_edges[target] |= sources
            for weights in map(out_edges.get, sources):
                scale = weights.pop(state) / exit_probability
                for target, weight in exit_weights.items():
                    weights[target] = weights.get(target, 0) + scale * weight
    return out_edges


def compute_first_passage_probabilities(
    transitions: DataFrame, max_steps: int
) -> DataFrame:
    """Compute the probability (``chance``) that ``source`` first reaches a goal in exactly ``steps``.

    ``is_goal`` flags transitions into a goal state. Goal states must have no outgoing transitions.
    """
    single_step = transitions.filter("is_goal").selectExpr(
        "source", "1 AS steps", "weight AS chance"
    )
    probabilities = single_step
    for _ in range(max_steps - 1):
        target_probabilities = _sum_probability_by_steps(
            probabilities
        ).withColumnRenamed("source", "target")
        multi_step = transitions.join(target_probabilities, "target").selectExpr(
            "source", "steps + 1 AS steps", "weight * chance AS chance"
        )
        probabilities = single_step.unionByName(multi_step)
    return _sum_probability_by_steps(probabilities)


def _sum_probability_by_steps(probabilities: DataFrame) -> DataFrame:
    return probabilities.groupBy("source", "steps").agg(F.sum("chance").alias("chance"))
