import zlib
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from leadloom.errors import InvalidInputError
from leadloom.llm.documents import read_table
from leadloom.llm.genetic import UNPLACED, Island
from leadloom.llm.packing import (
    SearchConfig,
    _evolve_island,
    tokenize_and_split,
    pack,
    packed_sequences,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    rows_equal,
    load_test_tokenizer,
)


def expected_pieces(pairs, capacity):
    tokenizer = load_test_tokenizer()
    for doc_id, text in pairs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(num_bins):
    """Return lengths that exactly fill ``num_bins`` bins of size 1000.

    Best-fit decreasing does not find this optimal packing.
    """
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, 260, num_bins)
    return np.concatenate([first, second, 1000 - first - second]).astype(np.int32)


def test_evolution_improves_initial_population_and_keeps_packings_valid():
    island = Island(make_triplet_lengths(60), 1000, np.random.default_rng(0))
    greedy_packing = island.best_fit(np.full(180, UNPLACED, np.int32))
    # Each parent has half of the optimal bins, with every remaining item in its own bin.
    optimal_bins = np.tile(np.arange(60, dtype=np.int32), 3)
    singleton_bins = 60 + np.arange(180, dtype=np.int32)
    parents = [
        island.best_fit(
            np.where(optimal_bins % 2 == parity, optimal_bins, singleton_bins)
        )
        for parity in (0, 1)
    ]
    survivors = island.evolve([greedy_packing, *parents], generations=600)
    assert island.cost(survivors[0]) < min(map(island.cost, [greedy_packing, *parents]))
    for packing in survivors:
        loads = np.bincount(packing, island.lengths)
        assert 0 < loads.min() and loads.max() <= 1000


@pytest.mark.parametrize(("shortest", "longest"), [(513, 1024), (400, 700), (250, 500)])
def test_initial_population_halves_best_fit_waste_without_short_items(
    shortest, longest
):
    rng = np.random.default_rng(0)
    island = Island(rng.integers(shortest, longest, 4096), 2048, rng)
    loads_per_packing = [
        np.bincount(packing, island.lengths) for packing in island.founders()
    ]
    assert all(0 < loads.min() and loads.max() <= 2048 for loads in loads_per_packing)
    greedy_waste, *other_waste = (
        len(loads) - island.lengths.sum() / 2048 for loads in loads_per_packing
    )
    assert min(other_waste) < greedy_waste / 2


def test_falls_back_to_best_fit_early_when_tiny_items_have_no_exact_fit():
    rng = Mock(wraps=np.random.default_rng(0))
    island = Island(np.full(300, 3), 256, rng)
    assert [island.cost(packing)[0] for packing in island.founders()] == [4, 4, 4]
    assert rng.random.call_count < 300


def test_fitter_migrant_ranks_first_and_migrates_to_next_island():
    lengths = make_triplet_lengths(20)
    optimal_bins = np.tile(np.arange(20), 3).tolist()
    packings = pa.array(
        [[list(range(60))], [optimal_bins]], pa.list_(pa.list_(pa.int32()))
    )
    island_data = {
        "pool": [0, 0],
        "island": [2, 2],
        "lengths": [lengths] * 2,
        "packings": packings,
    }
    local_row, migrant_row = _evolve_island(
        1000, SearchConfig(islands=3), 1, pa.table(island_data)
    ).to_pylist()
    assert (local_row["island"], local_row["packings"][0]) == (2, optimal_bins)
    assert (migrant_row["island"], migrant_row["packings"]) == (0, [optimal_bins])


def test_search_beats_best_fit_decreasing_with_multiple_pools(spark):
    lengths = make_triplet_lengths(400)
    greedy_bin_count = (
        Island(lengths, 1000, None).best_fit(np.full(1200, UNPLACED, np.int32)).max()
        + 1
    )
    pieces_df = spark.createDataFrame(
        [(int(n), "kept", "old") for n in lengths],
        "length long, item string, offset string",
    )
    rows = pack(pieces_df, 1000, SearchConfig(pool_pieces=400)).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert {row.item for row in rows} == {"kept"}
    assert 400 <= count_gapless_sequences(rows, 1000) < greedy_bin_count


def test_packs_all_edge_case_documents(spark):
    rows = pack(
        tokenize_and_split(
            documents(spark, make_edge_case_documents()), end_id=0, capacity=64
        ),
        64,
    ).collect()
    assert rows_equal(
        [(*row[:4], bytes(row.ids)) for row in rows],
        expected_pieces(make_edge_case_documents(), 64),
    )
    count_gapless_sequences(rows, 64)


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(tokenize_and_split(documents(spark, []), end_id=0)).collect() == []
    with pytest.raises(InvalidInputError, match="3 pieces"):
        pack(
            spark.createDataFrame([(0,), (None,), (9,), (8,)], "length long"),
            capacity=8,
        )


def test_packs_sample_corpus_with_minimal_padding(spark, medium_dir):
    pairs = read_table(spark, medium_dir).select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(pairs, 2048)
    ]
    rows = packed_sequences(spark, medium_dir).collect()
    assert rows_equal([row[:5] for row in rows], expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048
    )
