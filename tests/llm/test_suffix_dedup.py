import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.errors import ConfigError
from leadloom.llm import suffix_dedup
from leadloom.llm.anchors import AnchorScheme
from leadloom.llm.documents import read_table
from leadloom.llm.string_runs import (
    common_prefix_lengths,
    front_encode,
    merge_runs,
    decode_run,
)
from leadloom.llm.suffix_dedup import remove_duplicate_substrings, repeated_passages
from tests.llm.support import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_text,
    rows_equal,
)


def brute_force_duplicate_spans(pairs, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in pairs]
    first_doc_by_substring = {}
    for doc_id, data in sorted(encoded_docs, key=lambda pair: id_order(pair[0])):
        for offset in range(len(data) - length + 1):
            first_doc_by_substring.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded_docs:
        spans = []
        for offset in range(len(data) - length + 1):
            if first_doc_by_substring[data[offset : offset + length]] != doc_id:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(data), spans, deduplicated


def assert_matches_brute_force(spark, pairs, length=50, **options):
    rows = remove_duplicate_substrings(
        documents(spark, pairs), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    ]
    assert rows_equal(actual, brute_force_duplicate_spans(pairs, length))
    return {row[0]: row for row in actual}


def to_byte_matrix(strings, width):
    return np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width)


BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, max_size=12), max_size=9))
def test_loser_tree_merges_front_coded_runs(runs):
    encoded_runs = [front_encode(to_byte_matrix(sorted(run), 4)) for run in runs]
    rows, prefix_lengths, run_ids = merge_runs(
        [decode_run(run, 4) for run in encoded_runs], 4
    )
    assert list(map(bytes, rows)) == sorted(sum(runs, []))
    assert prefix_lengths.tolist() == common_prefix_lengths(rows).tolist()
    assert all(
        list(map(bytes, rows[run_ids == n])) == sorted(run)
        for n, run in enumerate(runs)
    )


def test_loser_tree_skips_known_common_prefixes():
    accessed_offsets = []

    class AccessTrackingBytes(bytes):
        def __getitem__(self, index):
            accessed_offsets.append(index.start if isinstance(index, slice) else index)
            return bytes(self)[index]

    def make_run(run_id):
        suffixes = range(run_id, 200, 4)
        return (
            (AccessTrackingBytes(b"p" * 9 + bytes([suffix])), 9 * (suffix > run_id))
            for suffix in suffixes
        )

    rows, _, _ = merge_runs(map(make_run, range(4)), 10)
    assert rows[:, -1].tolist() == list(range(200))
    # Only the three initial comparisons read the prefix, since its length is not yet known.
    assert sum(offset < 9 for offset in accessed_offsets) == 3 * 4


def test_removes_50_byte_duplicates_but_keeps_49_byte_duplicates(spark):
    passage = generate_text(1, 30)[:50]
    pairs = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:49]})"),
        (4, passage[:25]),
        (5, passage[25:]),
        (6, passage + passage),
        (7, generate_text(2, 20) * 3),
    ]
    rows_by_doc_id = assert_matches_brute_force(spark, pairs)
    assert [rows_by_doc_id[n][2] for n in range(1, 8)] == [
        [],
        [(1, 51)],
        [],
        [],
        [],
        [(0, 100)],
        [],
    ]
    assert rows_by_doc_id[2][3] == b"[]"


@pytest.mark.parametrize("length", [8, 21, 50])
def test_deduplicates_random_fragments_across_blocks_and_partitions(
    spark, length, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_SPLITTERS", 8)
    rng = random.Random(length)
    sources = [
        generate_text(1, 80),
        "ab" * 90,
        "\0" * 90,
        "".join(rng.choices("xyé", k=400)),
    ]

    def sample_fragment():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 2 * length)]

    pairs = [
        (rng.randrange(150), "".join(sample_fragment() for _ in range(6)))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, pairs, length, block_bytes=40 * length)


def test_periodic_texts_use_few_anchors_and_deduplicate_exactly(spark):
    data = np.zeros(200_000, np.uint8)
    assert len(AnchorScheme(50).find(data, np.array([0, len(data)]))) < len(data) / 20
    rng = random.Random(0)
    patterns = ["a", "ab", "was ", "abcabd", generate_text(1, 3), generate_text(2, 5)]
    pairs = [(500, "a" * 70_000)]
    for doc_id in range(120):
        runs = (
            (rng.choice(patterns) * 300)[: rng.randint(40, 52 + doc_id)]
            for _ in range(3)
        )
        pairs.append((doc_id, "".join(run[rng.randrange(4) :] for run in runs)))
    assert_matches_brute_force(spark, pairs, block_bytes=3000)


def test_deduplicates_passage_shared_by_all_documents_across_range_partitions(spark):
    pairs = [
        (n, f"{n * 7919} {generate_text(0, 12)[:55]} {n * 104729}") for n in range(600)
    ]
    assert_matches_brute_force(spark, pairs, block_bytes=1500)


def test_handles_edge_cases_and_empty_input_and_rejects_short_length(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())
    assert_matches_brute_force(spark, [(1, None), (2, "")])
    assert_matches_brute_force(spark, [])
    with pytest.raises(ConfigError):
        remove_duplicate_substrings(documents(spark, []), length=3)


def test_blocks_and_duplicates_are_each_shuffled_once(spark, capsys):
    remove_duplicate_substrings(documents(spark, [(1, "text")])).explain()
    shuffle_keys = re.findall(r"Exchange (?:\w+\()+(\w+)#", capsys.readouterr().out)
    assert shuffle_keys == ["own_block", "block", "window"]


def test_sample_corpus_report_matches_brute_force(spark, small_dir):
    pairs = read_table(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_duplicate_spans(pairs, 50)
    ]
    assert rows_equal(repeated_passages(spark, small_dir).collect(), expected)
