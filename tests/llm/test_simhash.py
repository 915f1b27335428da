import random
import re
from itertools import combinations

import pytest
import xxhash

from leadloom.llm.documents import read_table
from leadloom.llm.simhash import (
    find_near_duplicate_edges,
    fingerprint,
    near_duplicates,
    simhash_groups,
)
from tests.llm.support import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_text,
    rows_equal,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_hamming_distance(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return find_connected_components(fingerprints, edges)


def brute_force_clusters(pairs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in pairs]
    components = group_by_hamming_distance([simhash for _, simhash in fingerprints])
    for doc_id, simhash in fingerprints:
        member_ids = [
            other_id
            for other_id, other_simhash in fingerprints
            if other_simhash in components[simhash]
        ]
        yield doc_id, f"{simhash:016x}", min(member_ids, key=id_order)


def test_fingerprint_matches_reference_simhash():
    for text in [
        "",
        " ",
        "One",
        "É two",
        "a\x1cb\xa0c D\x0be",
        "w x y z",
        "ab " * 70_000,
    ]:
        assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 1024), (3, 7), (1, 7), (5, 50)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, tile_size
):
    rng = random.Random(distance)
    centres = [0, -1, *(rng.getrandbits(63) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(700)
    )
    fingerprints = [
        ((rng.choice(centres) ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, tile_size).collect()
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )
    assert len(edges) < 3 * len(fingerprints)


def test_clusters_edge_case_documents_and_incremental_edits(spark):
    words = generate_text(3, 400).split()
    edited_docs = []
    for step in range(40):
        words[step * 10] = "edited"
        edited_docs.append((200 - step, " ".join(words)))
    pairs = [*make_edge_case_documents(), *edited_docs]
    rows = near_duplicates(documents(spark, pairs)).collect()
    assert rows_equal([row[:3] for row in rows], brute_force_clusters(pairs))
    assert all(row.is_first == (row.doc_id == row.component_id) for row in rows)


def test_near_duplicates_handles_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    pairs = read_table(spark, small_dir).select("doc_id", "text").collect()
    assert rows_equal(
        simhash_groups(spark, small_dir).collect(), brute_force_clusters(pairs)
    )
