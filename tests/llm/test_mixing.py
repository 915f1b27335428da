import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadloom.errors import ConfigError
from leadloom.llm.documents import read_table
from leadloom.llm.mixing import (
    SplittingTree,
    allocate_capped_shares,
    assign_cyclic_weights,
    mix_sources,
    source_mix,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    rows_equal,
    write_input_table,
)


def test_capped_shares_redistribute_excess():
    assert allocate_capped_shares(60, [1, 2, 3], [99, 99, 99]) == [10, 20, 30]
    assert allocate_capped_shares(60, [1, 2, 3], [99, 24, 6]) == [30, 24, 6]
    assert allocate_capped_shares(60, [0, 2, 3], [99, 0, 50]) == [0, 0, 50]


def test_splitting_tree_assigns_each_block_once_and_balances_shards():
    quotas = [300, 0, 1, 64, 35]
    partitions = [pa.record_batch({"id": ids}) for ids in ([6, 0, 3], [1, 5, 2, 4])]
    assignments = [
        row
        for partition in partitions
        for batch in SplittingTree(quotas, 7, seed=1).deal([partition])
        for row in batch.to_pylist()
    ]
    blocks = sorted((row["number"], row["block"]) for row in assignments)
    assert blocks == [
        (source_index, n)
        for source_index, quota in enumerate(quotas)
        for n in range(quota)
    ]
    assert set(Counter(row["shard"] for row in assignments).values()) == {57, 58}


def test_shard_allocation_follows_hypergeometric_distribution():
    counts = np.array(
        [SplittingTree([120, 280], 4, seed).share(2)[1][0] for seed in range(3000)]
    )
    assert counts.mean() == pytest.approx(30, abs=0.3)
    assert counts.var() == pytest.approx(100 * 0.3 * 0.7 * 300 / 399, rel=0.1)


def test_source_mix_handles_capped_and_null_sources(spark, tmp_path):
    sources = ["Z"] * 50 + ["a"] * 2 + [None] * 34
    rows = [(n, "one two", None, source, None) for n, source in enumerate(sources)]
    result = source_mix(
        spark,
        write_input_table(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), tmp_path),
    ).collect()
    assert Counter(row[1:] for row in result) == {
        (2, 100, 40.0, 0): 30,
        (2, 100, 40.0, 2): 20,
        (2, 4, 12.0, 6): 2,
        (2, 68, 120.0, 2): 8,
        (2, 68, 120.0, 4): 26,
    }


def sampled_words_per_source(spark, sizes, target):
    """Return the sampled word counts of 12 sources with the same document sizes in different orders."""
    rows = [(source, size) for source in "abcdefghijkl" for size in sizes]
    rows = [
        (n, "w " * size, None, source, None) for n, (source, size) in enumerate(rows)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    mix = mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, [1]),
        share=target / sum(sizes),
        shards=4,
    )
    mixed_rows = mix.rows_of(docs_df).collect()
    word_counts = Counter()
    assert (
        max(Counter(row.doc_id for row in mixed_rows).values())
        == target // sum(sizes) + 1
    )
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    return list(word_counts.values())


@pytest.mark.parametrize("target", [1000, 3190], ids=["first pass", "second pass"])
def test_short_documents_fill_target_when_long_document_does_not_fit(spark, target):
    assert sampled_words_per_source(spark, [990] + [10] * 120, target) == [target] * 12


def test_long_document_replaces_short_ones_when_needed_to_reach_target(spark):
    assert sampled_words_per_source(spark, [950] + [10] * 30, 1000) == [1000] * 12


def test_sampling_skips_multiple_oversized_documents(spark):
    assert (
        sampled_words_per_source(spark, [*range(100, 300, 7), *[1] * 300], 300)
        == [300] * 12
    )


def test_mixing_edge_case_documents_is_independent_of_partitioning(spark):
    docs_df = documents(spark, make_edge_case_documents())
    assert assign_cyclic_weights(docs_df) == {"s0": 1, "s1": 2, None: 3}
    mixes = [
        mix_sources(docs_df.repartition(n), assign_cyclic_weights(docs_df), shards=4)
        for n in (1, 5)
    ]
    placements = [mix.placements.drop("row").collect() for mix in mixes]
    assert rows_equal(*placements)
    assert len({row[1:] for row in placements[0]}) == len(placements[0])
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in make_edge_case_documents()
    ]
    assert rows_equal(mixes[0].documents.select("key.doc_id", "size").collect(), sizes)
    mixed_df = mixes[0].rows_of(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert rows_equal(
        mixed_df.select("doc_id").collect(), [row.key[:1] for row in placements[0]]
    )


@pytest.mark.parametrize(
    "pairs", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_source_mix_handles_empty_input(spark, tmp_path, pairs):
    result = source_mix(
        spark, write_input_table(documents(spark, pairs), tmp_path)
    ).collect()
    assert rows_equal(result, [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in pairs])


def test_block_assignments_are_not_broadcast(spark, capsys):
    docs_df = documents(spark, make_edge_case_documents())
    mix_sources(docs_df, assign_cyclic_weights(docs_df)).placements.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"(\w+Join) \[number#\w+, block#", plan) == ["SortMergeJoin"]


def test_rejects_negative_weights(spark):
    with pytest.raises(ConfigError):
        mix_sources(documents(spark, []), {"a": -1})


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, medium_dir):
    mix_pdf = (
        source_mix(spark, medium_dir)
        .join(read_table(spark, medium_dir), "doc_id")
        .toPandas()
    )
    assert len(mix_pdf) == 1000 and set(mix_pdf["taken"] / mix_pdf["size"]) <= {
        0,
        1,
        2,
        3,
    }
    source_totals = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals["target"].sum() == pytest.approx(mix_pdf["size"].sum())
    assert source_totals["taken"].tolist() == pytest.approx(
        source_totals["target"].tolist(), rel=0.05
    )
