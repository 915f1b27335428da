import duckdb
import numpy as np
import pytest

from leadloom.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    build_index,
    deduplicate,
    deduplicate_against,
    exact_duplicates,
)
from leadloom.llm.perfect_hash import PerfectHash
from tests.llm.support import documents, make_edge_case_documents, rows_equal


def run_reference_sql(table):
    return (
        duckdb.connect()
        .register("documents", table)
        .sql(EXACT_DUPLICATES_SQL)
        .fetchall()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 4), dtype=np.uint64)
    keys[:2, :3] = 0
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.5 * size + 100


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_matches_reference_sql_on_sample_corpus(spark, medium_dir):
    table = spark.read.parquet(f"{medium_dir}/documents.parquet").toArrow()
    assert rows_equal(
        exact_duplicates(spark, medium_dir).collect(), run_reference_sql(table)
    )


def test_edge_cases_whitespace_variants_and_hot_key(spark):
    whitespace_variants = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "a\x1cb",
    ]
    new_docs = [(n, "only in the newer half") for n in (900, 900, 901)]
    pairs = [
        *make_edge_case_documents(),
        *enumerate(whitespace_variants, 20),
        *((n, "hot") for n in range(100, 400)),
        *new_docs,
    ]
    docs_df = documents(spark, pairs)
    assert rows_equal(
        deduplicate(docs_df).drop("key").collect(), run_reference_sql(docs_df.toArrow())
    )


@pytest.mark.parametrize(
    "pairs", [[], [(None, "a"), (None, "a")]], ids=["no rows", "no ids"]
)
def test_empty_history(spark, pairs):
    docs_df = documents(spark, pairs)
    assert rows_equal(
        deduplicate(docs_df).drop("key").collect(), run_reference_sql(docs_df.toArrow())
    )


def test_deduplicate_against_ignores_stale_index_entries(spark, tmp_path):
    indexed_docs = [
        (50, "old  text"),
        (51, "old text"),
        (52, "since edited"),
        (53, "since deleted"),
    ]
    build_index(documents(spark, indexed_docs)).write.parquet(str(tmp_path / "index"))
    history_df = documents(spark, [*indexed_docs[:2], (52, "edited")])
    batch = [
        "old\ttext",
        "new",
        "new",
        "since edited",
        "since deleted",
        "since deleted",
    ]
    result_df = deduplicate_against(
        documents(spark, enumerate(batch)),
        history_df,
        spark.read.parquet(str(tmp_path / "index")),
    )
    assert sorted(
        map(tuple, result_df.select("doc_id", "keep_id", "kept").collect())
    ) == [
        (0, 50, False),
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (4, 4, True),
        (5, 4, False),
    ]
