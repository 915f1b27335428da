from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from leadloom.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_columns,
    estimate_similarity,
    compute_signatures,
)
from tests.llm.support import documents, make_edge_case_documents, generate_text


def generalised_jaccard(left, right):
    left = Counter(left.lower().split())
    right = Counter(right.lower().split())
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    "pair",
    [
        ("a b c", "C  b A "),
        ("a b c", "d e f"),
        ("a", "a a a a"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a " * 1000 + "b", "a " * 900 + "c"),
        (generate_text(1, 400), generate_text(2, 400)),
        (generate_text(1, 400), generate_text(1, 300)),
    ],
    ids=range(7),
)
def test_collision_rate_approximates_generalised_jaccard_similarity(pair):
    left, right = compute_signatures(pa.array(pair), samples=8001)
    assert (left == right).mean() == pytest.approx(generalised_jaccard(*pair), abs=0.02)


def test_fingerprint_depends_only_on_document_text(spark):
    rows = fingerprint_documents(documents(spark, make_edge_case_documents())).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert (
            row.fingerprint == compute_signatures(pa.array([row.text or ""])).tobytes()
        )
        assert any(row.fingerprint) == bool((row.text or "").strip())
        assert row.key == "extra"


def test_similarity_is_fraction_of_matching_samples(spark):
    pairs = [(None, ""), ("", "word"), ("same", "same")]
    pairs += [(generate_text(n, 50), generate_text(n, 30)) for n in range(1200)]
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    df = df.withColumn("both", fingerprint_columns("a", "b"))
    similarities = [
        row[0]
        for row in df.select(
            estimate_similarity(col("both")[0], col("both")[1])
        ).collect()
    ]
    left, right = (
        compute_signatures(pa.array(texts).fill_null("")) for texts in zip(*pairs)
    )
    assert similarities[:3] == [1, 0, 1]
    assert similarities == (left == right).mean(1).tolist()


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
