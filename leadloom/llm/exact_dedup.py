"""Exact deduplication against a historical corpus, using a minimal perfect hash of its digests.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
empty. The history index is a table of small shards. Each slot in a shard stores a full SHA-256
digest and the key of its canonical document (``winner``): the historical document with the smallest
id for that text.

A document matches the history only if its slot contains its digest and the canonical text, looked
up by that key, is byte-identical. A stale index therefore never causes a document to be wrongly
removed. Unmatched documents are deduplicated among themselves by digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from leadloom.llm.arrays import get_bytes_and_offsets
from leadloom.llm.documents import (
    KEY_TYPE,
    document_key,
    min_document_key,
    read_table,
    get_shuffle_partitions,
    text_or_empty,
)
from leadloom.llm.perfect_hash import NO_SLOT, PerfectHash
from leadloom.operators.grouping import NUM_SALT_BUCKETS, salted_lookup_join
from leadloom.workspace import materialize

DIGESTS_PER_SHARD = 16_384

_INDEX_SCHEMA = f"shard long, level_sizes array<long>, bits binary, digests binary, winners array<{KEY_TYPE}>"

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY normal ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents
)
WINDOW same AS (PARTITION BY normal)
"""


def build_index(history_df: DataFrame) -> DataFrame:
    """Index the distinct texts in ``history_df``. The index can be saved as Parquet and reused."""
    return _build_digest_index(_compute_digests(history_df))


def deduplicate_against(
    docs_df: DataFrame, history_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Flag rows of ``docs_df`` that duplicate each other or a text in the indexed ``history_df``.

    The output is the same as for :func:`deduplicate`, except that a canonical document from the
    history is retained regardless of its id, and ``group_size`` counts only rows of ``docs_df``.
    """
    return _mark_duplicates(_compute_digests(docs_df), docs_df, history_df, index_df)


def deduplicate(docs_df: DataFrame) -> DataFrame:
    """Flag duplicates within one corpus, using its older half by ``doc_id`` as the history.

    Returns each row's ``doc_id``, ``keep_id`` (the id retained for its text), ``group_size``,
    ``kept``, ``text_sha256`` and document ``key``. The smallest id is retained, with nulls sorted
    last. Exactly one row per text is kept, even if that row has identical copies.
    """
    digests_df = _compute_digests(docs_df)
    median_id = digests_df.agg(percentile_approx("key.doc_id", 0.5, 100)).first()[0]
    index_df = _build_digest_index(
        digests_df.filter(col("key.doc_id") <= lit(median_id))
    )
    return _mark_duplicates(digests_df, docs_df, docs_df, index_df)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document in the corpus to the retained copy of its text."""
    return deduplicate(read_table(spark, data_dir)).drop("key")


def _normalize_whitespace() -> Column:
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _compute_digests(docs_df: DataFrame) -> DataFrame:
    digest = unhex(sha2(_normalize_whitespace(), 256)).alias("digest")
    row_id = monotonically_increasing_id().alias("row")
    return materialize(docs_df.select(document_key(), digest, row_id))


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_shards))


def _build_digest_index(digests_df: DataFrame) -> DataFrame:
    num_shards = max(
        2 * get_shuffle_partitions(digests_df), digests_df.count() // DIGESTS_PER_SHARD
    )
    canonical_df = digests_df.groupBy("digest").agg(min_document_key().alias("winner"))
    by_shard = canonical_df.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
    index_df = by_shard.applyInArrow(_build_shard, _INDEX_SCHEMA)
    return materialize(index_df.withColumn("shards", lit(num_shards)))


def _mark_duplicates(
    digests_df: DataFrame,
    docs_df: DataFrame,
    history_df: DataFrame,
    index_df: DataFrame,
) -> DataFrame:
    num_shards = index_df.agg(F.max("shards")).first()[0] or 1
    probes_df = (
        digests_df.select("digest")
        .distinct()
        .withColumn("shard", _shard_id(num_shards))
    )
    by_shard = probes_df.groupBy("shard").cogroup(index_df.groupBy("shard"))
    hits_df = by_shard.applyInArrow(_probe_shard, f"digest binary, winner {KEY_TYPE}")
    candidates_df = materialize(
        salted_lookup_join(digests_df, hits_df, "digest", spread_by="row")
    )

    checked_df = salted_lookup_join(
        candidates_df,
        _verify_matches(candidates_df, docs_df, history_df),
        "key",
        spread_by="row",
    )
    in_history = col("confirmed") | (col("key") == col("winner"))
    group_key = struct("digest", when(in_history, col("winner")).alias("winner")).alias(
        "group"
    )
    keyed_df = materialize(checked_df.select("key", "row", group_key))

    is_noncanonical = ~col("key").eqNullSafe(col("group.winner"))
    first_row = F.min(
        struct(is_noncanonical, isnull("key.doc_id"), "key", "row")
    ).alias("first")
    groups_df = keyed_df.groupBy("group").agg(count("*").alias("group_size"), first_row)
    retained_key = coalesce("group.winner", "first.key")
    return salted_lookup_join(keyed_df, groups_df, "group", spread_by="row").select(
        "key.doc_id",
        retained_key["doc_id"].alias("keep_id"),
        "group_size",
        ((col("key") == retained_key) & (col("row") == col("first.row"))).alias("kept"),
        lower(F.hex("group.digest")).alias("text_sha256"),
        "key",
    )


def _verify_matches(
    candidates_df: DataFrame, docs_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the keys whose text matches that of their canonical document.

    The join is salted to avoid skew from heavily duplicated documents.
    """

    def select_keyed_texts(df: DataFrame) -> DataFrame:
        return df.select(document_key(), text_or_empty().alias("text")).dropDuplicates(
            ["key"]
        )

    salt = pmod(xxhash64("key"), lit(NUM_SALT_BUCKETS)).alias("salt")
    duplicates_df = (
        candidates_df.filter("key != winner").select("key", "winner", salt).distinct()
    )
    canonical_df = duplicates_df.selectExpr(
        "winner AS key", "winner", "salt", "false AS own"
    ).distinct()
    duplicates_df = duplicates_df.withColumn("own", lit(True))
    if history_df is docs_df:
        texts_df = select_keyed_texts(docs_df).join(
            duplicates_df.union(canonical_df), "key"
        )
    else:
        texts_df = (
            select_keyed_texts(docs_df)
            .join(duplicates_df, "key")
            .union(select_keyed_texts(history_df).join(canonical_df, "key"))
        )
    texts_df = materialize(texts_df.withColumn("text", _normalize_whitespace()))
    matched_df = texts_df.filter("own").join(
        texts_df.filter("NOT own"), ["winner", "salt", "text"], "semi"
    )
    return matched_df.select("key", lit(True).alias("confirmed"))


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return get_bytes_and_offsets(digests.combine_chunks())[0].view("<u8").reshape(-1, 4)


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(winners["digest"])
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    canonical_keys = winners["winner"].take(slot_order).combine_chunks()
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [digests[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays(
                [0, len(canonical_keys)], canonical_keys
            ),
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(asked["digest"])
    hash_params = shard.select(["level_sizes", "bits"]).to_pylist()
    slots = (
        PerfectHash(**hash_params[0]) if hash_params else PerfectHash([], b"")
    ).slots(digests)
    hits = np.flatnonzero(slots != NO_SLOT)
    hits = hits[
        (_digests_to_uint64(shard["digests"])[slots[hits]] == digests[hits]).all(1)
    ]
    canonical_keys = shard["winners"].combine_chunks().flatten()
    return pa.table(
        {
            "digest": asked["digest"].take(hits),
            "winner": canonical_keys.take(slots[hits]),
        }
    )
