"""SimHash near-duplicate detection with exact search via pigeonhole blocking (Manku et al., 2007).

A fingerprint is split into ``distance + 3`` blocks. Two fingerprints within that Hamming distance
match on at least three blocks, so every combination of three blocks is a join key. At distance 3
a key has about 32 bits, so unrelated documents rarely collide, even among billions.

Only distinct fingerprints are compared. Skewed buckets are split into tiles, and tile pairs are
distributed across tasks. Each task emits a spanning forest of the edges it has verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from leadloom.llm.arrays import find_run_boundaries, concat_ranges
from leadloom.llm.documents import (
    document_key,
    min_document_key,
    read_table,
    get_shuffle_partitions,
    text_or_empty,
)
from leadloom.operators.components import connected_components
from leadloom.operators.grouping import salted_lookup_join
from leadloom.workspace import materialize

HASH_SEED = 42
KEY_BLOCKS = 3
TILE_SIZE = 1024

_PAIRS_PER_STEP = 1 << 20
_HASHES_PER_STEP = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words is a
    single shingle; a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between ``fingerprint`` values in the same near-duplicate cluster.

    The edges give the same connected components as all pairs within Hamming ``distance`` would.
    """
    join_keys = [
        xxhash64(lit(mask_index), col("fingerprint").bitwiseAND(lit(mask)))
        for mask_index, mask in enumerate(_build_key_masks(distance))
    ]
    # The explode below multiplies the row count, so Spark must not coalesce these partitions.
    distinct = fingerprints.select("fingerprint").distinct()
    distinct = distinct.repartition(get_shuffle_partitions(distinct), "fingerprint")
    bucketed = distinct.withColumn("bucket", explode(array(*join_keys)))
    bucket_counts = bucketed.groupBy("bucket").count().filter("count > 1")

    tile_count = ceil(col("count") / tile_size)
    tiled = bucketed.join(bucket_counts, "bucket").select(
        "bucket",
        "fingerprint",
        pmod(xxhash64("fingerprint"), tile_count).alias("tile"),
        explode(sequence(lit(0), tile_count - 1)).alias("other"),
    )
    tile_pair = struct("bucket", least("tile", "other"), greatest("tile", "other"))
    candidates = tiled.groupBy(tile_pair).agg(
        expr("collect_list(fingerprint) FILTER (WHERE tile <= other) AS left"),
        expr("collect_list(fingerprint) FILTER (WHERE tile >= other) AS right"),
    )
    return candidates.select("left", "right").mapInArrow(
        partial(_verify_candidates, distance), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming ``distance``.

    For each row, returns ``doc_id``, its hex ``fingerprint``, the cluster's smallest id as
    ``component_id``, its document ``key``, and whether that key ``is_first`` in the cluster. Null
    and empty texts have fingerprint zero. Duplicate rows are preserved. A null id ranks first, and
    ``component_id`` is null, only if the cluster has no non-null id.
    """
    row_id = monotonically_increasing_id().alias("row")
    hashed_docs = materialize(
        docs.select(document_key(), _compute_simhash(shingle_words), row_id)
    )
    components = connected_components(
        find_near_duplicate_edges(hashed_docs, distance)
    ).toDF("fingerprint", "component")

    min_keys = hashed_docs.groupBy("fingerprint").agg(min_document_key().alias("key"))
    members = materialize(min_keys.join(components, "fingerprint"))
    canonical_keys = members.groupBy("component").agg(
        min_document_key().alias("leader")
    )
    labelled = salted_lookup_join(
        members, canonical_keys, "component", spread_by="fingerprint"
    )
    clusters = min_keys.join(
        labelled.select("fingerprint", "leader"), "fingerprint", "left"
    )
    clusters = clusters.select("fingerprint", coalesce("leader", "key").alias("leader"))
    return salted_lookup_join(
        hashed_docs, clusters, "fingerprint", spread_by="row"
    ).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "key",
        (col("key") == col("leader")).alias("is_first"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance 3."""
    return near_duplicates(read_table(spark, data_dir)).drop("key", "is_first")


def _compute_simhash(shingle_words: int) -> Column:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_or_empty().cast("binary")).alias("fingerprint")


def _build_key_masks(distance: int) -> list[int]:
    blocks = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), distance + KEY_BLOCKS
    )
    masks = [
        np.concatenate(key_blocks).sum()
        for key_blocks in combinations(blocks, KEY_BLOCKS)
    ]
    return np.array(masks).view(np.int64).tolist()


def _verify_candidates(
    distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by Hamming distance and yield one spanning forest per task.

    The output is independent of row order, so task retries are deterministic.
    """
    forests = [np.empty((2, 0), np.int64)]
    for batch in batches:
        left, right = batch["left"], batch["right"]
        row_indices = np.repeat(np.arange(len(left)), left.value_lengths().to_numpy())
        starts = right.offsets.to_numpy()[row_indices]
        counts = right.value_lengths().to_numpy()[row_indices]
        left = left.flatten().to_numpy()
        right = right.values.to_numpy()
        boundaries = find_run_boundaries(np.cumsum(counts) // _PAIRS_PER_STEP)
        for chunk in map(slice, boundaries, boundaries[1:]):
            a = np.repeat(left[chunk], counts[chunk])
            b = right[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
            forests.append(_spanning_forest(np.stack([a[is_match], b[is_match]])))
    yield pa.record_batch(list(_spanning_forest(np.hstack(forests))), names=["a", "b"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges from each component's smallest node to its other nodes."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return np.stack([nodes[parent[is_child]], nodes[is_child]])
