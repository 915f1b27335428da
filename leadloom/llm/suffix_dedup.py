"""Remove substrings that occur in an earlier document, using a distributed suffix sort.

The result is exact. The steps are:

1. Store the documents in compressed blocks. Only suffixes at anchor positions need sorting
   (see :mod:`leadloom.llm.anchors`).
2. Shuffle short hashes of the suffixes' prefixes. A suffix with a unique prefix cannot match and
   is filtered out. A hash collision only adds an unnecessary candidate.
3. Sort each block's remaining suffixes, range-partition them by sampled splitters, and emit one
   front-coded run per range. Duplicates within a block are resolved locally, so a frequent
   substring is shuffled only once per block.
4. Merge each range's runs with a loser tree (see :mod:`leadloom.llm.string_runs`), and detect
   duplicates from the common prefix lengths. Suffixes with the same prefix may span many ranges,
   so the windows at range boundaries are compared in one more shuffle.
5. Shuffle the duplicate spans back to their blocks and remove them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leadloom.errors import ConfigError
from leadloom.llm.anchors import MAX_LENGTH, MIN_LENGTH, AnchorScheme
from leadloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_run_boundaries,
    split_batches_by_size,
)
from leadloom.llm.documents import (
    select_id_and_text,
    read_table,
    get_shuffle_partitions,
)
from leadloom.llm.string_runs import (
    as_byte_strings,
    common_prefix_lengths,
    front_encode,
    merge_runs,
    decode_run,
)
from leadloom.workspace import materialize

BLOCK_BYTES = 8 << 20
MAX_SPLITTERS = 1 << 14
SAMPLES_PER_RANGE = 32

# A block is compressed once, but stored and then shuffled twice, so a high level is worth the cost.
_BLOCK_COMPRESSION_LEVEL = 9
_SAMPLES_PER_BLOCK = 256
_NULL_DOC_ID = np.iinfo(np.int64).max

_BLOCKS_SCHEMA = (
    "in_task int, doc_ids array<long>, offsets array<long>, data binary, size long, "
    "sample array<binary>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<begin long, end long>>, kept binary"
)
_HASHES_SCHEMA = pa.schema(
    {"block": pa.int32(), "bucket": pa.int32(), "hashes": pa.binary()}
)
# The "stretches" column packs spans as (begin, end) pairs of uint32 offsets into the block.
_RUNS_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "block": pa.int32(),
        "suffixes": pa.binary(),
        "doc_ids": pa.binary(),
        "positions": pa.binary(),
        "stretches": pa.binary(),
    }
)
# Rows with a null window are confirmed duplicates. The rest must be checked against other ranges.
_MATCHES_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "stretches": pa.binary(),
        "window": pa.binary(),
        "doc_id": pa.int64(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns, for every row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept``
    UTF-8 bytes; a span may end inside a character. Matches never cross document boundaries and are
    computed on the original input. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. A task holds about ``block_bytes`` of
    text, or one longer document.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ConfigError(
            f"the length of a repeat must be from {MIN_LENGTH} to {MAX_LENGTH}"
        )
    scheme = AnchorScheme(length)
    num_partitions = get_shuffle_partitions(docs)
    blocks = _materialize_blocks(docs, scheme, block_bytes)
    suffix_sort = _plan_sort(blocks, scheme, block_bytes, num_partitions)

    def group_by_key(df: DataFrame, key: str):
        # Groups are few and large, so assign them round-robin; hash partitioning would cause skew.
        return df.repartitionById(num_partitions, key).groupBy(key)

    def cogroup_with_blocks(df: DataFrame):
        texts = blocks.select(
            col("block").alias("own_block"), "doc_ids", "offsets", "data"
        )
        return group_by_key(texts, "own_block").cogroup(group_by_key(df, "block"))

    hashes = blocks.drop("sample").mapInArrow(
        suffix_sort.hash_beginnings, from_arrow_schema(_HASHES_SCHEMA)
    )
    shared_hashes = group_by_key(hashes, "bucket").applyInArrow(
        _find_shared_hashes, from_arrow_schema(_HASHES_SCHEMA)
    )
    runs = cogroup_with_blocks(shared_hashes).applyInArrow(
        lambda block, shared: suffix_sort.sorted_runs(block, shared),
        from_arrow_schema(_RUNS_SCHEMA),
    )
    matches = group_by_key(runs, "range").applyInArrow(
        lambda range_runs: suffix_sort.merge_range(range_runs),
        from_arrow_schema(_MATCHES_SCHEMA),
    )
    matches = materialize(matches)

    boundary_rows = matches.where(col("window").isNotNull())
    boundary_rows = boundary_rows.withColumn(
        "earliest", F.min("doc_id").over(Window.partitionBy("window"))
    )
    duplicates = matches.where(col("window").isNull()).select("block", "stretches")
    duplicates = duplicates.union(
        boundary_rows.where("doc_id > earliest").select("block", "stretches")
    )
    return cogroup_with_blocks(duplicates).applyInArrow(_remove_spans, _RESULT_SCHEMA)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_duplicate_substrings(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


@dataclass(frozen=True)
class _SuffixSort:
    """Shared configuration and executor-side steps of a distributed suffix sort."""

    scheme: AnchorScheme
    buckets: int
    lanes: int
    splitters: Broadcast[np.ndarray]

    def hash_beginnings(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct anchor hashes, grouped by bucket."""
        for batch in batches:
            for row in range(batch.num_rows):
                data, offsets, _ = _decode_block(batch.slice(row, 1))
                hashes = np.sort(self._hashes(data, self.scheme.find(data, offsets)))
                hashes = hashes[find_run_boundaries(hashes)[:-1]]
                bounds = find_run_boundaries(hashes >> 32)
                block_ids = np.full(len(bounds) - 1, batch["block"][row].as_py())
                low_bits = to_binary_array(hashes.astype("<u4"), bounds)
                buckets = hashes[bounds[:-1]] >> 32
                yield pa.record_batch(
                    [block_ids, buckets, low_bits], schema=_HASHES_SCHEMA
                )

    def sorted_runs(self, block: pa.Table, shared: pa.Table) -> pa.Table:
        """Sort a block's candidate suffixes and return one run per range."""
        data, offsets, doc_ids = _decode_block(block)
        anchors = self.scheme.find(data, offsets)
        hashes = self._hashes(data, anchors)
        is_candidate = _mark_candidate_anchors(hashes, anchors["text"], shared)
        anchors, lanes = anchors[is_candidate], hashes[is_candidate] % self.lanes
        if not len(anchors):
            return _RUNS_SCHEMA.empty_table()

        keys = self.scheme.keys(data, anchors)
        order = np.argsort(as_byte_strings(keys), kind="stable")
        keys, anchors, lanes = keys[order], anchors[order], lanes[order]
        anchor_doc_ids = doc_ids.fill_null(_NULL_DOC_ID).to_numpy()[anchors["text"]]
        is_duplicate = _mark_later_occurrences(
            anchor_doc_ids, np.cumsum(common_prefix_lengths(keys) < self.scheme.width)
        )
        duplicates = anchors[is_duplicate]
        local_spans = _merge_intervals(
            duplicates["first"], duplicates["last"] + self.scheme.length
        ).astype("<u4")

        range_ids = (
            np.searchsorted(self.splitters.value, as_byte_strings(keys)) * self.lanes
            + lanes
        )
        output_rows = np.flatnonzero(~is_duplicate)
        output_rows = output_rows[np.argsort(range_ids[output_rows], kind="stable")]
        runs = np.split(output_rows, find_run_boundaries(range_ids[output_rows])[1:-1])
        # Split locally resolved spans evenly across the runs; the merge passes them through.
        rows = [
            {
                "range": range_ids[run[0]],
                "block": block["own_block"][0].as_py(),
                "suffixes": front_encode(keys[run]),
                "doc_ids": anchor_doc_ids[run].astype("<i8").tobytes(),
                "positions": anchors["at"][run].astype("<u4").tobytes(),
                "stretches": run_spans.tobytes(),
            }
            for run, run_spans in zip(runs, np.array_split(local_spans, len(runs)))
        ]
        return pa.Table.from_pylist(rows, _RUNS_SCHEMA)

    def merge_range(self, runs: pa.Table) -> pa.Table:
        """Merge one range's runs and return its duplicate spans and boundary windows."""
        length = self.scheme.length
        width = self.scheme.width
        encoded_runs = runs["suffixes"].to_pylist()
        keys, prefix_lengths, run_ids = merge_runs(
            (decode_run(run, width) for run in encoded_runs), width
        )
        source_indices = np.argsort(np.argsort(run_ids, kind="stable"))
        doc_ids = _unpack(runs["doc_ids"], "<i8")[0][source_indices]
        positions = _unpack(runs["positions"], "<u4")[0][source_indices].astype(
            np.int64
        )

        # If an earlier document has the same key, all of the key's windows are duplicates.
        is_duplicate = _mark_later_occurrences(
            doc_ids, np.cumsum(prefix_lengths < width)
        )
        duplicates = np.flatnonzero(is_duplicate)
        duplicate_spans = [
            (
                duplicates,
                positions[duplicates] - keys[duplicates, -1],
                positions[duplicates] - keys[duplicates, -2] + length,
            )
        ]

        # Individual windows may match if another key in this or an adjacent range shares the core.
        core_ids = np.cumsum(prefix_lengths < self.scheme.core)
        is_boundary = (core_ids == core_ids[0]) | (core_ids == core_ids[-1])
        shares_core = np.bincount(core_ids, ~is_duplicate)[core_ids] > 1
        candidates = np.flatnonzero(~is_duplicate & (shares_core | is_boundary))
        block_ids, matches = runs["block"].to_numpy(), []
        for shift, rows, group_ids in self.scheme.window_classes(keys[candidates]):
            rows = candidates[rows]
            is_match = _mark_later_occurrences(doc_ids[rows], group_ids)
            matched = rows[is_match]
            unresolved = rows[~is_match & is_boundary[rows]]
            duplicate_spans.append(
                (
                    matched,
                    positions[matched] - shift,
                    positions[matched] - shift + length,
                )
            )
            spans = _rows_to_binary_array(
                (positions[unresolved, None] - shift + [0, length]).astype("<u4")
            )
            windows = _rows_to_binary_array(
                self.scheme.windows(keys[unresolved], shift)
            )
            columns = [
                block_ids[run_ids[unresolved]],
                spans,
                windows,
                doc_ids[unresolved],
            ]
            matches.append(pa.table(columns, schema=_MATCHES_SCHEMA))

        rows, begins, ends = map(np.concatenate, zip(*duplicate_spans))
        # Pack the run id into each position's high bits to merge all blocks' spans in one pass.
        merged_spans = _merge_intervals(
            run_ids[rows] << 32 | begins, run_ids[rows] << 32 | ends
        )
        spans = merged_spans.astype("<u4")
        bounds = 2 * lengths_to_offsets(
            np.bincount(merged_spans[:, 0] >> 32, minlength=len(block_ids))
        )
        nulls = [None] * len(block_ids)
        for block_spans in (to_binary_array(spans.ravel(), bounds), runs["stretches"]):
            matches.append(
                pa.table([block_ids, block_spans, nulls, nulls], schema=_MATCHES_SCHEMA)
            )
        return pa.concat_tables(matches).combine_chunks()

    def _hashes(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Hash each anchor's core to a bucket id (high bits) and a 32-bit hash (low bits).

        The number of buckets grows with the corpus, so collisions stay rare.
        """
        hashes = self.scheme.core_hashes(data, anchors)
        return (hashes % np.uint64(self.buckets << 32)).astype(np.int64)


def _plan_sort(
    blocks: DataFrame, scheme: AnchorScheme, block_bytes: int, num_partitions: int
) -> _SuffixSort:
    """Choose range partitions that each hold at most about one block's worth of suffixes.

    The splitters are broadcast, so their number is capped. If a corpus needs more ranges, they are
    subpartitioned into lanes by core hash, which is the same for matching suffixes.
    """
    total_bytes, num_samples = blocks.agg(F.sum("size"), F.sum(size("sample"))).first()
    num_ranges = max(2 * num_partitions, -(-(total_bytes or 0) // block_bytes))
    num_lanes = -(-num_ranges // MAX_SPLITTERS)
    ranges_per_lane = -(-num_ranges // num_lanes)
    target_samples = SAMPLES_PER_RANGE * ranges_per_lane
    # Downsample first to keep the total number of shuffled keys close to the target.
    sample = blocks.select(explode("sample").alias("key"))
    sample = sample.where(
        pmod(xxhash64("key"), lit(num_samples or 1)) < 2 * target_samples
    )
    sample = sample.distinct().orderBy(xxhash64("key")).limit(target_samples)
    keys = get_bytes_and_offsets(sample.toArrow()["key"].combine_chunks())[0].reshape(
        -1, scheme.width
    )
    keys = np.sort(as_byte_strings(keys))
    splitters = keys[
        np.unique(np.arange(ranges_per_lane) * len(keys) // ranges_per_lane)[1:]
    ]
    return _SuffixSort(
        scheme,
        num_ranges,
        num_lanes,
        blocks.sparkSession.sparkContext.broadcast(splitters),
    )


def _materialize_blocks(
    docs: DataFrame, scheme: AnchorScheme, block_bytes: int
) -> DataFrame:
    """Materialize the documents as blocks with nearly consecutive ids."""
    blocks = select_id_and_text(docs).mapInArrow(
        partial(_to_blocks, scheme, block_bytes), _BLOCKS_SCHEMA
    )
    blocks = materialize(blocks.withColumn("task", spark_partition_id()))
    blocks_per_task = 1 + (blocks.agg(F.max("in_task")).first()[0] or 0)
    return blocks.withColumn("block", col("task") * blocks_per_task + col("in_task"))


def _to_blocks(
    scheme: AnchorScheme, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(
        split_batches_by_size(batches, "text", block_bytes)
    ):
        data, offsets = get_bytes_and_offsets(batch["text"])
        anchors = scheme.find(data, offsets)
        sample = scheme.keys(data, anchors[:: len(anchors) // _SAMPLES_PER_BLOCK + 1])
        yield pa.record_batch(
            {
                "in_task": pa.array([block_index], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "offsets": [offsets],
                "data": [zstandard.compress(data, _BLOCK_COMPRESSION_LEVEL)],
                "size": [len(data)],
                "sample": pa.ListArray.from_arrays(
                    [0, len(sample)], _rows_to_binary_array(sample)
                ),
            }
        )


def _decode_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    data = np.frombuffer(zstandard.decompress(block["data"][0].as_buffer()), np.uint8)
    return data, block["offsets"][0].values.to_numpy(), block["doc_ids"][0].values


def _find_shared_hashes(sent: pa.Table) -> pa.Table:
    """For one bucket, return each block's hashes that also occur in another block."""
    hashes, bounds = _unpack(sent["hashes"], "<u4")
    _, group_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts[group_ids] > 1
    bounds = lengths_to_offsets(is_shared)[bounds]
    columns = [
        sent["block"],
        sent["bucket"],
        to_binary_array(hashes[is_shared], bounds),
    ]
    return pa.table(columns, schema=_HASHES_SCHEMA).filter(np.diff(bounds) > 0)


def _mark_candidate_anchors(
    hashes: np.ndarray, doc_indices: np.ndarray, shared: pa.Table
) -> np.ndarray:
    """Return a mask of anchors whose hash also occurs in another document, in any block."""
    low_bits, bounds = _unpack(shared["hashes"], "<u4")
    buckets = shared["bucket"].to_numpy().astype(np.int64)
    shared_hashes = np.repeat(buckets << 32, np.diff(bounds)) | low_bits
    unique_hashes, group_ids = np.unique(hashes, return_inverse=True)
    is_candidate = np.zeros(len(unique_hashes), bool)
    is_candidate[np.searchsorted(unique_hashes, shared_hashes)] = True
    is_candidate[group_ids[_mark_later_occurrences(doc_indices, group_ids)]] = True
    return is_candidate[group_ids]


def _remove_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    data, offsets, doc_ids = _decode_block(block)
    begins, ends = (
        _unpack(repeats["stretches"], "<u4")[0].reshape(-1, 2).T.astype(np.int64)
    )
    spans = _merge_intervals(begins, ends)
    # Merge adjacent spans unless a document boundary separates them.
    doc_indices = np.searchsorted(offsets, spans[:, 0], "right") - 1
    adjacent = np.flatnonzero(
        (spans[1:, 0] == spans[:-1, 1]) & (doc_indices[1:] == doc_indices[:-1])
    )
    doc_indices = np.delete(doc_indices, adjacent)
    begins = np.delete(spans[:, 0], adjacent + 1)
    ends = np.delete(spans[:, 1], adjacent)

    segment_lengths = np.diff(np.concatenate([[0], spans.ravel(), [len(data)]]))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_lengths = np.bincount(doc_indices, ends - begins, len(doc_ids)).astype(
        np.int64
    )
    relative_spans = [begins - offsets[doc_indices], ends - offsets[doc_indices]]
    span_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(doc_ids))).astype(
            np.int32
        ),
        pa.StructArray.from_arrays(relative_spans, ["begin", "end"]),
    )
    columns = [
        doc_ids,
        np.diff(offsets),
        span_lists,
        to_binary_array(kept_bytes, offsets - lengths_to_offsets(removed_lengths)),
    ]
    return pa.table(columns, names=["doc_id", "n_bytes", "spans", "kept"])


def _mark_later_occurrences(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of elements whose document id is greater than the minimum in their group."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, _NULL_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]


def _merge_intervals(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals and return them as sorted (begin, end) rows."""
    begins, ends = np.sort(begins), np.sort(ends)
    overlaps = np.flatnonzero(begins[1:] < ends[:-1])
    return np.stack([np.delete(begins, overlaps + 1), np.delete(ends, overlaps)], 1)


def _unpack(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(column.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
