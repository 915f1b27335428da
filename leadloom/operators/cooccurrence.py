"""Compute co-occurrence counts for a fixed list of items without exploding into pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when

from leadloom.workspace import materialize

_WORD_BITS = 64


def count_shared_members(
    memberships: DataFrame, num_items: int, words_per_pass: int = 16
) -> DataFrame:
    """Count the distinct members ``shared`` by each pair ``item_a <= item_b``, omitting zeros.

    ``memberships`` has a ``member`` and an ``item`` index in ``[0, num_items)``; duplicate rows
    are ignored. Each member's items are aggregated into a bitset, and each task sums the matrix
    products of its bitsets, so the cost per member does not depend on how many items it has. Item
    lists too large for one matrix are processed in blocks.
    """
    words = range(max(1, -(-num_items // _WORD_BITS)))
    blocks = [
        words[start : start + words_per_pass]
        for start in range(0, len(words), words_per_pass)
    ]
    if len(blocks) > 1:
        memberships = materialize(memberships.distinct())
    partial_counts = [
        _count_block(memberships, left, right)
        for i, left in enumerate(blocks)
        for right in blocks[i:]
    ]
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
    )


def _count_block(memberships: DataFrame, left: range, right: range) -> DataFrame:
    word_indices = sorted({*left, *right})
    word = expr(f"item DIV {_WORD_BITS}")
    bit_mask = expr(f"shiftleft(1L, int(item % {_WORD_BITS}))")
    bitsets = (
        memberships.filter(word.isin(word_indices))
        .groupBy("member")
        .agg(
            *(
                bit_or(when(word == n, bit_mask).otherwise(0)).alias(f"word_{n}")
                for n in word_indices
            )
        )
        .drop("member")
    )

    def to_indicator_matrix(batch: pa.RecordBatch, block: range) -> np.ndarray:
        packed = np.column_stack([batch[f"word_{n}"].to_numpy() for n in block]).astype(
            "<i8"
        )
        return np.unpackbits(packed.view(np.uint8), axis=1, bitorder="little").astype(
            np.float64
        )

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(left) * _WORD_BITS, len(right) * _WORD_BITS), np.int64)
        for batch in batches:
            counts += (
                to_indicator_matrix(batch, left).T @ to_indicator_matrix(batch, right)
            ).astype(np.int64)
        rows, columns = np.nonzero(counts)
        yield pa.record_batch(
            {
                "item_a": rows + left.start * _WORD_BITS,
                "item_b": columns + right.start * _WORD_BITS,
                "shared": counts[rows, columns],
            }
        )

    pair_counts = bitsets.mapInArrow(
        count_cooccurrences, "item_a bigint, item_b bigint, shared bigint"
    )
    return pair_counts.filter(col("item_a") <= col("item_b"))
