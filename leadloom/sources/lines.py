"""Line numbering that preserves record order when text files are read in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from leadloom.functions.text import zero_if_null
from leadloom.workspace import Scratch, materialize


def add_line_numbers(
    raw_df: DataFrame, columns: Sequence[Column], scratch: Scratch = None
) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_no`` and ``columns`` for each scanned record.

    ``line_no`` counts from 1 within each file and ``line_id`` across all files in name order.
    Records are numbered within each file split, then joined to a broadcast table of per-split
    offsets to avoid shuffling them. ``columns`` are materialized, so they are evaluated only once.
    """
    records_df = raw_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        *columns,
    )
    # Positions depend on how splits are packed into tasks, so materialize them before reuse.
    records_df = materialize(records_df, scratch)

    preceding_splits = Window.orderBy("file_name", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_offset = zero_if_null(F.sum("lines").over(preceding_splits))
    file_offset = zero_if_null(
        F.sum("lines").over(preceding_splits.partitionBy("file_name"))
    )
    offsets_df = (
        records_df.groupBy("file_name", "split")
        .agg((1 - F.min("position")).alias("shift"), count("*").alias("lines"))
        .withColumns({"id_offset": global_offset, "no_offset": file_offset})
    )
    split_line_no = col("position") + col("shift")
    return records_df.join(broadcast(offsets_df), ["file_name", "split"]).select(
        (col("id_offset") + split_line_no).alias("line_id"),
        "file_name",
        (col("no_offset") + split_line_no).alias("line_no"),
        *records_df.columns[3:],
    )
