"""Fuzzy matching against a list of terms by edit distance, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
)


def find_nearest_terms(
    texts: DataFrame, terms: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``name`` and ``distance`` of the nearest ``term`` for each ``text``.

    Ties are broken by the smallest name, and texts with no term within ``max_distance`` are
    dropped. Each term is split into ``max_distance + 1`` segments, so a matching text contains at
    least one segment unchanged and near its original position (Li, Deng, Wang and Feng,
    "Pass-Join", VLDB 2011). Joining on segments therefore produces no false negatives.
    """
    num_segments = max_distance + 1
    segment_index = (
        terms.withColumn("piece_no", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("term_length", length("term"))
        .withColumn("piece", _extract_segment("term", lit(0), num_segments))
    )
    probes = (
        texts.select("text", inline(_segment_shifts(max_distance)))
        .withColumn("term_length", length("text") - col("growth"))
        .withColumn("piece", _extract_segment("text", col("shift"), num_segments))
    )
    return (
        probes.join(segment_index, ["term_length", "piece_no", "piece"])
        .withColumn("distance", levenshtein("text", "term"))
        .filter(col("distance") <= max_distance)
        .groupBy("text")
        .agg(F.min(struct("distance", "name")).alias("nearest"))
        .select("text", "nearest.name", "nearest.distance")
    )


def _segment_shifts(max_distance: int) -> Column:
    """Return candidate offsets for segment ``n``, with up to ``n`` edits before it and the rest after."""
    return array(
        *(
            expr(
                f"struct({segment_no} AS piece_no, {shift} AS shift, {shift + suffix_delta} AS growth)"
            )
            for segment_no in range(max_distance + 1)
            for shift in range(-segment_no, segment_no + 1)
            for suffix_delta in range(
                segment_no - max_distance, max_distance - segment_no + 1
            )
        )
    )


def _extract_segment(column: str, shift: Column, num_segments: int) -> Column:
    start = floor(col("piece_no") * col("term_length") / num_segments).cast("int")
    end = floor((col("piece_no") + 1) * col("term_length") / num_segments).cast("int")
    return substring(column, start + shift + 1, end - start)
