"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from leadloom.operators.grouping import lookup_join, stored_lookup_join
from leadloom.workspace import materialize, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges ``(a, b)``.

    Nodes without an edge to another node are omitted. Each iteration merges every node into the
    neighbour with the smallest hash. The graph shrinks by a constant factor regardless of topology,
    so even a long chain needs only O(log n) iterations, each cheaper than the last. To limit skew,
    the edges of a high-degree node are distributed across tasks by their other endpoint.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        mappings = []
        edges = materialize(_normalize_edges(edges), scratch)
        while not edges.isEmpty():
            mappings.append(
                materialize(_find_merge_targets(edges, seed=len(mappings)), scratch)
            )
            edges = materialize(
                _normalize_edges(_relabel_edges(edges, mappings[-1])), scratch
            )
        if not mappings:
            return materialize(edges.toDF("node", "component"))

        # Propagate labels backwards from the last (smallest) mapping to the first.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            target_labels = labels.toDF("target", "final")
            labels = lookup_join(
                mapping, target_labels, "target", spread_by="node", scratch=scratch
            )
            labels = labels.select("node", coalesce("final", "target"))
        return materialize(labels.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("offer"),
        )
        .groupBy("node")
        .agg(F.min("offer")["name"].alias("target"))
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    edges = stored_lookup_join(edges, mapping.toDF("a", "new_a"), "a", spread_by="b")
    edges = stored_lookup_join(edges, mapping.toDF("b", "new_b"), "b", spread_by="a")
    return edges.selectExpr("new_a AS a", "new_b AS b")
