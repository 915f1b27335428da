"""Weighted source mixing into shards that are each a random sample of the mix.

Each source's documents are shuffled and repeated until they reach its target word count. That
stream is split into blocks of equal word count, and the block count is the source's exact quota. A
binary tree splits the quotas across shards with one multivariate hypergeometric draw per node,
matching the distribution of a global block shuffle. A draw depends only on the seed and the node's
position, so tasks compute each shard's allocation without coordination. Shards receive disjoint
ranges of a permutation of each source's blocks. Finally, rows are shuffled within each shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle
from math import ceil, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from leadloom.bounded import collect_config
from leadloom.errors import ConfigError
from leadloom.llm.arrays import concat_ranges
from leadloom.llm.documents import (
    document_key,
    deduplicate_by_key,
    read_table,
    get_shuffle_partitions,
    text_or_empty,
)
from leadloom.llm.sharing import broadcast_rows
from leadloom.operators.ordering import with_preceding_sum
from leadloom.workspace import materialize

MIN_SHARDS = 256
SHARD_WORDS = 16_000_000
BLOCK_WORDS = 1024

# NumPy's sampler requires a population below one billion, so very large mixes use larger blocks.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixResult:
    """Document metadata and shard placements for a source mix.

    ``documents`` has one record per input row: a ``row`` id, its document ``key`` and ``size``, and
    its source's ``source_size`` and ``target``. ``placements`` has the ``row``, ``key``, ``shard``
    and ``position`` of every sampled copy.
    """

    documents: DataFrame
    placements: DataFrame

    def rows_of(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with the schema of ``docs``, sorted by position in each shard."""
        joined = deduplicate_by_key(docs).join(self.placements.drop("row"), "key")
        sharded = joined.repartitionById(
            get_shuffle_partitions(docs), col("shard").cast("int")
        )
        return sharded.sortWithinPartitions("shard", "position").select("row.*")


@dataclass(frozen=True)
class SplittingTree:
    """Distributes per-source block ``quotas`` across equally sized ``shards``."""

    quotas: Sequence[int]
    shards: int
    seed: int

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts assigned to preceding shards and to this shard."""
        counts = np.array(self.quotas, np.int64)
        total = sum(self.quotas)
        offsets = np.zeros_like(counts)
        low = 0
        high = self.shards
        while high - low > 1 and counts.any():
            mid = (low + high) // 2
            left_capacity = mid * total // self.shards - low * total // self.shards
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
            if shard < mid:
                counts, high = left_counts, mid
            else:
                counts = counts - left_counts
                offsets = offsets + left_counts
                low = mid
        return offsets, counts

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the source ``number`` and ``block`` assignments of each shard in column ``id``."""
        quotas = np.maximum(np.array(self.quotas, np.int64), 1)
        shift, min_stride = np.random.default_rng(self.seed).integers(
            quotas, size=(2, len(quotas))
        )
        # A stride coprime to the quota visits every block exactly once.
        stride = [
            next(n for n in count(a) if gcd(n, b) == 1)
            for a, b in zip(min_stride, quotas)
        ]
        stride = np.array(stride, np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = self.share(shard)
            source_ids = np.repeat(np.arange(len(counts)), counts)
            draw_ids = concat_ranges(offsets, counts)
            block_ids = (draw_ids * stride[source_ids] + shift[source_ids]) % quotas[
                source_ids
            ]
            columns = [np.full(len(block_ids), shard), source_ids, block_ids]
            yield pa.record_batch(columns, names=["shard", "number", "block"])


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    shares = [Fraction(0)] * len(weights)
    nonzero_weights = [
        (Fraction(weight), i) for i, weight in enumerate(weights) if weight
    ]
    remaining = Fraction(total)
    remaining_weight = sum(weight for weight, _ in nonzero_weights)
    for weight, i in sorted(nonzero_weights, key=lambda pair: caps[pair[1]] / pair[0]):
        shares[i] = min(Fraction(caps[i]), remaining * weight / remaining_weight)
        remaining = remaining - shares[i]
        remaining_weight = remaining_weight - weight
    return shares


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = (1, 2, 3)
) -> dict[str | None, float]:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources_df = docs.select(col("source").cast("string")).distinct()
    sources = collect_config(sources_df, "the list of sources")
    return dict(
        zip(
            sorted((row.source for row in sources), key=_source_sort_key),
            cycle(pattern),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents by ``source`` weight, targeting ``share`` of the total word count.

    Each document is sampled at most ``max_repeats`` times. Null is treated as a regular source.
    Sources without a weight are excluded, as are null and empty texts. Duplicate rows count as
    separate documents. The result depends on the seed but not on the partitioning.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ConfigError("a source's weight cannot be negative")
    spark = docs.sparkSession
    size = (
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select(document_key(), col("source").cast("string"), size)
    )
    sizes = dict(
        collect_config(doc_sizes.groupBy("source").sum("size"), "the list of sources")
    )
    sources = sorted(sizes, key=_source_sort_key)
    targets = allocate_capped_shares(
        Fraction(share) * sum(sizes.values()),
        [weights.get(source, 0) for source in sources],
        [max_repeats * sizes[source] for source in sources],
    )
    plan = broadcast_rows(
        spark,
        [
            (
                name,
                source_id,
                sizes[name],
                float(target),
                *divmod(round(target), sizes[name] or 1),
            )
            for source_id, (name, target) in enumerate(zip(sources, targets))
        ],
        "planned string, number long, source_size long, target double, passes long, rest long",
    )
    with_targets = doc_sizes.join(plan, doc_sizes["source"].eqNullSafe(plan["planned"]))
    with_targets = with_targets.drop("source", "planned")
    doc_order = [xxhash64(lit(seed), "key"), "key"]
    doc_offsets = with_preceding_sum(
        with_targets, "before", "size", doc_order, ["number"]
    )
    doc_offsets = materialize(
        doc_offsets.withColumn("row", monotonically_increasing_id())
    )

    block_words = max(BLOCK_WORDS, ceil(sum(targets) / _MAX_BLOCKS))
    quotas = [-(-round(target) // block_words) for target in targets]
    tree = SplittingTree(
        quotas, shards or max(MIN_SHARDS, ceil(sum(targets) / SHARD_WORDS)), seed
    )
    blocks = spark.range(tree.shards).mapInArrow(
        tree.deal, "shard long, number long, block long"
    )
    # Force a sort-merge join: Spark estimates one row per shard and would broadcast the blocks.
    blocks = blocks.hint("merge")
    copies = _expand_copies(doc_offsets).withColumn(
        "block", expr(f"start DIV {block_words}")
    )
    shuffle_order = [xxhash64(lit(seed), "number", "start"), "number", "start"]
    position = (
        row_number().over(Window.partitionBy("shard").orderBy(*shuffle_order)) - 1
    )
    return MixResult(
        doc_offsets.select("row", "key", "size", "source_size", "target"),
        copies.join(blocks, ["number", "block"]).select(
            "row", "key", "shard", position.alias("position")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3, 1, ... and return each document's sampled word count."""
    docs = read_table(spark, data_dir)
    mix = mix_sources(docs, assign_cyclic_weights(docs))
    return mix.documents.join(
        mix.placements.groupBy("row").count(), "row", "left"
    ).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * zeroifnull(count) AS taken",
    )


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _expand_copies(doc_offsets: DataFrame) -> DataFrame:
    """Return one row per sampled copy, with its starting word offset in the source's stream.

    Each source contributes ``passes`` full passes, followed by a partial pass of ``rest`` words.
    """
    doc_offsets = doc_offsets.filter("size > 0")
    full_passes = (
        doc_offsets.filter("passes > 0")
        .withColumn("pass", explode(sequence(lit(0), col("passes") - 1)))
        .selectExpr("number", "row", "key", "pass * source_size + before AS start")
    )
    end_expr = "passes * source_size + rest AS end"
    candidates = doc_offsets.selectExpr(
        "number", "row", "key", "size", "before", "rest", end_expr
    )
    return full_passes.union(
        _select_partial_pass(candidates).selectExpr(
            "number", "row", "key", "end - room AS start"
        )
    )


def _select_partial_pass(candidates: DataFrame) -> DataFrame:
    """Select documents totalling about ``rest`` words per source.

    Documents are selected first-fit. If capacity remains, the shortest unselected document is added
    and selected ones are evicted to offset the overflow, provided the total ends up closer to the
    target. ``room`` is the capacity remaining before each document.
    """
    selected = _select_first_fit(candidates.withColumn("room", expr("rest - before")))
    filler_order = expr("if(room IS NULL, struct(size, before), NULL)")
    fillers = materialize(
        candidates.join(selected.select("row", "room"), "row", "left")
        .groupBy("number")
        .agg(
            min_by(struct(*candidates.columns), filler_order).alias("closer"),
            expr("max(rest) - sum(if(room IS NULL, 0, size)) AS room"),
        )
        .filter("room > 0")
        .select("closer.*", "room")
    )
    overflows = fillers.selectExpr("number", "size - room AS gap")
    evictable = _select_first_fit(
        _with_remaining_capacity(_filter_fitting_documents(selected, overflows))
    )
    freed = evictable.groupBy("number").agg(F.sum("size").alias("spared"))
    fillers = fillers.join(freed, "number", "left").filter(
        "size - zeroifnull(spared) < 2 * room"
    )
    fillers = materialize(fillers.drop("spared"))
    evicted = evictable.join(broadcast(fillers.select("number")), "number").select(
        "row"
    )
    return selected.join(evicted, "row", "left_anti").unionByName(fillers)


def _select_first_fit(candidates: DataFrame) -> DataFrame:
    """Greedily select each source's documents in order, skipping those that do not fit.

    ``room`` is the remaining capacity assuming all preceding documents are selected. It is only
    valid up to the first oversized document, so it is recomputed for the later documents that fit
    the remaining gap, until none fit.
    """
    selected = candidates.filter("size <= room")
    while True:
        pending = candidates.filter("size > room")
        eligible = _filter_fitting_documents(
            pending, pending.filter("room > 0").selectExpr("number", "room AS gap")
        )
        if eligible.isEmpty():
            return selected
        candidates = _with_remaining_capacity(eligible)
        selected = selected.unionByName(candidates.filter("size <= room"))


def _filter_fitting_documents(candidates: DataFrame, gaps: DataFrame) -> DataFrame:
    # Safe to broadcast: there is at most one gap per source.
    return candidates.drop("room").join(broadcast(gaps), "number").filter("size <= gap")


def _with_remaining_capacity(candidates: DataFrame) -> DataFrame:
    prefix_sums = with_preceding_sum(
        candidates, "ahead", "size", ["before"], ["number"]
    )
    return materialize(
        prefix_sums.withColumn("room", expr("gap - ahead")).drop("gap", "ahead")
    )
