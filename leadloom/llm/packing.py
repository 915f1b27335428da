"""Bin packing of documents into training sequences using an island-model genetic algorithm.

Pieces are hash-partitioned into pools of a few thousand, which is enough to fill nearly every
sequence. Each pool is evolved by several islands in separate tasks. Between epochs, a shuffle
migrates each island's best packing to the next island in its pool.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count_if,
    crc32,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from leadloom.errors import InvalidInputError
from leadloom.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from leadloom.llm.documents import (
    select_id_and_text,
    read_table,
    get_shuffle_partitions,
)
from leadloom.llm.genetic import Island
from leadloom.llm.tokens import Encoder, load_encoder
from leadloom.workspace import materialize

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ISLANDS_SCHEMA = (
    "pool long, island int, lengths array<int>, packings array<array<int>>, bins int"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Packing is deterministic given these and the input partitioning."""

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 2
    generations: int = 40
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only a document's first piece may be short. A null or empty text yields one piece containing
    ``end_id``. Rows are split independently, including duplicates and rows with a null id.
    """
    encoder = load_encoder(docs.sparkSession, tokenizer_path)
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split_batches, encoder, end_id, capacity), _PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced; all others are preserved. Duplicate rows are
    packed separately, and empty input yields no sequences. Raises ``InvalidInputError`` if a length
    is not between 1 and ``capacity``.
    """
    row_struct = struct("*").alias("row")
    items = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("item"),
        col("length").cast("int"),
        row_struct,
    )
    items = materialize(items)
    short_count, invalid_count = items.agg(
        count_if(col("length") < capacity),
        count_if(~zeroifnull("length").between(1, capacity)),
    ).first()
    if invalid_count:
        raise InvalidInputError(
            f"{invalid_count} pieces have no length from 1 to {capacity}"
        )

    is_full = col("length") == capacity
    pool_count = max(1, -(-short_count // config.pool_pieces))
    placements = _compute_placements(
        items.filter(~is_full).select("item", "length"), pool_count, capacity, config
    )
    packed = (
        items.filter(~is_full)
        .join(placements, "item")
        .select("row.*", "sequence_id", "offset")
    )
    return packed.union(items.filter(is_full).select("row.*", "item", lit(0)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and checksum."""
    pieces = tokenize_and_split(read_table(spark, data_dir), end_id=0)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _tokenize_and_split_batches(
    encoder: Broadcast[Encoder],
    end_id: int,
    capacity: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids, offsets in encoder.value.documents(batches, end_id):
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
            }
        )


def _compute_placements(
    items: DataFrame, pool_count: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return each item's ``offset`` and ``sequence_id`` (the id of its sequence's first item)."""
    members = sort_array(collect_list(struct("item", "length"))).alias("members")
    pool_id = pmod(xxhash64("item"), lit(pool_count)).alias("pool")
    pools = items.groupBy(pool_id).agg(members)

    islands = pools.select(
        "pool",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("members.length").alias("lengths"),
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(config.epochs):
        islands = _run_epoch(islands, capacity, config, epoch)

    elite = struct("bins", col("packings")[0].alias("packing"))
    best = islands.groupBy("pool").agg(F.min(elite)["packing"].alias("bin"))
    binned = pools.join(best, "pool").select(
        "pool", inline(arrays_zip("members", "bin"))
    )
    bin_window = Window.partitionBy("pool", "bin").orderBy("members.item")
    return binned.select(
        "members.item",
        first("members.item").over(bin_window).alias("sequence_id"),
        (F.sum("members.length").over(bin_window) - col("members.length")).alias(
            "offset"
        ),
    )


def _run_epoch(
    islands: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    # Islands are small but CPU-intensive, so Spark must not coalesce these partitions.
    repartitioned = islands.repartition(
        get_shuffle_partitions(islands), "pool", "island"
    )
    return repartitioned.groupBy("pool", "island").applyInArrow(
        lambda group: _evolve_island(capacity, config, epoch, group), _ISLANDS_SCHEMA
    )


def _evolve_island(
    capacity: int, config: SearchConfig, epoch: int, group: pa.Table
) -> pa.Table:
    """Evolve an island's population plus its migrant, then copy the best to the next island."""
    pool_id = group["pool"][0].as_py()
    island_id = group["island"][0].as_py()
    lengths = group["lengths"][0].values.to_numpy()
    rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
    island = Island(lengths, capacity, rng)
    population = [
        packing.values.to_numpy() for row in group["packings"] for packing in row
    ]
    population = sorted(population, key=np.ndarray.tobytes) or island.founders()
    population = island.evolve(population, config.generations)
    return pa.table(
        {
            "pool": [pool_id] * 2,
            "island": pa.array(
                [island_id, (island_id + 1) % config.islands], pa.int32()
            ),
            "lengths": [lengths] * 2,
            "packings": pa.array(
                [population, population[:1]], pa.list_(pa.list_(pa.int32()))
            ),
            "bins": pa.array([island.cost(population[0])[0]] * 2, pa.int32()),
        }
    )
