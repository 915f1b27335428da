"""Store token ids in binary files of zstandard-compressed byte planes, with a chunk index.

Directory layout::

    shards/NUMBER-ATTEMPT.planes   token ids for one doc_id range, as consecutive chunks
    index/kind=chunk/              Parquet: each chunk's file, offsets, token count and plane sizes
    index/kind=document/           Parquet: each document's offset in its shard

Every chunk except the last in a shard holds a fixed number of ids. The ids are transposed into the
four byte planes of little-endian 32-bit integers, and each plane is a checksummed zstandard frame.
High bytes are small or zero, so they compress much better when separated from the low bytes.

Every task attempt writes a uniquely named file, and Spark commits the index. Files from failed or
discarded speculative attempts are therefore never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, substring, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from leadloom import files
from leadloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_boundaries,
    concat_ranges,
)
from leadloom.llm.documents import (
    select_id_and_text,
    read_table,
    get_shuffle_partitions,
)
from leadloom.llm.tokens import Encoder, load_encoder
from leadloom.workspace import new_work_folder_path

CHUNK_IDS = 1 << 16
NUM_BYTE_PLANES = 4
_IDS_PER_READ = 1 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int32(),
        "first": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_id": pa.int64(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "plane_bytes": pa.list_(pa.int32()),
    }
)
_READ_PLAN_SCHEMA = (
    "documents array<struct<doc_id long, start long, first long, n_tokens long>>, "
    "chunks array<struct<file string, byte_offset long, first long, plane_bytes array<int>>>"
)


def compress_planes(
    ids: np.ndarray, compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Transpose ids into byte planes, least significant first, and compress each plane."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, NUM_BYTE_PLANES).T
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_planes(chunk: bytes, plane_bytes: list[int]) -> np.ndarray:
    """Decompress a stored chunk into token ids."""
    bounds = lengths_to_offsets(plane_bytes)
    planes = [
        zstandard.decompress(chunk[begin:end]) for begin, end in zip(bounds, bounds[1:])
    ]
    return (
        np.stack([np.frombuffer(plane, np.uint8) for plane in planes], 1)
        .view("<u4")
        .ravel()
    )


@dataclass(frozen=True)
class TokenStore:
    """A token store in ``folder``, on a file system accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        chunk_ids: int = CHUNK_IDS,
    ) -> None:
        """Tokenize each ``text``, append ``end_id``, and write the ids in ``doc_id`` order.

        Null or empty text produces only ``end_id``. Rows with the same ``doc_id`` are all stored,
        ordered by text, and null ids sort last. Empty input produces an empty store. Writing to an
        existing store raises an error instead of overwriting it.
        """
        encoder = load_encoder(self.spark, tokenizer_path)
        doc_id_order = asc_nulls_last("doc_id")
        write_shard = partial(_write_shard, self._shards(), encoder, end_id, chunk_ids)
        # Partitioning on a text prefix too lets a skewed doc_id span shards, still in text order.
        partitioned = select_id_and_text(docs).repartitionByRange(
            doc_id_order, substring("text", 1, 32)
        )
        index = partitioned.sortWithinPartitions(doc_id_order, "text").mapInArrow(
            write_shard, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.partitionBy("kind").parquet(f"{self.folder}/index")

    def chunks(self) -> DataFrame:
        """Return the chunk index; ``first`` is the chunk's token offset within its shard."""
        return self._index("chunk").drop("doc_id")

    def documents(self) -> DataFrame:
        """Return the document index; ``start`` is the document's global token offset."""
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shard_sizes = (
            self.chunks().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        )
        shard_offsets = shard_sizes.select(
            "shard", zeroifnull(F.sum("size").over(preceding_shards)).alias("base")
        )
        # Safe to broadcast: there is only one small row per writer task.
        doc_index = self._index("document").join(broadcast(shard_offsets), "shard")
        return doc_index.selectExpr(
            "doc_id", "base + first AS start", "n_tokens", "shard", "first"
        )

    def read(self, documents: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` (little-endian uint32) from the store.

        If ``documents`` is a subset of :meth:`documents`, only the chunks it needs are fetched.
        """
        requested_docs = self.documents() if documents is None else documents
        by_shard = requested_docs.groupBy("shard").cogroup(
            self.chunks().groupBy("shard")
        )
        read_plans = by_shard.applyInArrow(_plan_reads, _READ_PLAN_SCHEMA)
        # Read plans are small but expensive to run, so Spark must not coalesce these partitions.
        read_plans = read_plans.repartition(
            get_shuffle_partitions(read_plans), col("documents")[0]["start"]
        )
        read_token_ids = partial(_read_token_ids, self._shards())
        return read_plans.mapInArrow(
            read_token_ids, "doc_id long, start long, ids binary"
        )

    def _index(self, kind: str) -> DataFrame:
        index = self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )
        return index.where(col("kind") == kind).drop("kind")

    def _shards(self) -> str:
        file_system, path = files.resolve_hadoop_path(
            self.spark, f"{self.folder}/shards"
        )
        return file_system.makeQualified(path).toString()


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, read them back, and checksum each one."""
    store = TokenStore(spark, new_work_folder_path(spark, "tokens"))
    store.write(read_table(spark, data_dir), end_id=2)
    return store.read().selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    folder: str,
    encoder: Broadcast[Encoder],
    end_id: int,
    chunk_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.planes"
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    chunks: list[dict] = []

    with file_system.open_output_stream(f"{path}/{file_name}") as out:

        def write_chunk(ids: np.ndarray) -> None:
            planes = compress_planes(ids, compressor)
            token_range = {
                "shard": shard,
                "first": len(chunks) * chunk_ids,
                "n_tokens": len(ids),
            }
            location = {
                "file": file_name,
                "byte_offset": out.tell(),
                "plane_bytes": list(map(len, planes)),
            }
            chunks.append({"kind": "chunk", **token_range, **location})
            out.write(b"".join(planes))

        buffer = np.empty(0, "<u4")
        for batch, ids, offsets in encoder.value.documents(
            chain([first_batch], batches), end_id
        ):
            doc_offsets = len(chunks) * chunk_ids + len(buffer) + offsets[:-1]
            num_rows = batch.num_rows
            doc_columns = [
                ["document"] * num_rows,
                [shard] * num_rows,
                doc_offsets,
                np.diff(offsets),
                batch["doc_id"],
            ]
            yield pa.record_batch(
                [*doc_columns, *[[None] * num_rows] * 3], schema=_INDEX_SCHEMA
            )
            buffer = np.append(buffer, ids)
            while len(buffer) >= chunk_ids:
                write_chunk(buffer[:chunk_ids])
                buffer = buffer[chunk_ids:]
        if len(buffer):
            write_chunk(buffer)
    yield pa.RecordBatch.from_pylist(chunks, _INDEX_SCHEMA)


def _plan_reads(documents: pa.Table, chunks: pa.Table) -> pa.Table:
    """Group a shard's requested documents into size-bounded reads and list each read's chunks."""
    documents = documents.select(["doc_id", "start", "first", "n_tokens"]).sort_by(
        "first"
    )
    chunks = chunks.select(["file", "byte_offset", "first", "plane_bytes"]).sort_by(
        "first"
    )
    doc_offsets = documents["first"].to_numpy()
    chunk_offsets = chunks["first"].to_numpy()
    start_chunks = np.searchsorted(chunk_offsets, doc_offsets, "right") - 1
    end_chunks = np.searchsorted(
        chunk_offsets, doc_offsets + documents["n_tokens"].to_numpy()
    )
    bounds = find_run_boundaries(doc_offsets // _IDS_PER_READ)
    chunks_by_read = [
        np.unique(
            concat_ranges(
                start_chunks[begin:end], (end_chunks - start_chunks)[begin:end]
            )
        )
        for begin, end in zip(bounds, bounds[1:])
    ]
    chunks = chunks.take(np.concatenate([np.empty(0, np.int64), *chunks_by_read]))

    def to_list_array(table: pa.Table, offsets: np.ndarray) -> pa.Array:
        columns = [column.combine_chunks() for column in table.columns]
        rows = pa.StructArray.from_arrays(columns, table.column_names)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), rows)

    chunk_lists = to_list_array(
        chunks, lengths_to_offsets(list(map(len, chunks_by_read)))
    )
    return pa.table(
        {"documents": to_list_array(documents, bounds), "chunks": chunk_lists}
    )


def _read_token_ids(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    for batch in batches:
        for documents, chunks in zip(batch["documents"], batch["chunks"].to_pylist()):
            with file_system.open_input_file(
                f"{path}/{chunks[0]['file']}"
            ) as shard_file:
                decoded_chunks = [
                    decompress_planes(
                        shard_file.read_at(sum(sizes), chunk["byte_offset"]), sizes
                    )
                    for chunk in chunks
                    for sizes in [chunk["plane_bytes"]]
                ]
            doc_id, start, doc_offsets, lengths = documents.values.flatten()
            doc_offsets, lengths = doc_offsets.to_numpy(), lengths.to_numpy()
            chunk_offsets = np.array([chunk["first"] for chunk in chunks])
            start_chunks = np.searchsorted(chunk_offsets, doc_offsets, "right") - 1
            begins = (
                lengths_to_offsets(list(map(len, decoded_chunks)))[start_chunks]
                + doc_offsets
                - chunk_offsets[start_chunks]
            )
            decoded_ids = np.concatenate(decoded_chunks)
            ids = np.concatenate(
                [decoded_ids[begin : begin + n] for begin, n in zip(begins, lengths)]
            )
            columns = [doc_id, start, to_binary_array(ids, lengths_to_offsets(lengths))]
            yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
