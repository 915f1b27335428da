"""Bucketed Parquet tables with one current row per key. Upsert cost scales with buckets touched.

::

    data/NUMBER-ATTEMPT/_bucket=B/   a part: the rows one commit wrote to one bucket, sorted by key
    log/NUMBER.json                  the manifest of each bucket's parts as of that commit
    batches/NAME.json                the intended commit number of a named batch

A commit is visible only once its log entry exists, so readers never see a partial write.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from leadloom import files
from leadloom.errors import InvalidInputError
from leadloom.operators.grouping import last_per_key
from leadloom.schemas import LONG, build_schema
from leadloom.workspace import materialize, scratch_folder

MAX_BUCKETS = 1 << 14


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. Each bucket maps its data directories, oldest first, to row counts."""

    number: int = -1
    batch: str | None = None
    buckets: list[dict[str, int]] = field(default_factory=lambda: [{}])
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table that supports upserts.

    Rows are bucketed by the hash of ``bucket_by``, which defaults to the full key. A batch adds
    a part to each bucket it touches. That bucket is compacted into one part once its deltas reach
    half the size of its base part, or once it has ``fold_every`` parts. When the table averages
    twice ``bucket_rows`` rows per bucket, it is redistributed across more buckets.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    bucket_by: Sequence[str] | None = None
    bucket_rows: int = 500_000
    fold_every: int = 8

    def batches(self) -> list[str]:
        """Return the names of committed batches, oldest first. Reads the entire commit log."""
        commits = map(self._commit, range(self._latest().number + 1))
        return [commit.batch for commit in commits if commit.batch is not None]

    def has_applied(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        if not files.exists(self.spark, self._claim(batch)):
            return False
        version = json.loads(files.read_text_file(self.spark, self._claim(batch)))
        return self._has_commit(version) and self._commit(version).batch == batch

    def notes(self) -> dict:
        """Return the job metadata stored in the latest commit."""
        return self._latest().notes

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered by a semi join with ``keys_df``.

        ``keys_df`` must include the bucketing columns. Other buckets are pruned without listing.
        """
        commit = self._latest()
        num_buckets = len(commit.buckets)
        can_prune = keys_df is not None and num_buckets > 1
        bucket_ids = (
            self._rows_per_bucket(keys_df, num_buckets)
            if can_prune
            else range(num_buckets)
        )
        df = self._versions(commit, bucket_ids)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if any(len(commit.buckets[bucket]) > 1 for bucket in bucket_ids):
            df = last_per_key(df, self.key, "_commit")
        return df.selectExpr(*self.schema.names)

    def upsert(
        self, df: DataFrame, batch: str | None = None, notes: dict | None = None
    ) -> bool:
        """Upsert ``df``, one row per key, and merge ``notes`` into the metadata in the same commit.

        Named batches are idempotent: return False if the batch was already applied, else True.
        """
        if batch is not None and self.has_applied(batch):
            return False
        latest = self._latest()
        updated = replace(
            self._with_rows(latest, df), notes=latest.notes | (notes or {})
        )
        if updated != latest or batch is not None:
            self._publish(replace(updated, batch=batch))
        return True

    def reset(self, df: DataFrame, notes: dict) -> None:
        """Overwrite the table with ``df`` and its metadata with ``notes`` in a single commit."""
        self._publish(self._with_rows(_Commit(self._latest().number, notes=notes), df))

    def _with_rows(self, base_commit: _Commit, df: DataFrame) -> _Commit:
        version = base_commit.number + 1
        df = df.selectExpr(*self.schema.names).to(self.schema)
        with scratch_folder(self.spark) as scratch:
            df = materialize(df, scratch).withColumn("_commit", lit(version).cast(LONG))
            buckets = self._write(
                base_commit, df, f"{version:09d}-{uuid.uuid4().hex[:12]}"
            )
        return replace(base_commit, buckets=buckets)

    def _publish(self, snapshot: _Commit) -> None:
        """Write ``snapshot`` to the log as the next commit."""
        commit = replace(snapshot, number=snapshot.number + 1)
        if commit.batch is not None:
            files.write_document(
                self.spark, self._claim(commit.batch), json.dumps(commit.number)
            )
        files.write_document(
            self.spark, self._log_entry(commit.number), json.dumps(asdict(commit))
        )

    def _write(
        self, base_commit: _Commit, df: DataFrame, folder: str
    ) -> list[dict[str, int]]:
        """Write ``df``, compacting or rebucketing as needed, and return the new bucket manifest."""
        num_buckets = len(base_commit.buckets)
        incoming_counts = self._rows_per_bucket(df, num_buckets)
        if not incoming_counts:
            return base_commit.buckets
        to_compact = {
            bucket
            for bucket, size in incoming_counts.items()
            if self._is_due(base_commit.buckets[bucket], size)
        }
        size = sum(incoming_counts.values()) + sum(
            sum(parts.values()) for parts in base_commit.buckets
        )
        if (
            target_buckets := min(size // self.bucket_rows, MAX_BUCKETS)
        ) >= 2 * num_buckets:
            to_compact, num_buckets = range(num_buckets), target_buckets

        combined_df = df.unionByName(self._versions(base_commit, to_compact))
        bucketed_df = combined_df.withColumn(
            "_bucket", self._bucket(num_buckets)
        ).repartition("_bucket")
        latest_df = last_per_key(bucketed_df, ["_bucket", *self.key], "_commit")
        path = f"{self.path}/data/{folder}"
        sorted_df = latest_df.sortWithinPartitions("_bucket", *self.key)
        sorted_df.write.partitionBy("_bucket").parquet(path)

        written_df = self.spark.read.schema(
            build_schema(_commit=LONG, _bucket=LONG)
        ).parquet(path)
        retained_parts = {
            bucket: parts
            for bucket, parts in enumerate(base_commit.buckets)
            if bucket not in to_compact
        }
        buckets = [
            dict(retained_parts.get(bucket, {})) for bucket in range(num_buckets)
        ]
        for bucket, size in written_df.groupBy("_bucket").count().collect():
            buckets[bucket][folder] = size
        return buckets

    def _is_due(self, parts: dict[str, int], incoming_count: int) -> bool:
        base_count, *delta_counts = parts.values() or [0]
        return (
            2 * (sum(delta_counts) + incoming_count) >= base_count
            or len(parts) >= self.fold_every
        )

    def _bucket(self, num_buckets: int) -> Column:
        bucket_columns = self.bucket_by or self.key
        typed_columns = [
            col(name).cast(self.schema[name].dataType) for name in bucket_columns
        ]
        return pmod(xxhash64(*typed_columns), lit(num_buckets))

    def _rows_per_bucket(self, df: DataFrame, num_buckets: int) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(num_buckets)).count().collect())

    def _versions(self, commit: _Commit, bucket_ids: Iterable[int]) -> DataFrame:
        parts = [
            f"{folder}/_bucket={bucket}"
            for bucket in bucket_ids
            for folder in commit.buckets[bucket]
        ]
        reader = self.spark.read.schema(build_schema(self.schema, _commit=LONG))
        return reader.parquet(*(f"{self.path}/data/{part}" for part in parts))

    def _latest(self) -> _Commit:
        """Find the latest commit by binary search. Numbering has no gaps, so no listing is needed."""
        upper_bound = 1
        while self._has_commit(upper_bound - 1):
            upper_bound *= 2
        num_commits = bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=self._lacks_commit
        )
        if num_commits:
            return self._commit(num_commits - 1)
        if files.glob(self.spark, f"{self.path}/[0-9]*/_SUCCESS"):
            raise InvalidInputError(
                f"{self.path} has no buckets; build it anew in another folder"
            )
        return _Commit()

    def _has_commit(self, version: int) -> bool:
        return files.exists(self.spark, self._log_entry(version))

    def _lacks_commit(self, version: int) -> bool:
        return not self._has_commit(version)

    def _commit(self, version: int) -> _Commit:
        return _Commit(
            **json.loads(files.read_text_file(self.spark, self._log_entry(version)))
        )

    def _log_entry(self, version: int) -> str:
        return f"{self.path}/log/{version:09d}.json"

    def _claim(self, batch: str) -> str:
        return f"{self.path}/batches/{quote(batch, safe='')}.json"
