"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever a job needs more than once is written there as Parquet. That cuts the lineage, survives
the loss of any executor, and tells Spark the true size of the data when it chooses a join. A job
that must leave nothing behind even when it is killed uses an :class:`ExecutorCache` instead.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from leadloom import files
from leadloom.errors import ConfigError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PROCESS_UUID = uuid.uuid4().hex


class ExecutorCache(ExitStack):
    """Persists DataFrames on executor disk until the ``with`` block or the application ends.

    Partitions on a lost executor are recomputed, so results must be reproducible from stored files.
    """

    def keep(self, rows: DataFrame) -> DataFrame:
        """Lazily persist ``rows`` so they are computed only once, on first use."""
        self.callback(rows.unpersist)
        return rows.persist(StorageLevel.DISK_ONLY)


# Storage for an intermediate result: a scratch folder, a cache, or None for a new work folder.
type Scratch = str | ExecutorCache | None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    If none is configured, fall back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
    return sc.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's subfolder of the shared folder."""
    return f"{_get_process_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new work folder path and delete the folder on exit."""
    folder = new_work_folder_path(spark, "scratch")
    try:
        yield folder
    finally:
        _remove(spark, folder)


def remove_work_folders(spark: SparkSession) -> None:
    """Delete this process's work folders. Call only after all results have been consumed."""
    _remove(spark, _get_process_folder(spark))


def materialize(rows: DataFrame, scratch: Scratch = None) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by the stored result.

    If ``scratch`` is given, the result lasts only as long as that folder or cache.
    """
    if isinstance(scratch, ExecutorCache):
        return scratch.keep(rows)
    spark = rows.sparkSession
    path = (
        f"{scratch}/{uuid.uuid4().hex}"
        if scratch
        else new_work_folder_path(spark, "step")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_process_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/leadloom-{_PROCESS_UUID}"


def _remove(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)
