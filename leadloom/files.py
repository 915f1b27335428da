"""Helpers to list paths and read or write small files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from leadloom.errors import ConfigError

MAX_DOCUMENT_BYTES = 16 * 1024 * 1024

# Placeholder that Spark and Hive use for an empty value in a ``key=value`` partition directory.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths inside the JVM to avoid several Py4J round trips per path.
    apache = spark._jvm.org.apache
    paths = apache.commons.collections4.iterators.ArrayIterator(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(apache.commons.lang3.StringUtils.join(paths, "\0").split("\0"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_partition_glob(spark: SparkSession, key: str, values: Collection[str]) -> str:
    """Return a glob pattern that matches only the ``key=value`` partitions for ``values``."""
    escape = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    )
    names = {escape(value) or HIVE_DEFAULT_PARTITION for value in values}
    names.update(value for value in values if not re.search("[/:]", value))
    alternatives = ",".join(
        escape_glob(name).replace(",", "\\,") for name in sorted(names)
    )
    return f"{key}={{{alternatives}}}"


def get_partition_value(path: str, key: str) -> str:
    """Return the value of the innermost ``key=value`` partition directory in a path."""
    value = unquote(path.rsplit(f"/{key}=", 1)[1].split("/", 1)[0])
    return "" if value == HIVE_DEFAULT_PARTITION else value


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file, such as a config file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if not status.isFile() or status.getLen() > MAX_DOCUMENT_BYTES:
        raise ConfigError(
            f"{path} must be a file of at most {MAX_DOCUMENT_BYTES} bytes"
        )
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, using Spark's streaming checkpoint file manager."""
    _, hadoop_path = resolve_hadoop_path(spark, path)
    checkpointing = spark._jvm.org.apache.spark.sql.execution.streaming.checkpointing
    manager = checkpointing.CheckpointFileManager.create(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    manager.mkdirs(hadoop_path.getParent())
    stream = manager.createAtomic(hadoop_path, True)
    stream.write(bytearray(text.encode()))
    stream.close()
