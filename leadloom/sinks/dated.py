"""Date-partitioned tables, updated by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array_contains, col, raise_error, when
from pyspark.sql.types import StructType

from leadloom import files
from leadloom.functions.dates import date_array

# Once a task has this many partition files open, it falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64

# Per-task memory budget for buffered Parquet row groups, shared across all open files.
WRITE_BUFFER_BYTES = 128 << 20

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet or NDJSON table, partitioned by the ``date_column`` of its ``schema``.

    With ``compact``, multi-date writes are shuffled into a few evenly sized files per partition.
    Otherwise, each task writes its own file per partition without sorting its rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str
    file_format: str = "parquet"
    compact: bool = True

    def dates(self) -> list[date]:
        """Return the dates that have a partition directory, in ascending order."""
        folders = files.glob(self.spark, f"{self.path}/{self.date_column}=*")
        return [
            date.fromisoformat(files.get_partition_value(path, self.date_column))
            for path in folders
        ]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates (all by default) without listing files in other partitions."""
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        existing_dates = self.dates()
        if dates is None:
            paths = [self.path] if existing_dates else []
        else:
            paths = [
                self._folder(day) for day in sorted(set(existing_dates) & set(dates))
            ]
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.load(paths).selectExpr(*self.schema.names)

    def replace(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, leaving other partitions untouched.

        The table is created if it is missing. New files are staged and committed only once all
        of them are written, so a failed job leaves the existing data in place.
        """
        if not dates:
            return
        old_files = {
            day: self._first_file(day) for day in set(dates).intersection(self.dates())
        }
        self._save(df, dates, "overwrite", partitionOverwriteMode="dynamic")

        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        stale_dates = [
            day
            for day, file in old_files.items()
            if file and files.exists(self.spark, file)
        ]
        if stale_dates:
            self.clear(stale_dates)

    def clear(self, dates: Collection[date]) -> None:
        """Truncate the existing partitions for ``dates``."""
        for day in set(dates).intersection(self.dates()):
            self._writer(self.read([]).drop(self.date_column), "overwrite").save(
                self._folder(day)
            )

    def append(self, df: DataFrame, dates: Collection[date]) -> None:
        """Append rows, which must belong to ``dates``. The caller must exclude existing rows."""
        self._save(df, dates, "append")

    def _save(
        self, df: DataFrame, dates: Collection[date], mode: str, **options: str
    ) -> None:
        df = self._arranged(df, dates)
        partition_column = self.date_column
        if self.compact and len(dates) > 1:
            # Rebalancing groups rows by date while still splitting skewed partitions across tasks.
            writer = self._writer(df.hint("rebalance", partition_column), mode)
            writer.save(self.path, partitionBy=partition_column, **options)
            return

        if len(dates) > 1:
            row_group_bytes = WRITE_BUFFER_BYTES // min(len(dates), MAX_OPEN_FILES)
            options["parquet.block.size"] = str(row_group_bytes)
        _enable_concurrent_writers(df.sparkSession)
        self._writer(df, mode).save(self.path, partitionBy=partition_column, **options)

    def _arranged(self, df: DataFrame, dates: Collection[date]) -> DataFrame:
        """Select the table's columns, failing the job on any row dated outside ``dates``."""
        day = col(self.date_column)
        date_error = raise_error(
            f"a row for {self.path} is outside the dates being written"
        )
        validated_day = when(array_contains(date_array(dates), day), day).otherwise(
            date_error
        )
        return df.withColumn(self.date_column, validated_day).selectExpr(
            *self.schema.names
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .mode(mode)
            .option("ignoreNullFields", "false")
        )

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _first_file(self, day: date) -> str | None:
        return min(files.glob(self.spark, f"{self._folder(day)}/[!_.]*"), default=None)


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks keep one file open per partition instead of sorting their rows before writing.

    Spark exposes this only as a session setting. It is never reset, because a write that another
    thread has planned without a sort would then fail. A user-configured value is preserved.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
