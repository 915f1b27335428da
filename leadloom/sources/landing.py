"""Readers for the landing zone, which holds raw vendor files under one root directory.

::

    raw/ga4/sessions/account_id=ACCOUNT/date=DATE/*.json
    raw/adobe/sessions/account_id=ACCOUNT/date=DATE/*.parquet
    crm/files/data.csv                        the current snapshot: a file or directory of parts
    crm/uploads/snapshot_date=DATE/*.csv      dated snapshots
    crm/uploads/snapshot_date=DATE/NAME/*.csv an upload that triggers a load once marked complete
    crm/uploads/snapshot_date=DATE/NAME.done  the completion marker, which must not be empty
    config/accounts.json
    config/lead_classification_rules.json

The ``account_id`` and ``date`` partition values are distinct from the record fields of the same
name. Spark's partition discovery would overwrite those fields, so delivery directories are read
without it and the partition values are returned as ``folder_account`` and ``load_date``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from leadloom import files
from leadloom.errors import ConfigError, InvalidInputError
from leadloom.functions.records import csv_cells
from leadloom.operators.crm import cells_to_columns
from leadloom.schemas import ADOBE, ADOBE_RECORD_SCHEMA, CRM_COLUMNS, FEEDS, GA4
from leadloom.sources.lines import add_line_numbers
from leadloom.workspace import Scratch

logger = logging.getLogger(__name__)

_FILE_PATTERNS = {GA4: "*.json", ADOBE: "*.parquet"}
_VECTORIZED_READER_SETTING = "spark.sql.parquet.enableVectorizedReader"

# By default, streams skip files a week older than the newest, such as copies with preserved mtimes.
_UNLIMITED_FILE_AGE = "36500d"

# Approximate micro-batch size limit, so a failure does not reprocess an entire backlog.
STREAM_BATCH_BYTES = 64 << 30

# SQL defaults for columns missing from an Adobe file. Explicit nulls are preserved.
_ADOBE_COLUMN_DEFAULTS = {
    "report_suite_id": "''",
    "account_name": "''",
    "marketing_channel": "''",
    "visits": "0",
}


@dataclass(frozen=True)
class LandingZone:
    """Batch and streaming readers for the files under ``root``.

    A CRM record is one physical line, so an unclosed quote cannot corrupt other records. With
    ``multi_line_crm``, quoted fields may contain line breaks; each file is then read by one task.
    """

    spark: SparkSession
    root: str
    report: str = "sessions"
    multi_line_crm: bool = False

    @property
    def accounts_path(self) -> str:
        return f"{self.root}/config/accounts.json"

    @property
    def rules_path(self) -> str:
        return f"{self.root}/config/lead_classification_rules.json"

    @property
    def crm_path(self) -> str:
        return f"{self.root}/crm/files/data.csv"

    @property
    def uploads_path(self) -> str:
        return f"{self.root}/crm/uploads"

    def feed_path(self, feed: str) -> str:
        return f"{self.root}/raw/{feed}/{self.report}"

    def load_dates(self) -> list[date]:
        """Return the distinct load dates across all accounts and feeds, in ascending order."""
        folders = [
            folder for feed in FEEDS for folder in self._folders(feed, None, None)
        ]
        return sorted(
            {
                date.fromisoformat(files.get_partition_value(path, "date"))
                for path in folders
            }
        )

    def deliveries(self, load_dates: Collection[date]) -> set[tuple[str, str, date]]:
        """Return ``(feed, account, date)`` for each partition in ``load_dates`` with data files."""
        return {
            (feed, files.get_partition_value(path, "account_id"), day)
            for feed, file_pattern in _FILE_PATTERNS.items()
            for day in load_dates
            for path in files.glob(
                self.spark,
                f"{self.feed_path(feed)}/account_id=*/date={day}/[!_.]{file_pattern}",
            )
        }

    def ga4_lines(
        self,
        accounts: Collection[str] | None = None,
        load_dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read raw GA4 NDJSON lines for the given accounts and dates (``None`` for all)."""
        folders = [
            files.escape_glob(path) for path in self._folders(GA4, accounts, load_dates)
        ]
        lines_df = self.spark.read.text(folders, pathGlobFilter=_FILE_PATTERNS[GA4])
        return lines_df.select(*_delivery_columns(), col("value").alias("line"))

    def adobe_rows(
        self,
        accounts: Collection[str] | None = None,
        load_dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read Adobe rows for the given accounts and dates (``None`` for all) in a single scan."""
        folders = [
            files.escape_glob(path)
            for path in self._folders(ADOBE, accounts, load_dates)
        ]
        reader = self.spark.read.schema(_adobe_file_schema(self.spark))
        df = reader.parquet(*folders, pathGlobFilter=_FILE_PATTERNS[ADOBE])
        return df.select(*_delivery_columns(), *_adobe_columns())

    def crm_rows(self, path: str | None = None, scratch: Scratch = None) -> DataFrame:
        """Read the current CRM snapshot, with rows numbered in file order."""
        path = path or self.crm_path
        if (
            not files.glob(self.spark, path)
            or not self.spark.read.text(path).inputFiles()
        ):
            raise InvalidInputError(f"there is no CRM snapshot at {path}")
        return self._crm_records([path], scratch).drop("file_name")

    def crm_uploads(
        self, snapshot_dates: Collection[date], scratch: Scratch = None
    ) -> DataFrame:
        """Read the CRM snapshots for the given dates and add a ``snapshot_date`` column."""
        paths = [
            f"{self.uploads_path}/snapshot_date={day}/*.csv" for day in snapshot_dates
        ]
        snapshot_date = _extract_partition_date("file_name", "snapshot_date").alias(
            "snapshot_date"
        )
        return (
            self._crm_records(paths, scratch)
            .select("*", snapshot_date)
            .drop("file_name")
        )

    def latest_upload(self, snapshot_date: date) -> str:
        """Return the file glob for the most recently completed upload for ``snapshot_date``."""

        def get_marker_sort_key(marker: str) -> tuple[int, str]:
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, marker)
            return file_system.getFileStatus(hadoop_path).getModificationTime(), marker

        markers = files.glob(
            self.spark, f"{self.uploads_path}/snapshot_date={snapshot_date}/*.done"
        )
        return f"{files.escape_glob(max(markers, key=get_marker_sort_key).removesuffix('.done'))}/*.csv"

    def stream_ga4_lines(self, accounts: Collection[str]) -> DataFrame:
        """Stream raw GA4 lines as files arrive. See :meth:`ga4_lines`."""
        reader = self.spark.readStream.format("text")
        return self._follow_feed(reader, GA4, accounts, [col("value").alias("line")])

    def stream_adobe_rows(self, accounts: Collection[str]) -> DataFrame:
        """Stream Adobe rows as files arrive. See :meth:`adobe_rows`."""
        reader = self.spark.readStream.format("parquet").schema(
            _adobe_file_schema(self.spark)
        )
        return self._follow_feed(reader, ADOBE, accounts, _adobe_columns())

    def stream_upload_notices(self, file_pattern: str = "*.csv") -> DataFrame:
        """Stream the ``snapshot_date`` of each new matching file without reading its content."""
        files_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .load(
                f"{self.uploads_path}/snapshot_date=*/{file_pattern}",
                maxFileAge=_UNLIMITED_FILE_AGE,
            )
        )
        return files_df.select(
            _extract_partition_date("path", "snapshot_date").alias("snapshot_date")
        )

    def _crm_records(self, paths: list[str], scratch: Scratch) -> DataFrame:
        if self.multi_line_crm:
            schema_ddl = ", ".join(f"{name} string" for name in CRM_COLUMNS)
            raw_df = self.spark.read.csv(paths, schema_ddl, multiLine=True, escape='"')
            record = array(*CRM_COLUMNS)
        else:
            raw_df = self.spark.read.text(paths)
            record = when(col("value") != "", csv_cells("value"))
        records_df = add_line_numbers(raw_df, [record.alias("cells")], scratch)
        return cells_to_columns(
            records_df.filter("line_no != 1 AND cells IS NOT NULL").drop("line_no")
        )

    def _follow_feed(
        self,
        reader: DataStreamReader,
        feed: str,
        accounts: Collection[str],
        columns: list[Column],
    ) -> DataFrame:
        """Stream a feed. Spark lists only the given accounts' directories, in parallel."""
        stream_df = reader.load(
            f"{self.feed_path(feed)}/{files.build_partition_glob(self.spark, 'account_id', accounts)}",
            recursiveFileLookup=True,
            pathGlobFilter=_FILE_PATTERNS[feed],
            maxFileAge=_UNLIMITED_FILE_AGE,
            maxBytesPerTrigger=STREAM_BATCH_BYTES,
        )
        should_ingest = (
            col("folder_account").isin(list(accounts)) & col("load_date").isNotNull()
        )
        return stream_df.select(*_delivery_columns(), *columns).filter(should_ingest)

    def _folders(
        self,
        feed: str,
        accounts: Collection[str] | None,
        load_dates: Collection[date] | None,
    ) -> list[str]:
        """List delivery directories. A single date is looked up without listing the other dates."""
        days = None if load_dates is None else {day.isoformat() for day in load_dates}
        day_pattern = min(days) if days and len(days) == 1 else "????-??-??"
        folders = files.glob(
            self.spark, f"{self.feed_path(feed)}/account_id=*/date={day_pattern}"
        )
        if days is not None:
            folders = [
                path
                for path in folders
                if files.get_partition_value(path, "date") in days
            ]
        if accounts is None:
            return folders

        requested_accounts = set(accounts)
        account_by_path = {
            path: files.get_partition_value(path, "account_id") for path in folders
        }
        if missing_accounts := sorted(
            requested_accounts - set(account_by_path.values())
        ):
            logger.warning("no %s delivery from: %s", feed, ", ".join(missing_accounts))
        return [
            path
            for path, account in account_by_path.items()
            if account in requested_accounts
        ]


def _extract_partition_value(path: Column | str, key: str) -> Column:
    return substring_index(substring_index(path, f"/{key}=", -1), "/", 1)


def _extract_partition_date(path: Column | str, key: str) -> Column:
    return _extract_partition_value(path, key).try_cast("date")


def _delivery_columns() -> list[Column]:
    path = col("_metadata.file_path")
    raw_account = _extract_partition_value(path, "account_id")
    # Special characters are percent-encoded twice: in the directory name and in the file URI.
    unescaped = raw_account
    for _ in range(2):
        decoded = try_url_decode(replace(unescaped, lit("+"), lit("%2B")))
        unescaped = coalesce(decoded, unescaped)
    account = (
        when(raw_account.contains("%"), unescaped)
        .when(raw_account == files.HIVE_DEFAULT_PARTITION, "")
        .otherwise(raw_account)
    )
    return [
        account.alias("folder_account"),
        _extract_partition_date(path, "date").alias("load_date"),
    ]


def _adobe_file_schema(spark: SparkSession) -> StructType:
    """Return the Adobe schema with defaults that Spark applies per file to missing columns only."""
    # The non-vectorized Parquet reader assumes missing columns come last and would misalign them.
    if spark.conf.get(_VECTORIZED_READER_SETTING).lower() != "true":
        raise ConfigError(
            f"Adobe deliveries need {_VECTORIZED_READER_SETTING}, which is on by default"
        )
    defaults = {
        name: {"EXISTS_DEFAULT": sql} for name, sql in _ADOBE_COLUMN_DEFAULTS.items()
    }
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=defaults.get(field.name))
            for field in ADOBE_RECORD_SCHEMA
        ]
    )


def _adobe_columns() -> list[Column]:
    """Return the Adobe columns without default-value metadata, which must not leak downstream."""
    return [
        col(name).alias(name, metadata={"feed": ADOBE})
        for name in ADOBE_RECORD_SCHEMA.names
    ]
