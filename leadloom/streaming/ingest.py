"""Streaming ingestion of feed files and CRM uploads from the landing zone."""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from leadloom import files
from leadloom.bounded import distinct_dates
from leadloom.functions.text import is_filled
from leadloom.operators import crm
from leadloom.operators.sessions import (
    decode_ga4_lines,
    has_user,
    normalize_adobe,
    normalize_ga4,
    total_sessions,
)
from leadloom.plans.daily.load import LoadOptions, run_daily_load
from leadloom.plans.ingest.crm import store_snapshots
from leadloom.schemas import SESSION_SCHEMA, STRING, INVALID_LINE_SCHEMA, build_schema
from leadloom.sinks.outputs import Outputs
from leadloom.sources.landing import STREAM_BATCH_BYTES, LandingZone
from leadloom.streaming.job import StreamingJob
from leadloom.workspace import scratch_folder

_INGESTED_SCHEMA = build_schema(SESSION_SCHEMA, reason=STRING, line=STRING, kind=STRING)

# Maximum number of backlogged uploads loaded in parallel. Each load caches rows on executor disk.
MAX_CONCURRENT_LOADS = 4


class SessionIngest(StreamingJob):
    """Appends normalized GA4 and Adobe rows to a session table with exactly-once semantics.

    Each GA4 line is parsed once, and the same write routes invalid lines to a quarantine
    partition. Downstream streaming jobs can consume the table through :meth:`stream`.
    """

    def __init__(
        self, landing_zone: LandingZone, accounts: Collection[str], folder: str
    ) -> None:
        super().__init__(landing_zone.spark, folder)
        self._zone = landing_zone
        self._accounts = accounts
        self._table_path = f"{folder}/sessions"

    def writers(self) -> dict[str, DataStreamWriter]:
        ga4_df = decode_ga4_lines(self._zone.stream_ga4_lines(self._accounts))
        ga4_df = normalize_ga4(
            ga4_df, "reason", when(isnotnull("reason"), ga4_df["line"]).alias("line")
        )
        adobe_df = normalize_adobe(self._zone.stream_adobe_rows(self._accounts))
        combined_df = ga4_df.unionByName(adobe_df, allowMissingColumns=True)
        kind = when(isnull("reason"), "session").otherwise("quarantine")
        writer = combined_df.withColumn("kind", kind).writeStream.partitionBy(
            "kind", "load_date"
        )
        return {"sessions": writer.format("parquet").option("path", self._table_path)}

    def read(self) -> DataFrame:
        """Read the session table. Only files from committed micro-batches are visible."""
        return self._stored().filter("kind = 'session'").select(*SESSION_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the quarantined GA4 lines with their raw text."""
        return (
            self._stored()
            .filter("kind = 'quarantine'")
            .select(*INVALID_LINE_SCHEMA.names)
        )

    def stream(self) -> DataFrame:
        """Read the session table as a stream. The job must have been started at least once."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        ingested_df = reader.schema(_INGESTED_SCHEMA).parquet(self._table_path)
        return ingested_df.filter("kind = 'session'").select(*SESSION_SCHEMA.names)

    def summary(self) -> DataFrame:
        """Return ingestion counts per source system, account and load date."""
        return (
            self.read()
            .groupBy("source_system", "folder_account", "load_date")
            .agg(
                count("*").alias("feed_rows"),
                total_sessions().alias("sessions"),
                count_if(~has_user()).alias("anonymous_rows"),
                count_if(~is_filled("date")).alias("blank_date_rows"),
            )
        )

    def _stored(self) -> DataFrame:
        paths = [self._table_path] if files.exists(self.spark, self._table_path) else []
        return self.spark.read.schema(_INGESTED_SCHEMA).parquet(*paths)


class CrmUploads(StreamingJob):
    """Routes the rows of each uploaded CRM snapshot to the lead history or the dead-letter table.

    A new file only triggers processing: its snapshot is read in full and overwrites that date's
    partition in both outputs. An upload can therefore span files that arrive at different times.
    """

    def __init__(self, landing_zone: LandingZone, folder: str) -> None:
        super().__init__(landing_zone.spark, folder)
        self._zone = landing_zone
        self.outputs = Outputs(landing_zone.spark, folder)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "uploads": self._zone.stream_upload_notices().writeStream.foreachBatch(
                self._route
            )
        }

    def read(self) -> DataFrame:
        """Return the accepted leads from all uploads."""
        return self.outputs.lead_history.read()

    def summary(self) -> DataFrame:
        """Return each snapshot's accepted row count and its rejected row counts by reason."""
        rejected_df = (
            self.outputs.dead_letters()
            .read()
            .selectExpr("date AS snapshot_date", "reason")
        )
        reason = col("reason")
        return (
            self.read()
            .unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("snapshot_date")
            .agg(
                count_if(crm.is_accepted()).alias("accepted"),
                count_if(reason == crm.MISSING_USER).alias("missing_id"),
                count_if(reason == crm.INVALID_SCORE).alias("invalid_score"),
                count_if(reason == crm.DUPLICATE).alias("duplicates"),
            )
        )

    def _route(self, notifications_df: DataFrame, _batch_id: int) -> None:
        if snapshot_dates := distinct_dates(notifications_df, "snapshot_date"):
            with scratch_folder(self.spark) as scratch:
                uploads_df = self._zone.crm_uploads(snapshot_dates, scratch)
                store_snapshots(uploads_df, snapshot_dates, self.outputs, scratch)


class UploadTriggeredLoad(StreamingJob):
    """Runs the daily load under ``root`` whenever a CRM upload's completion marker arrives.

    The upload is the run's only CRM input, and its date is the run date. Each run also writes the
    lead history. A run overwrites its date in every output, so a later upload for that date
    supersedes it and an interrupted run is safe to retry. Runs for different dates share no output
    folder, so a backlog is loaded in parallel to use cores that would otherwise be idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        options: LoadOptions | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._zone = LandingZone(spark, root)
        self._options = replace(options or LoadOptions(), keep_history=True)
        self.outputs = self._options.outputs(spark, root)

    def writers(self) -> dict[str, DataStreamWriter]:
        markers_df = self._zone.stream_upload_notices("*.done")
        return {"loads": markers_df.writeStream.foreachBatch(self._load)}

    def read(self) -> DataFrame:
        """Read the leads table."""
        return self.outputs.leads.read()

    def _load(self, markers_df: DataFrame, _batch_id: int) -> None:
        snapshot_dates = distinct_dates(markers_df, "snapshot_date")
        # Inserts into a catalog table share its staging folder, so they must run sequentially.
        with ThreadPoolExecutor(
            1 if self._options.leads_table else MAX_CONCURRENT_LOADS
        ) as pool:
            # Each run inherits its own copy of the query's job group, so stopping cancels the run.
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._load_date), day)
                for day in snapshot_dates
            ]
            try:
                for future in futures:
                    future.result()
            finally:
                pool.shutdown(cancel_futures=True)

    def _load_date(self, day: date) -> None:
        options = replace(self._options, crm_path=self._zone.latest_upload(day))
        run_daily_load(self.spark, self._zone.root, day, options)
