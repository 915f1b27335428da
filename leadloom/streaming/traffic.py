"""Streaming jobs that incrementally update traffic metrics from feed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, datediff, lit
from pyspark.sql.streaming import DataStreamWriter

from leadloom.bounded import distinct_dates
from leadloom.functions.dates import iso_day, week_start
from leadloom.functions.labels import first_matching_label
from leadloom.operators.sessions import has_campaign, has_day, has_user, total_sessions
from leadloom.schemas import (
    BOOLEAN,
    DATE,
    DELIVERY_SCHEMA,
    GA4_RECORD_SCHEMA,
    LONG,
    STRING,
    USER_ID_COLUMN,
    build_schema,
)
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sinks.keyed import KeyedTable
from leadloom.streaming.job import StreamingJob
from leadloom.workspace import ExecutorCache, materialize, scratch_folder

_DAILY_TOTAL_SCHEMA = build_schema(
    day=DATE, campaign_name=STRING, feed_rows=LONG, sessions=LONG
)
_DEDUPLICATED_ROW_SCHEMA = build_schema(
    DELIVERY_SCHEMA, GA4_RECORD_SCHEMA, visit_week=DATE
)
_EPISODE_SCHEMA = build_schema(
    analytics_user_id=STRING,
    first_day=DATE,
    last_day=DATE,
    feed_rows=LONG,
    sessions=LONG,
    is_absorbed=BOOLEAN,
)


class CampaignTraffic(StreamingJob):
    """Maintains daily totals per campaign from a stream of sessions.

    A row with a campaign is counted if it was loaded at most ``max_delay_days`` after its visit
    date. Late, future-dated and undated rows are written to ``folder/set-aside``. Lateness is
    computed per row, because a watermark would let batch boundaries or a single far-future row
    change the totals. Each batch is aggregated into the stored totals, so the query is stateless.
    """

    def __init__(
        self, sessions: DataFrame, folder: str, max_delay_days: int = 3
    ) -> None:
        super().__init__(sessions.sparkSession, folder)
        delay = datediff("load_date", "day")
        rejection_rules = {
            "undated": delay.isNull(),
            "future": delay < 0,
            "late": delay > max_delay_days,
        }
        self._rows = sessions.withColumn(
            "reason", first_matching_label(rejection_rules)
        )
        self._key = ["day", "campaign_name"]
        self._totals = KeyedTable(
            self.spark, f"{folder}/totals", _DAILY_TOTAL_SCHEMA, self._key
        )
        self.set_aside_path = f"{folder}/set-aside"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"totals": self._rows.writeStream.foreachBatch(self._add)}

    def read(self) -> DataFrame:
        """Return the row and session counts per day and campaign."""
        return self._totals.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the totals, committing them last so an interrupted batch is retried."""
        if self._totals.has_applied(str(batch_id)):
            return
        is_on_time = col("reason").isNull()
        with ExecutorCache() as cache:
            batch_df = cache.keep(batch_df)
            rejected_writer = batch_df.filter(~is_on_time).write.mode("overwrite")
            rejected_writer.parquet(f"{self.set_aside_path}/batch={batch_id}")

            valid_df = batch_df.filter(is_on_time & has_campaign()).withColumn(
                "feed_rows", lit(1)
            )
            batch_totals_df = cache.keep(self._summed(valid_df))
            existing_df = self._totals.read(batch_totals_df.select(*self._key))
            self._totals.upsert(
                self._summed(batch_totals_df.unionByName(existing_df)), str(batch_id)
            )

    def _summed(self, df: DataFrame) -> DataFrame:
        aggregations = [
            F.sum("feed_rows").alias("feed_rows"),
            total_sessions().alias("sessions"),
        ]
        return df.groupBy(*self._key).agg(*aggregations)


class SessionDedup(StreamingJob):
    """Deduplicates a GA4 stream, keeping the first occurrence of each record.

    Duplicates can arrive arbitrarily late, so streaming state would be unbounded. Each batch is
    anti-joined against the output table instead. Duplicates share a visit date and the table is
    partitioned by visit week, so only the weeks present in the batch are read. A replayed batch
    appends only the missing records.
    """

    # Sentinel partition for rows without a valid date. As a Thursday, it is never a week start.
    UNDATED = date(1970, 1, 1)

    def __init__(self, ga4_df: DataFrame, folder: str) -> None:
        super().__init__(ga4_df.sparkSession, folder)
        self._rows = ga4_df
        self._kept = DatePartitionedTable(
            self.spark, f"{folder}/kept", _DEDUPLICATED_ROW_SCHEMA, "visit_week"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"kept": self._rows.writeStream.foreachBatch(self._keep_new)}

    def read(self) -> DataFrame:
        """Return one row per distinct record, with the load date of its first occurrence."""
        return self._kept.read().drop("visit_week")

    def summary(self) -> DataFrame:
        """Return the deduplicated row and session counts per delivery folder."""
        aggregations = [
            count("*").alias("kept_rows"),
            total_sessions().alias("sessions"),
        ]
        return self.read().groupBy(*DELIVERY_SCHEMA.names).agg(*aggregations)

    def _keep_new(self, batch_df: DataFrame, _batch_id: int) -> None:
        dedup_keys = ["folder_account", *GA4_RECORD_SCHEMA.names]
        deduped_df = (
            batch_df.groupBy(*dedup_keys)
            .agg(F.min("load_date").alias("load_date"))
            .withColumn(
                "visit_week", coalesce(week_start(iso_day("date")), lit(self.UNDATED))
            )
        )
        with scratch_folder(self.spark) as scratch:
            deduped_df = materialize(deduped_df, scratch)
            weeks = distinct_dates(deduped_df, "visit_week")
            existing_df = self._kept.read(weeks)
            join_conditions = [
                deduped_df[key].eqNullSafe(existing_df[key]) for key in dedup_keys
            ]
            self._kept.append(
                deduped_df.join(existing_df, join_conditions, "left_anti"), weeks
            )


class VisitEpisodes(StreamingJob):
    """Sessionizes each user's visits into episodes, split at gaps longer than ``max_gap_days``.

    Late rows are always accepted and may extend an episode or merge two. Each batch is aggregated
    to one row per user and day, then merged with the stored episodes of those users only.
    """

    def __init__(self, sessions: DataFrame, folder: str, max_gap_days: int = 3) -> None:
        super().__init__(sessions.sparkSession, folder)
        self._sessions = sessions
        self._max_gap_days = max_gap_days
        self._episodes = KeyedTable(
            self.spark,
            f"{folder}/episodes",
            _EPISODE_SCHEMA,
            [USER_ID_COLUMN, "first_day"],
            bucket_by=[USER_ID_COLUMN],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "episodes": self._sessions.filter(has_user()).writeStream.foreachBatch(
                self._merge
            )
        }

    def read(self) -> DataFrame:
        """Return all episodes, including those that are still open."""
        return self._episodes.read().filter(~col("is_absorbed")).drop("is_absorbed")

    def _merge(self, sessions: DataFrame, batch_id: int) -> None:
        daily_df = sessions.groupBy(USER_ID_COLUMN, "day").agg(
            count("*").alias("feed_rows"), total_sessions().alias("sessions")
        )
        with scratch_folder(self.spark) as scratch:
            user_days_df = materialize(daily_df, scratch).filter(has_day())
            existing_df = self._episodes.read(
                user_days_df.select(USER_ID_COLUMN)
            ).filter(~col("is_absorbed"))
            self._episodes.upsert(
                self._changed_episodes(existing_df, user_days_df), str(batch_id)
            )

    def _changed_episodes(
        self, existing_df: DataFrame, user_days_df: DataFrame
    ) -> DataFrame:
        """Merge new days into stored episodes, soft-deleting those merged into an earlier one."""
        new_df = user_days_df.selectExpr(
            "*", "day AS first_day", "day AS last_day", "true AS is_new"
        )
        old_df = existing_df.withColumn("is_new", lit(False))
        intervals_df = new_df.drop("day").unionByName(old_df.drop("is_absorbed"))

        user_window = Window.partitionBy(USER_ID_COLUMN).orderBy("first_day", "is_new")
        previous_end = F.max("last_day").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_episode = coalesce(
            datediff("first_day", previous_end) > self._max_gap_days, lit(True)
        )
        episode_window = Window.partitionBy(USER_ID_COLUMN, "episode")
        return (
            intervals_df.withColumn("opens", starts_episode)
            .withColumn("episode", count_if("opens").over(user_window))
            .withColumns(
                {
                    "last_day": F.max("last_day").over(episode_window),
                    "feed_rows": F.sum("feed_rows").over(episode_window),
                    "sessions": F.sum("sessions").over(episode_window),
                    "has_changed": bool_or("is_new").over(episode_window),
                    "is_absorbed": ~col("opens"),
                }
            )
            .filter(col("has_changed") & (col("opens") | ~col("is_new")))
        )
