"""Streaming jobs that incrementally update lead data from sessions and CRM corrections."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from leadloom.operators.attribution import get_first_touches
from leadloom.operators.classification import lead_class
from leadloom.operators.counters import log_match_rate_alerts, with_match_rate
from leadloom.operators.crm import correction_sort_key, to_leads, validate
from leadloom.operators.grouping import last_per_key
from leadloom.operators.membership import apply_bloom_filter, with_bloom_filter_match
from leadloom.operators.ordering import with_preceding_max
from leadloom.rules import LeadRules
from leadloom.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    USER_ID_COLUMN,
    build_schema,
)
from leadloom.sinks.keyed import KeyedTable
from leadloom.streaming.job import StreamingJob
from leadloom.workspace import materialize, scratch_folder

_LEAD_FIRST_TOUCH_SCHEMA = build_schema(
    analytics_user_id=STRING,
    crm_id=STRING,
    touch_date=STRING,
    campaign_name=STRING,
    feed_rows=LONG,
)
_FIRST_SEEN_SCHEMA = build_schema(analytics_user_id=STRING, load_date=DATE)
_MATCH_RATE_SCHEMA = build_schema(
    load_date=DATE, newly_matched=LONG, matched=LONG, match_rate=DOUBLE, alert=BOOLEAN
)
_LATEST_CORRECTION_SCHEMA = build_schema(
    crm_id=STRING, changed_at=TIMESTAMP, correction_id=LONG, new_class=STRING
)
_CLASS_CHANGE_SCHEMA = build_schema(
    correction_id=LONG, crm_id=STRING, old_class=STRING, new_class=STRING
)


class LeadFirstTouch(StreamingJob):
    """Maintains first-touch attribution for static ``leads``, with no cutoff for late sessions."""

    def __init__(self, sessions: DataFrame, leads: DataFrame, folder: str) -> None:
        super().__init__(sessions.sparkSession, folder)
        self._sessions = sessions
        self._leads = leads.select(USER_ID_COLUMN, "crm_id")
        self._table = KeyedTable(
            self.spark, f"{folder}/leads", _LEAD_FIRST_TOUCH_SCHEMA, [USER_ID_COLUMN]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"leads": self._sessions.writeStream.foreachBatch(self._merge)}

    def read(self) -> DataFrame:
        """Return each lead that has a session, with its first touch (if any) and feed row count."""
        return self._table.read()

    def _merge(self, sessions: DataFrame, batch_id: int) -> None:
        touch = when(
            col("touch_date").isNotNull(), struct("touch_date", "campaign_name")
        )
        with scratch_folder(self.spark) as scratch:
            # Aggregate per user before joining to leads, so a shared login cannot skew the join.
            touches_df = get_first_touches(
                apply_bloom_filter(sessions, self._leads, USER_ID_COLUMN)
            )
            updates_df = materialize(
                touches_df.join(self._leads, USER_ID_COLUMN), scratch
            )
            merged_df = (
                updates_df.unionByName(
                    self._table.read(updates_df.select(USER_ID_COLUMN))
                )
                .groupBy(USER_ID_COLUMN, "crm_id")
                .agg(F.min(touch).alias("touch"), F.sum("feed_rows").alias("feed_rows"))
                .select(USER_ID_COLUMN, "crm_id", "touch.*", "feed_rows")
            )
            self._table.upsert(merged_df, str(batch_id))


class MatchRate(StreamingJob):
    """Tracks the cumulative match rate of static ``leads`` and logs alerts while it is low."""

    def __init__(self, sessions: DataFrame, leads: DataFrame, folder: str) -> None:
        super().__init__(sessions.sparkSession, folder)
        self._sessions = sessions
        self._leads = leads.select(USER_ID_COLUMN)
        self._first_seen = KeyedTable(
            self.spark, f"{folder}/first-seen", _FIRST_SEEN_SCHEMA, [USER_ID_COLUMN]
        )
        self._rates = KeyedTable(
            self.spark, f"{folder}/rates", _MATCH_RATE_SCHEMA, ["load_date"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"rates": self._sessions.writeStream.foreachBatch(self._publish)}

    def read(self) -> DataFrame:
        """Return the new and cumulative matched lead counts and the match rate per load date."""
        return self._rates.read()

    @cached_property
    def _lead_count(self) -> int:
        return self._leads.count()

    def _publish(self, sessions: DataFrame, batch_id: int) -> None:
        candidate_id = when(col("may_match"), col(USER_ID_COLUMN)).alias(USER_ID_COLUMN)
        user_dates_df = with_bloom_filter_match(
            sessions, self._leads, USER_ID_COLUMN
        ).select(candidate_id, "load_date")
        with scratch_folder(self.spark) as scratch:
            user_dates_df = materialize(user_dates_df.distinct(), scratch)
            updates_df = materialize(self._earlier_sightings(user_dates_df), scratch)
            batch_dates_df = user_dates_df.select("load_date").distinct()
            # Write rates first: until first-seen dates are stored, a replay finds the same updates.
            self._rates.upsert(
                self._all_rates(batch_dates_df, updates_df), str(batch_id)
            )
            self._first_seen.upsert(updates_df, str(batch_id))
            batch_rates_df = self.read().join(batch_dates_df, "load_date", "left_semi")
            log_match_rate_alerts(
                batch_rates_df.withColumn("leads", lit(self._lead_count))
            )

    def _earlier_sightings(self, user_dates_df: DataFrame) -> DataFrame:
        """Return leads with a new or earlier first ``load_date``; ``known`` is the stored date."""
        first_seen_df = user_dates_df.groupBy(USER_ID_COLUMN).agg(
            F.min("load_date").alias("load_date")
        )
        existing_df = self._first_seen.read(first_seen_df.select(USER_ID_COLUMN)).toDF(
            USER_ID_COLUMN, "known"
        )
        return (
            first_seen_df.join(self._leads, USER_ID_COLUMN, "left_semi")
            .join(existing_df, USER_ID_COLUMN, "left")
            .filter("known IS NULL OR load_date < known")
        )

    def _all_rates(self, batch_dates_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Recompute rates for all load dates, since out-of-order data also affects later dates."""
        deltas_df = updates_df.selectExpr(
            "stack(2, load_date, 1L, known, -1L)"
        ).dropna()
        return with_match_rate(
            self.read()
            .select("load_date", "newly_matched")
            .union(deltas_df)
            .union(batch_dates_df.withColumn("newly_matched", lit(0)))
            .groupBy("load_date")
            .agg(F.sum("newly_matched").alias("newly_matched"))
            .withColumn(
                "matched", F.sum("newly_matched").over(Window.orderBy("load_date"))
            )
            .withColumn("leads", lit(self._lead_count))
        )


class LeadClassChanges(StreamingJob):
    """Records an event whenever a correction changes a lead's class.

    ``leads`` has one row per ``crm_id`` and provides the initial classes. Apart from redeliveries,
    a lead's corrections must arrive in ``correction_id`` order. A correction made before one that
    has already been applied is stale.
    """

    def __init__(
        self, corrections: DataFrame, leads: DataFrame, rules: LeadRules, folder: str
    ) -> None:
        super().__init__(corrections.sparkSession, folder)
        valid_df = to_leads(validate(corrections, need_crm_id=True))
        self._edits = valid_df.withColumn("new_class", lead_class(rules)).select(
            *_LATEST_CORRECTION_SCHEMA.names
        )
        self._starts = leads.select("crm_id", lead_class(rules).alias("new_class"))
        self._last_edits = KeyedTable(
            self.spark, f"{folder}/last-edits", _LATEST_CORRECTION_SCHEMA, ["crm_id"]
        )
        self._events = KeyedTable(
            self.spark, f"{folder}/events", _CLASS_CHANGE_SCHEMA, ["correction_id"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"events": self._edits.writeStream.foreachBatch(self._apply)}

    def read(self) -> DataFrame:
        """Return one event per class-changing correction; ``old_class`` is null for a new lead."""
        return self._events.read()

    def _apply(self, corrections: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch:
            corrections = materialize(corrections.distinct(), scratch)
            applied_df = materialize(self._applied(corrections, scratch), scratch)
            # Write events first: until the corrections are stored, a replay finds the same changes.
            changes_df = applied_df.filter(
                ~col("new_class").eqNullSafe(col("old_class"))
            )
            self._events.upsert(changes_df, str(batch_id))
            self._last_edits.upsert(
                last_per_key(applied_df, ["crm_id"], correction_sort_key()),
                str(batch_id),
            )

    def _applied(self, corrections: DataFrame, scratch: str) -> DataFrame:
        """Drop stale and duplicate corrections, and add the previous class as ``old_class``.

        The correction in effect is always the most recently made of those that arrived earlier.
        Computing it as a running maximum avoids processing a hot ``crm_id`` in a single task.
        """
        crm_ids_df = corrections.select("crm_id").distinct()
        initial_df = self._starts.join(crm_ids_df, "crm_id", "left_semi")
        existing_df = self._last_edits.read(crm_ids_df).unionByName(
            initial_df, allowMissingColumns=True
        )
        timeline_df = corrections.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        # An initial class has a null timestamp, so it sorts before every correction.
        correction = struct(correction_sort_key().alias("made"), "new_class")
        arrival_order = ["is_new", "correction_id"]
        return (
            with_preceding_max(
                timeline_df, "in_force", correction, arrival_order, ["crm_id"], scratch
            )
            .filter("is_new")
            .filter(
                col("in_force").isNull()
                | (correction_sort_key() > col("in_force.made"))
            )
            .select(
                *_LATEST_CORRECTION_SCHEMA.names,
                col("in_force.new_class").alias("old_class"),
            )
        )
