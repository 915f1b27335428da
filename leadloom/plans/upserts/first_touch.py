"""Incremental first-touch attribution table that handles late-arriving data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    element_at,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from leadloom.errors import InvalidInputError
from leadloom.operators.attribution import get_first_touches, is_touch
from leadloom.schemas import DATE, LONG, STRING, USER_ID_COLUMN, build_schema
from leadloom.sinks.keyed import KeyedTable
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize, scratch_folder, new_work_folder_path

_TOUCH_VERSION_SCHEMA = build_schema(
    set_on=DATE, touch_date=STRING, campaign_name=STRING
)
_FIRST_TOUCH_SCHEMA = build_schema(
    analytics_user_id=STRING, winners=ArrayType(_TOUCH_VERSION_SCHEMA)
)


class FirstTouchTable:
    """Each user's first touch, the load date that set it, and its revision count.

    The ``winners`` column holds a user's first-touch versions, at most one per load date. This
    history allows out-of-order merges, such as when one vendor delivers a date after the other.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _FIRST_TOUCH_SCHEMA, [USER_ID_COLUMN])

    def merge(
        self,
        sessions: DataFrame,
        start_date: date = date.min,
        end_date: date = date.max,
        dates_per_batch: int = 14,
    ) -> None:
        """Merge new or changed load dates from ``start_date`` to ``end_date``, inclusive.

        ``sessions`` must contain all rows received so far for each of its load dates. Row counts
        and checksums are recorded per feed and date, and only users whose versions change are
        written. Merged rows cannot be retracted, so a delivery that has shrunk, or was resent
        without a stored first touch, raises ``InvalidInputError`` and leaves the table unchanged.
        """
        stored_metadata = self._table.notes()
        pending = {}
        resent_dates = set()
        for load_date, feed, row_count, checksum in _compute_delivery_checksums(
            sessions
        ).collect():
            delivery_key = f"{feed}/{load_date}"
            metadata = {
                delivery_key: row_count,
                f"{delivery_key}/checksum": int(checksum),
            }
            if (
                start_date <= load_date <= end_date
                and not metadata.items() <= stored_metadata.items()
            ):
                if row_count < stored_metadata.get(delivery_key, 0):
                    raise InvalidInputError(
                        f"{delivery_key} has lost merged rows; build the table anew"
                    )
                pending.setdefault(load_date, {}).update(metadata)
                if delivery_key in stored_metadata:
                    resent_dates.add(load_date)
        if resent_dates:
            self._require_winners(sessions, resent_dates)

        for batch_dates in batched(sorted(pending), dates_per_batch):
            metadata = {
                key: value
                for load_date in batch_dates
                for key, value in pending[load_date].items()
            }
            with scratch_folder(sessions.sparkSession) as scratch_dir:
                candidates = materialize(
                    _get_candidate_touches(sessions, batch_dates), scratch_dir
                )
                existing = self._table.read(candidates.select(USER_ID_COLUMN))
                self._table.upsert(
                    _merge_candidate_touches(existing, candidates), notes=metadata
                )

    def read(self) -> DataFrame:
        """Return the current first touch for every user who has one."""
        latest_version = element_at("winners", -1)
        return self._table.read().select(
            USER_ID_COLUMN,
            *(
                latest_version[name].alias(name)
                for name in ("touch_date", "campaign_name", "set_on")
            ),
            (size("winners") - 1).cast(LONG).alias("revisions"),
        )

    def _require_winners(
        self, sessions: DataFrame, load_dates: Collection[date]
    ) -> None:
        """Raise if a stored version's load date no longer has an equal or earlier touch for its user."""
        versions = self._table.read().select(USER_ID_COLUMN, inline("winners"))
        versions = versions.filter(col("set_on").isin(*load_dates)).alias("won")
        join_condition = expr(
            f"offer.{USER_ID_COLUMN} = won.{USER_ID_COLUMN} AND offer.set_on = won.set_on AND "
            "(offer.touch_date, offer.campaign_name) <= (won.touch_date, won.campaign_name)"
        )
        retracted = versions.join(
            _get_candidate_touches(sessions, load_dates).alias("offer"),
            join_condition,
            "left_anti",
        )
        if load_date := retracted.agg(F.min("set_on")).first()[0]:
            raise InvalidInputError(
                f"{load_date} has lost merged touches; build the table anew"
            )


def _compute_delivery_checksums(sessions: DataFrame) -> DataFrame:
    """Compute a row count and an order-independent checksum per load date and feed."""
    row_hash = F.hash(USER_ID_COLUMN, "date", "campaign_name").cast("decimal(10)")
    return sessions.groupBy("load_date", "source_system").agg(
        count("*"), F.sum(row_hash)
    )


def _get_candidate_touches(
    sessions: DataFrame, load_dates: Collection[date]
) -> DataFrame:
    """Return each user's earliest touch within each of the given load dates."""
    touches = sessions.filter(col("load_date").isin(*load_dates) & is_touch())
    candidates = get_first_touches(touches, "load_date").withColumnRenamed(
        "load_date", "set_on"
    )
    return candidates.select(USER_ID_COLUMN, *_TOUCH_VERSION_SCHEMA.names)


def _merge_candidate_touches(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge stored versions and candidates in load date order, returning only changed users."""
    touch = struct("touch_date", "campaign_name")
    preceding_window = (
        Window.partitionBy(USER_ID_COLUMN)
        .orderBy(*_TOUCH_VERSION_SCHEMA.names, "is_offer")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        existing.select(USER_ID_COLUMN, inline("winners"), lit(False).alias("is_offer"))
        .unionByName(candidates.withColumn("is_offer", lit(True)))
        .withColumn("to_beat", F.min(touch).over(preceding_window))
        .filter(col("to_beat").isNull() | (touch < col("to_beat")))
        .groupBy(USER_ID_COLUMN)
        .agg(
            sort_array(collect_list(struct(*_TOUCH_VERSION_SCHEMA.names))).alias(
                "winners"
            ),
            bool_or("is_offer").alias("changed"),
        )
        .filter("changed")
    )


def first_touch_daily_merge(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    dates_per_batch: int = 14,
) -> DataFrame:
    """Build the first-touch table by merging both feeds in batches of load dates.

    An existing table in ``folder`` is updated incrementally with new rows for any load date.
    """
    table = FirstTouchTable(spark, folder or new_work_folder_path(spark, "first-touch"))
    table.merge(Warehouse(spark, data_dir).sessions(), dates_per_batch=dates_per_batch)
    return table.read()
