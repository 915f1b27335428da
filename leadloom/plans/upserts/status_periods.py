"""Lead status history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from leadloom.bounded import distinct_dates
from leadloom.errors import InvalidInputError
from leadloom.operators.snapshots import get_lead_statuses, snapshot_number
from leadloom.schemas import DATE, STRING, build_schema
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sinks.keyed import KeyedTable
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import scratch_folder, new_work_folder_path

_PERIOD_SCHEMA = build_schema(
    crm_id=STRING, valid_from=DATE, valid_to=DATE, status=STRING
)
_STATUS_SCHEMA = build_schema(crm_id=STRING, status=STRING, snapshot_date=DATE)


class StatusPeriods:
    """An SCD2 table of status periods. Each snapshot upserts only the periods it closes or opens."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, folder, _PERIOD_SCHEMA, ["crm_id", "valid_from"]
        )

    def apply(self, snapshots: DataFrame) -> None:
        """Apply full snapshots in date order, skipping those already applied."""
        applied_dates = self._snapshots()
        pending_dates = [
            day
            for day in distinct_dates(snapshots, "snapshot_date")
            if day not in applied_dates
        ]
        if not pending_dates:
            return
        if applied_dates and pending_dates[0] < applied_dates[-1]:
            raise InvalidInputError(
                f"snapshot {pending_dates[0]} is older than {applied_dates[-1]}"
            )

        spark = snapshots.sparkSession
        with scratch_folder(spark) as scratch_dir:
            staging_table = DatePartitionedTable(
                spark, scratch_dir, _STATUS_SCHEMA, "snapshot_date"
            )
            new_snapshots = snapshots.filter(col("snapshot_date").isin(pending_dates))
            staging_table.append(get_lead_statuses(new_snapshots), pending_dates)
            for day in pending_dates:
                self._table.upsert(
                    self._changes(staging_table.read([day]), day), str(day)
                )

    def read(self) -> DataFrame:
        """Return all periods. ``valid_to`` is exclusive, and null for current periods."""
        snapshot_dates = self._snapshots()
        end_index = coalesce(
            snapshot_number(snapshot_dates, "valid_to"), lit(len(snapshot_dates) + 1)
        )
        return self._table.read().withColumns(
            {
                "snapshots": end_index - snapshot_number(snapshot_dates, "valid_from"),
                "is_current": col("valid_to").isNull(),
            }
        )

    def _snapshots(self) -> list[date]:
        return [date.fromisoformat(batch_id) for batch_id in self._table.batches()]

    def _changes(self, statuses: DataFrame, snapshot_date: date) -> DataFrame:
        """Return closed periods for changed or removed leads, and open periods for new statuses."""
        current_periods = self._table.read().filter(col("valid_to").isNull())
        current_status = col("status")
        new_status = col("seen")
        closed_period = struct(
            "valid_from", lit(snapshot_date).alias("valid_to"), current_status
        )
        new_period = struct(
            lit(snapshot_date).alias("valid_from"),
            lit(None).cast(DATE).alias("valid_to"),
            new_status.alias("status"),
        )
        return (
            current_periods.join(
                statuses.withColumnRenamed("status", "seen"), "crm_id", "full"
            )
            .filter(~current_status.eqNullSafe(new_status))
            .select("crm_id", inline(array(closed_period, new_period)))
            .filter(col("status").isNotNull())
        )


def lead_status_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build each lead's status periods from the weekly snapshots."""
    periods = StatusPeriods(
        spark, folder or new_work_folder_path(spark, "status-periods")
    )
    periods.apply(Warehouse(spark, data_dir).table("crm_history"))
    return periods.read()
