"""A cumulative lead table that retains leads beyond the CRM export's one-year window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from leadloom.bounded import distinct_dates
from leadloom.plans.ingest.crm import store_snapshots
from leadloom.schemas import DATE, LEAD_SCHEMA, LONG, build_schema
from leadloom.sinks.keyed import KeyedTable
from leadloom.sinks.outputs import Outputs
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import scratch_folder, new_work_folder_path

_ARCHIVED_LEAD_SCHEMA = build_schema(
    LEAD_SCHEMA, first_seen=DATE, last_seen=DATE, snapshots=LONG
)


class LeadArchive:
    """Every lead ever accepted, with its values from the latest snapshot that accepted it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.outputs = Outputs(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/tables/lead_archive", _ARCHIVED_LEAD_SCHEMA, ["crm_id"]
        )

    def import_snapshots(self, snapshots: DataFrame) -> list[date]:
        """Import the full snapshots that have not been applied yet, and return their dates.

        Snapshots are validated together, then upserted one at a time. The upsert runs last, so an
        interrupted import resumes at the first unapplied snapshot. Import order does not matter.
        """
        snapshot_dates = distinct_dates(snapshots, "snapshot_date")
        pending_dates = [
            day for day in snapshot_dates if not self._table.has_applied(str(day))
        ]
        if not pending_dates:
            return []
        with scratch_folder(snapshots.sparkSession) as scratch_dir:
            new_snapshots = snapshots.filter(col("snapshot_date").isin(pending_dates))
            store_snapshots(
                new_snapshots,
                pending_dates,
                self.outputs,
                scratch_dir,
                need_crm_id=True,
            )
        for day in pending_dates:
            self._table.upsert(
                self._merged(self.outputs.lead_history.read([day])), str(day)
            )
        return pending_dates

    def read(self) -> DataFrame:
        """Return one row per lead, with its first and last snapshot dates and snapshot count."""
        return self._table.read()

    def _merged(self, leads: DataFrame) -> DataFrame:
        incoming_leads = leads.selectExpr(
            *LEAD_SCHEMA.names,
            "snapshot_date AS first_seen",
            "snapshot_date AS last_seen",
            "1L AS snapshots",
        )
        value_columns = [name for name in LEAD_SCHEMA.names if name != "crm_id"]
        return (
            self._table.read(leads.select("crm_id"))
            .unionByName(incoming_leads)
            .groupBy("crm_id")
            .agg(
                *(max_by(name, "last_seen").alias(name) for name in value_columns),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("snapshots").alias("snapshots"),
            )
        )


def crm_history_import(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import the weekly CRM snapshots into a cumulative lead table."""
    archive = LeadArchive(spark, folder or new_work_folder_path(spark, "lead-archive"))
    archive.import_snapshots(Warehouse(spark, data_dir).table("crm_history"))
    return archive.read()
