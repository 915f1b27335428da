"""Ingest CRM snapshots into the lead history, routing rejected rows to the dead-letter table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadloom.operators.crm import (
    validate_and_flag_duplicates,
    parse_csv_lines,
    to_dead_letters,
    to_leads,
)
from leadloom.schemas import CRM_COLUMNS
from leadloom.sinks.outputs import Outputs, error_timestamp
from leadloom.sources.landing import LandingZone
from leadloom.sources.warehouse import DEFAULT_RUN_DATE, Warehouse
from leadloom.workspace import materialize, scratch_folder, new_work_folder_path


def ingest_crm(
    spark: SparkSession,
    root: str,
    snapshot_date: date,
    *,
    crm_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Ingest the landing zone's CRM export for ``snapshot_date`` and return its leads."""
    outputs = Outputs(spark, root)
    with scratch_folder(spark) as scratch:
        crm_rows = LandingZone(spark, root, multi_line_crm=multi_line).crm_rows(
            crm_path, scratch
        )
        crm_rows = crm_rows.withColumn("snapshot_date", lit(snapshot_date))
        store_snapshots(crm_rows, [snapshot_date], outputs, scratch)
    return outputs.lead_history.read([snapshot_date])


def store_snapshots(
    crm_rows: DataFrame,
    snapshot_dates: Collection[date],
    outputs: Outputs,
    scratch: str | None = None,
    *,
    need_crm_id: bool = False,
) -> DataFrame:
    """Validate full snapshots and write each row to the lead history or the dead-letter table.

    Overwrites both outputs for ``snapshot_dates``. Returns the rows with their validation results.
    """
    validated = materialize(
        validate_and_flag_duplicates(
            crm_rows, "snapshot_date", need_crm_id=need_crm_id
        ),
        scratch,
    )
    outputs.lead_history.replace(to_leads(validated), snapshot_dates)
    dead_letters = to_dead_letters(validated, error_timestamp(), "snapshot_date")
    outputs.dead_letters().replace(
        dead_letters.withColumnRenamed("snapshot_date", "date"), snapshot_dates
    )
    return validated


def crm_csv_ingest(
    spark: SparkSession, data_dir: str, snapshot_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Parse and store uploaded CRM CSV lines, and mark each record as accepted or rejected."""
    crm_rows = parse_csv_lines(Warehouse(spark, data_dir).table("crm_lines"))
    crm_rows = crm_rows.withColumn("snapshot_date", lit(snapshot_date))
    outputs = Outputs(spark, new_work_folder_path(spark, "crm-upload"))
    return store_snapshots(crm_rows, [snapshot_date], outputs).select(
        "line_id", *CRM_COLUMNS, "reason"
    )
