"""Erase user data from the sessions, leads, lead history and dead-letter tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    count_if,
    current_timestamp,
    get_json_object,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from leadloom.bounded import distinct_dates
from leadloom.functions.dates import iso_day
from leadloom.functions.text import trimmed
from leadloom.operators.crm import validate
from leadloom.operators.grouping import stored_lookup_join
from leadloom.plans.daily.warehouse_runs import load_from_warehouse
from leadloom.plans.ingest.crm import store_snapshots
from leadloom.schemas import DATE, LONG, STRING, TIMESTAMP, USER_ID_COLUMN, build_schema
from leadloom.sinks.cataloged import CatalogTable
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sinks.outputs import Outputs
from leadloom.sources.warehouse import DEFAULT_RUN_DATE, Warehouse
from leadloom.workspace import materialize, scratch_folder, new_work_folder_path

_ERASURE_AUDIT_SCHEMA = build_schema(
    table_name=STRING,
    partition_date=DATE,
    erased_rows=LONG,
    erased_users=LONG,
    kept_rows=LONG,
)


class UserErasure:
    """Deletes users' rows from the ``outputs`` tables, rewriting only the affected partitions.

    Retained rows are backed up before a partition is rewritten, and the backup is then cleared.
    To recover from an interrupted erasure, rerun it before anything else writes to these tables.
    """

    def __init__(self, outputs: Outputs) -> None:
        self._spark = outputs.spark
        self._folder = f"{outputs.root}/erasure"
        self._tables = {
            "sessions": (outputs.sessions, col(USER_ID_COLUMN)),
            "leads": (outputs.leads, col(USER_ID_COLUMN)),
            "lead_history": (outputs.lead_history, col(USER_ID_COLUMN)),
            "dead_letter": (
                outputs.dead_letters(),
                get_json_object("raw_record", f"$.{USER_ID_COLUMN}"),
            ),
        }
        log_schema = build_schema(_ERASURE_AUDIT_SCHEMA, logged_at=TIMESTAMP)
        self.log = DatePartitionedTable(
            self._spark, f"{self._folder}/log", log_schema, "partition_date"
        )

    def erase(self, users: DataFrame) -> DataFrame:
        """Delete the rows whose trimmed user id is in the single-column DataFrame ``users``.

        Returns counts of erased rows, erased users and retained rows for each table partition that
        had rows. Counts for affected partitions are also written to :attr:`log`, without user ids.
        """
        target_users = (
            users.toDF("_user")
            .select(trimmed("_user").alias("_user"))
            .filter("_user != ''")
        )
        with scratch_folder(self._spark) as scratch_dir:
            target_users = materialize(
                target_users.distinct().withColumn("_erased", lit(True)), scratch_dir
            )
            audit_counts = [
                self._erase_from(table_name, target_users, scratch_dir)
                for table_name in self._tables
            ]
            return materialize(reduce(DataFrame.unionByName, audit_counts))

    def _erase_from(
        self, table_name: str, users: DataFrame, scratch_dir: str
    ) -> DataFrame:
        table, user_id = self._tables[table_name]
        backup_path = f"{self._folder}/saved/{table_name}"
        backup = DatePartitionedTable(
            self._spark, backup_path, table.schema, table.date_column, compact=False
        )
        _restore_partitions(table, backup)

        def flag_for_erasure(df: DataFrame) -> DataFrame:
            row_struct = struct(*df.columns)
            df = df.withColumn("_user", trimmed(user_id))
            return stored_lookup_join(df, users, "_user", spread_by=row_struct)

        counts = (
            flag_for_erasure(table.read())
            .groupBy(_partition_date_column(table))
            .agg(
                F.count("_erased").alias("erased_rows"),
                count_distinct(when(col("_erased"), col("_user"))).alias(
                    "erased_users"
                ),
                count_if(isnull("_erased")).alias("kept_rows"),
            )
        )
        counts = materialize(
            counts.withColumn("table_name", lit(table_name)), scratch_dir
        )
        affected_partitions = counts.filter("erased_rows > 0")
        if affected_dates := distinct_dates(affected_partitions, "partition_date"):
            new_entries = affected_partitions.join(
                self.log.read(affected_dates), _ERASURE_AUDIT_SCHEMA.names, "left_anti"
            )
            self.log.append(
                new_entries.withColumn("logged_at", current_timestamp()), affected_dates
            )
            backup.replace(
                flag_for_erasure(table.read(affected_dates)).filter("_erased IS NULL"),
                affected_dates,
            )
            table.replace(backup.read(affected_dates), affected_dates)
            backup.clear(affected_dates)

        remaining_counts = table.read().groupBy(_partition_date_column(table)).count()
        audit_counts = counts.join(remaining_counts, "partition_date", "left")
        return audit_counts.withColumn("kept_rows", zeroifnull("count")).select(
            *_ERASURE_AUDIT_SCHEMA.names
        )


def find_deleted_users(
    history: DataFrame, current: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return users in ``history`` whose user id and CRM id are both missing from ``current``.

    The snapshot covers one year, so leads created before that have aged out and are ignored.
    """
    current = validate(current)
    return (
        validate(history)
        .filter("crm_id != '' AND user_id != ''")
        .filter(iso_day("date") >= add_months(lit(snapshot_date), -12))
        .select("crm_id", "user_id")
        .distinct()
        .join(current.select("crm_id").distinct(), "crm_id", "left_anti")
        .select("user_id")
        .distinct()
        .join(current.select("user_id").distinct(), "user_id", "left_anti")
    )


def deleted_user_erasure(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the four personal data tables, erase users deleted from the CRM, and return audit counts."""
    warehouse = Warehouse(spark, data_dir)
    outputs = Outputs(spark, new_work_folder_path(spark, "erasure"))
    history = warehouse.table("crm_history")
    outputs.sessions.replace(warehouse.ingested_sessions(), warehouse.load_dates())
    daily_outputs = replace(
        outputs,
        root=new_work_folder_path(spark, "daily"),
        leads_path=outputs.leads.path,
    )
    load_from_warehouse(warehouse, [run_date], daily_outputs)
    with scratch_folder(spark) as scratch_dir:
        store_snapshots(
            history, distinct_dates(history, "snapshot_date"), outputs, scratch_dir
        )
    return UserErasure(outputs).erase(
        find_deleted_users(history, warehouse.table("crm_leads"), run_date)
    )


def _partition_date_column(table: DatePartitionedTable | CatalogTable) -> Column:
    return col(table.date_column).alias("partition_date")


def _restore_partitions(
    table: DatePartitionedTable | CatalogTable, backup: DatePartitionedTable
) -> None:
    """Restore partitions left incomplete by an interrupted rewrite, then clear the backup."""
    if expected_counts := dict(
        backup.read().groupBy(backup.date_column).count().collect()
    ):
        actual_counts = dict(
            table.read(expected_counts).groupBy(table.date_column).count().collect()
        )
        incomplete_dates = [
            day
            for day, count in expected_counts.items()
            if actual_counts.get(day, 0) < count
        ]
        table.replace(backup.read(incomplete_dates), incomplete_dates)
        backup.clear(expected_counts)
