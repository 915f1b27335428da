"""Ad spend table with one row per ad and day, where restatements overwrite earlier values."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by

from leadloom.bounded import distinct_dates
from leadloom.functions.text import zero_if_null
from leadloom.operators.spend import get_latest_reports
from leadloom.schemas import DATE, LONG, STRING, WAREHOUSE_TABLES, build_schema
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import new_work_folder_path

_SPEND_SCHEMA = build_schema(
    ad_id=LONG,
    spend_date=DATE,
    report_id=LONG,
    platform=STRING,
    campaign_name=STRING,
    impressions=LONG,
    ad_clicks=LONG,
    spend_cents=LONG,
    conversions=LONG,
    reports=LONG,
    restated_cents=LONG,
)


class SpendTable:
    """The spend table and its underlying report log, both partitioned by ``spend_date``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        report_schema = WAREHOUSE_TABLES["ad_spend"]
        self._log = DatePartitionedTable(
            spark, f"{folder}/reports", report_schema, "spend_date"
        )
        self._spend = DatePartitionedTable(
            spark, f"{folder}/spend", _SPEND_SCHEMA, "spend_date"
        )

    def apply(self, reports: DataFrame) -> None:
        """Upsert a batch of reports, rewriting only the affected ``spend_date`` partitions.

        Reports are deduplicated into the log, and the partitions are rebuilt from it. Batches can
        therefore arrive out of order, overlap, or be retried after a failure between the writes.
        """
        spend_dates = distinct_dates(reports, "spend_date")
        new_reports = reports.join(
            self._log.read(spend_dates), "report_id", "left_anti"
        )
        self._log.append(new_reports.dropDuplicates(["report_id"]), spend_dates)

        spend = zero_if_null("spend_cents")
        restated_cents = max_by(spend, "report_id") - min_by(spend, "report_id")
        history_aggs = [
            count("*").alias("reports"),
            restated_cents.alias("restated_cents"),
        ]
        self._spend.replace(
            get_latest_reports(self._log.read(spend_dates), *history_aggs), spend_dates
        )

    def read(self) -> DataFrame:
        """Return the latest report per ad and day, with the report count and net restated spend."""
        return self._spend.read()


def ad_spend_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    since: date = date.min,
    dates_per_batch: int = 14,
) -> DataFrame:
    """Upsert ad reports into the spend table in batches of load dates, keeping the latest values.

    To update an existing table in ``folder`` incrementally, set ``since`` to the first load date
    to process.
    """
    reports = Warehouse(spark, data_dir).table("ad_spend")
    table = SpendTable(spark, folder or new_work_folder_path(spark, "ad-spend"))
    load_dates = [
        load_date
        for load_date in distinct_dates(reports, "load_date")
        if load_date >= since
    ]
    for batch_dates in batched(load_dates, dates_per_batch):
        table.apply(
            reports.filter(col("load_date").between(batch_dates[0], batch_dates[-1]))
        )
    return table.read()
