"""Run the daily job and its reports on warehouse tables, writing to a new work folder."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, isnotnull, lit

from leadloom.bounded import distinct_dates
from leadloom.errors import MissingDeliveryError
from leadloom.operators.classification import CLASSES
from leadloom.operators.crm import (
    validate_and_flag_duplicates,
    to_dead_letters,
    with_record_fields,
)
from leadloom.plans.daily.load import (
    RunReport,
    absent_deliveries,
    get_backfill_dates,
    load_leads,
    load_complete_dates,
    write_dead_letters,
)
from leadloom.plans.daily.reports import dead_letters_newest_first, leads_report
from leadloom.rules import LeadRules
from leadloom.schemas import CRM, DELIVERY_SCHEMA, FEEDS, USER_ID_COLUMN
from leadloom.sinks.outputs import Outputs
from leadloom.sources.warehouse import DEFAULT_RUN_DATE, Warehouse
from leadloom.workspace import new_work_folder_path


def load_from_warehouse(
    warehouse: Warehouse,
    run_dates: Sequence[date],
    outputs: Outputs,
    *,
    accounts: Collection[str] | None = None,
    rules: LeadRules | None = None,
    require_deliveries: bool = False,
) -> list[RunReport]:
    """Run the daily job for each date, defaulting to the configured accounts and latest rules.

    With ``require_deliveries``, a date is loaded only if every feed has rows for every account.
    """
    accounts = warehouse.accounts() if accounts is None else list(accounts)
    rules, crm_rows = rules or warehouse.rules(), warehouse.table("crm_leads")
    account_sessions = warehouse.sessions().filter(col("folder_account").isin(accounts))

    def get_sessions(dates: Sequence[date]) -> DataFrame:
        return account_sessions.filter(col("load_date").isin(list(dates)))

    missing_by_date = {}
    if require_deliveries:
        # Safe to collect: the number of deliveries is bounded by the accounts and dates.
        deliveries = (
            get_sessions(run_dates)
            .select("source_system", *DELIVERY_SCHEMA.names)
            .distinct()
        )
        missing_by_date = absent_deliveries(
            run_dates, accounts, set(deliveries.collect())
        )
    return load_complete_dates(
        run_dates,
        missing_by_date,
        lambda dates: load_leads(get_sessions(dates), crm_rows, rules, dates, outputs),
    )


def daily_run_counters(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily job and return its ten data quality counters, sorted by namespace and name."""
    outputs = Outputs(spark, new_work_folder_path(spark, "daily"))
    load_from_warehouse(Warehouse(spark, data_dir), [run_date], outputs)
    return (
        outputs.counters.read([run_date])
        .drop("processing_date")
        .orderBy("namespace", "name")
    )


def daily_dead_letters(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write a run's rejected CRM rows to its dead-letter partition and read them back."""
    outputs = Outputs(spark, new_work_folder_path(spark, "daily"))
    write_dead_letters(
        validate_and_flag_duplicates(Warehouse(spark, data_dir).table("crm_leads")),
        [run_date],
        outputs,
    )
    dead_letters = outputs.dead_letters().read([run_date]).drop("date")
    return with_record_fields(dead_letters, USER_ID_COLUMN, "crm_id", "lead_score")


def leads_backfill(
    spark: SparkSession, data_dir: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Backfill each delivered date and count the output rows by date, source, class and campaign."""
    warehouse = Warehouse(spark, data_dir)
    outputs = Outputs(spark, new_work_folder_path(spark, "backfill"))
    run_dates = get_backfill_dates(warehouse.load_dates(), outputs, first, last)
    load_from_warehouse(warehouse, run_dates, outputs)
    return (
        outputs.leads.read()
        .groupBy(
            "processing_date", "source_system", "lead_classification", "campaign_name"
        )
        .agg(F.count("*").alias("row_count"))
    )


def reload_delivery_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all dates with the latest rules, skipping dates with missing deliveries.

    The initial load uses the oldest rules and covers the configured accounts that use both feeds.
    """
    warehouse = Warehouse(spark, data_dir)
    outputs = Outputs(spark, new_work_folder_path(spark, "reload"))
    account_feeds = (
        warehouse.ingested_sessions()
        .select("folder_account", "source_system")
        .distinct()
    )
    feeds_per_account = account_feeds.groupBy("folder_account").count().collect()
    accounts = [account for account, count in feeds_per_account if count == len(FEEDS)]
    run_dates, oldest_rules, missing_by_date = (
        warehouse.load_dates(),
        warehouse.rule_versions()[0].rules,
        {},
    )
    load_from_warehouse(
        warehouse, run_dates, outputs, accounts=accounts, rules=oldest_rules
    )
    try:
        load_from_warehouse(
            warehouse, run_dates, outputs, accounts=accounts, require_deliveries=True
        )
    except MissingDeliveryError as exc:
        missing_by_date = exc.absent

    run_outcomes = spark.createDataFrame(
        [
            (
                day,
                "stopped" if day in missing_by_date else "replaced",
                missing_by_date.get(day, []),
            )
            for day in run_dates
        ],
        "processing_date date, outcome string, absent_deliveries array<string>",
    )
    is_lead = col("source_system") == CRM
    lead_class = col("lead_classification")
    daily_counts = (
        outputs.leads.read()
        .groupBy("processing_date")
        .agg(
            count_if(~is_lead).alias("feed_rows"),
            count_if(is_lead & isnotnull("campaign_name")).alias("attributed"),
            *(count_if(lead_class == name).alias(name.lower()) for name in CLASSES),
        )
    )
    return run_outcomes.join(daily_counts, "processing_date", "left").fillna(0)


def enriched_leads_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load ``run_date`` and the previous day, then report ``run_date`` by class and descending score."""
    outputs = Outputs(spark, new_work_folder_path(spark, "daily"))
    run_dates = [run_date - timedelta(days=1), run_date]
    load_from_warehouse(Warehouse(spark, data_dir), run_dates, outputs)
    return leads_report(outputs, run_date).withColumnRenamed(
        "pipeline_run_id", "run_id"
    )


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dead letters for every historical snapshot and query them as one table, newest first."""
    history = Warehouse(spark, data_dir).table("crm_history")
    outputs = Outputs(spark, new_work_folder_path(spark, "dead-letters"))
    start_of_day = concat(col("snapshot_date").cast("string"), lit("T00:00:00+00:00"))
    rejected = to_dead_letters(
        validate_and_flag_duplicates(history, "snapshot_date"),
        start_of_day,
        "snapshot_date",
    )
    outputs.dead_letters().replace(
        rejected.withColumnRenamed("snapshot_date", "date"),
        distinct_dates(history, "snapshot_date"),
    )
    return with_record_fields(dead_letters_newest_first(outputs), "crm_id")
