"""The daily job: unify the feeds and the CRM snapshot, enrich the leads, and publish them.

Each run reads the feed rows delivered on its date and the full current CRM snapshot. It overwrites
only that date's partition in the leads, dead-letter and counters tables, so it is safe to rerun
after a rule change or a failure. Intermediate results are cached on the executors, so even a
killed run leaves none behind.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Container, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from leadloom.errors import MissingDeliveryError, ConfigError
from leadloom.operators.attribution import first_touch, is_touch
from leadloom.operators.classification import classify_leads
from leadloom.operators.counters import (
    MATCH_RATE_THRESHOLD,
    replicate_per_run,
    compute_run_counters,
    log_low_match_rate,
)
from leadloom.operators.crm import (
    deduplicate_leads_by_user,
    validate_and_flag_duplicates,
    to_dead_letters,
    to_leads,
)
from leadloom.operators.membership import with_bloom_filter_match
from leadloom.plans.ingest.sessions import read_sessions
from leadloom.rules import LeadRules
from leadloom.schemas import CRM, FEEDS, USER_ID_COLUMN
from leadloom.sinks.outputs import Outputs, error_timestamp, to_leads_table
from leadloom.sources.config import read_accounts, read_rules
from leadloom.sources.landing import LandingZone
from leadloom.workspace import ExecutorCache

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Optional run settings. Paths default to their standard locations under the root folder.

    With ``strict``, an invalid GA4 line fails the run; otherwise the line is quarantined. With
    ``require_deliveries``, a date is loaded only if every account has delivered both feeds. With
    ``multi_line_crm``, quoted CRM fields may contain line breaks. With ``keep_history``, accepted
    CRM rows are also written to the lead history as the snapshot for the run date.
    """

    rules_path: str | None = None
    accounts_path: str | None = None
    crm_path: str | None = None
    leads_path: str | None = None
    leads_table: str | None = None
    strict: bool = True
    require_deliveries: bool = False
    multi_line_crm: bool = False
    keep_history: bool = False

    def outputs(self, spark: SparkSession, root: str) -> Outputs:
        """Return the output tables for these settings."""
        return Outputs(spark, root, self.leads_path, self.leads_table)


@dataclass(frozen=True)
class RunReport:
    """Counters for one run, keyed and sorted by ``namespace/name``."""

    run_date: date
    counters: dict[str, int]

    @property
    def matched(self) -> int:
        return self.counters["join/crm_matched"]

    @property
    def leads(self) -> int:
        return self.matched + self.counters["join/crm_no_match"]

    @property
    def match_rate(self) -> float | None:
        """The fraction of leads matched in the feeds, or ``None`` if there are no leads."""
        return self.matched / self.leads if self.leads else None

    @property
    def alert(self) -> bool:
        return self.match_rate is not None and self.match_rate < MATCH_RATE_THRESHOLD


def run_daily_load(
    spark: SparkSession, root: str, run_date: date, options: LoadOptions | None = None
) -> RunReport:
    """Run the daily job for one date on the landing zone under ``root``."""
    return _load_from_files(spark, root, [run_date], options or LoadOptions())[0]


def run_backfill(
    spark: SparkSession,
    root: str,
    first: date,
    last: date,
    options: LoadOptions | None = None,
) -> list[RunReport]:
    """Backfill every date from ``first`` through ``last`` that has deliveries or existing output.

    Equivalent to one run per date, but processes all dates in a single pass over the data.
    """
    options = options or LoadOptions()
    outputs = options.outputs(spark, root)
    run_dates = get_backfill_dates(
        LandingZone(spark, root).load_dates(), outputs, first, last
    )
    return _load_from_files(spark, root, run_dates, options)


def get_backfill_dates(
    delivery_dates: Sequence[date], outputs: Outputs, first: date, last: date
) -> list[date]:
    """Return the dates in the range that have deliveries or existing, possibly stale, output."""
    if first > last:
        raise ConfigError(f"the range starts on {first}, after its end on {last}")
    return sorted(
        day for day in {*delivery_dates, *outputs.leads.dates()} if first <= day <= last
    )


def absent_deliveries(
    run_dates: Sequence[date],
    accounts: Collection[str],
    delivered: Container[tuple[str, str, date]],
) -> dict[date, list[str]]:
    """Return the deliveries missing from ``delivered`` as ``feed/account`` strings, keyed by date."""
    expected = sorted(product(FEEDS, set(accounts)))
    missing_by_date = {
        day: [
            f"{feed}/{account}"
            for feed, account in expected
            if (feed, account, day) not in delivered
        ]
        for day in run_dates
    }
    return {day: missing for day, missing in missing_by_date.items() if missing}


def load_complete_dates(
    run_dates: Sequence[date],
    missing_by_date: Mapping[date, Sequence[str]],
    load_fn: Callable[[Sequence[date]], list[RunReport]],
) -> list[RunReport]:
    """Load the fully delivered dates, then raise ``MissingDeliveryError`` if any were skipped."""
    complete_dates = [day for day in run_dates if day not in missing_by_date]
    reports = load_fn(complete_dates) if complete_dates else []
    if missing_by_date:
        raise MissingDeliveryError(missing_by_date)
    return reports


def _load_from_files(
    spark: SparkSession, root: str, run_dates: Sequence[date], options: LoadOptions
) -> list[RunReport]:
    landing_zone = LandingZone(spark, root, multi_line_crm=options.multi_line_crm)
    outputs = options.outputs(spark, root)
    rules = read_rules(spark, options.rules_path or landing_zone.rules_path)
    accounts = read_accounts(spark, options.accounts_path or landing_zone.accounts_path)

    def load_batch(dates: Sequence[date]) -> list[RunReport]:
        with ExecutorCache() as cache:
            crm_rows = landing_zone.crm_rows(options.crm_path, cache)
            sessions = read_sessions(
                landing_zone, accounts, dates, outputs, cache, strict=options.strict
            )
            return load_leads(
                sessions, crm_rows, rules, dates, outputs, options.keep_history
            )

    dates_to_check = run_dates if options.require_deliveries else []
    missing_by_date = absent_deliveries(
        dates_to_check, accounts, landing_zone.deliveries(dates_to_check)
    )
    return load_complete_dates(run_dates, missing_by_date, load_batch)


def load_leads(
    sessions: DataFrame,
    crm_rows: DataFrame,
    rules: LeadRules,
    run_dates: Sequence[date],
    outputs: Outputs,
    keep_history: bool = False,
) -> list[RunReport]:
    """Enrich the leads and write all outputs for ``run_dates``, given their normalized sessions."""
    if not run_dates:
        return []
    sessions = sessions.withColumnRenamed("load_date", "processing_date")
    with ExecutorCache() as cache:
        validated = cache.keep(validate_and_flag_duplicates(crm_rows))
        accepted = to_leads(validated)
        if keep_history:
            leads_per_run = replicate_per_run(accepted, run_dates)
            history = leads_per_run.withColumnRenamed(
                "processing_date", "snapshot_date"
            )
            outputs.lead_history.replace(history, run_dates)

        visits = cache.keep(_aggregate_visits_per_run(sessions, accepted))
        leads = classify_leads(
            deduplicate_leads_by_user(accepted).withColumn("source_system", lit(CRM)),
            rules,
        )
        leads = _attribute_per_run(leads, visits, run_dates, cache)

        records = to_leads_table(sessions).unionByName(to_leads_table(leads))
        outputs.leads.replace(records, run_dates)
        write_dead_letters(validated, run_dates, outputs)
        outputs.counters.replace(
            compute_run_counters(visits, validated, leads, run_dates), run_dates
        )
    return _build_run_reports(outputs, run_dates)


def _aggregate_visits_per_run(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute the first ``touch`` and per-feed row counts for each user and run in a single pass.

    Users ruled out by the Bloom filter on leads are treated as anonymous, so they aggregate to one
    row per task and run. Finding the first touch requires a sort but counting does not, so identical
    touches are pre-aggregated and only distinct ones are sorted, after a shuffle distributes them evenly.
    """
    run_date_col = "processing_date"
    may_match = col("may_match")
    feed_counts = [count_if(col("source_system") == feed).alias(feed) for feed in FEEDS]
    user_key = when(may_match, col(USER_ID_COLUMN)).otherwise("").alias(USER_ID_COLUMN)
    is_candidate_touch = may_match & is_touch()
    touch_cols = [
        when(is_candidate_touch, col(name)).alias(name)
        for name in ("date", "campaign_name")
    ]
    touches = (
        with_bloom_filter_match(sessions, leads, USER_ID_COLUMN)
        .groupBy(user_key, run_date_col, *touch_cols)
        .agg(*feed_counts)
    )
    feed_totals = [F.sum(feed).alias(feed) for feed in FEEDS]
    return touches.groupBy(USER_ID_COLUMN, run_date_col).agg(
        first_touch().alias("touch"), *feed_totals
    )


def _attribute_per_run(
    leads: DataFrame, visits: DataFrame, run_dates: Sequence[date], cache: ExecutorCache
) -> DataFrame:
    """Return one row per lead and run, with that run's first-touch campaign and a ``matched`` flag.

    Leads are joined and cached once, with a map from run date to campaign. They are replicated
    after the join, so a long backfill avoids shuffling them once per date.
    """
    run_date_col = col("processing_date")
    campaign_by_run = col("campaign_by_run")
    map_entries = collect_list(struct(run_date_col, "touch.campaign_name"))
    touches = visits.groupBy(USER_ID_COLUMN).agg(
        map_from_entries(map_entries).alias("campaign_by_run")
    )
    joined = cache.keep(leads.join(touches, USER_ID_COLUMN, "left"))
    is_matched = array_contains(map_keys(campaign_by_run), run_date_col).eqNullSafe(
        True
    )
    return _replicate_in_date_order(joined, run_dates).withColumns(
        {
            "campaign_name": try_element_at(campaign_by_run, run_date_col),
            "matched": is_matched,
        }
    )


def _replicate_in_date_order(rows: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Replicate rows like :func:`replicate_per_run`, but cluster each task's output by date.

    Each task then writes one file at a time, which is much faster than switching files on every row.
    """
    if len(run_dates) == 1:
        return replicate_per_run(rows, run_dates)
    runs = replicate_per_run(
        rows.sparkSession.range(1, numPartitions=1), run_dates
    ).drop("id")
    return runs.hint("shuffle_replicate_nl").crossJoin(rows)


def write_dead_letters(
    validated: DataFrame, run_dates: Sequence[date], outputs: Outputs
) -> None:
    """Overwrite each run's dead-letter partition with the CRM rows rejected during validation."""
    rejected = replicate_per_run(
        to_dead_letters(validated, error_timestamp()), run_dates
    )
    outputs.dead_letters().replace(
        rejected.withColumnRenamed("processing_date", "date"), run_dates
    )


def _build_run_reports(outputs: Outputs, run_dates: Sequence[date]) -> list[RunReport]:
    """Collect and log the stored counters (ten per date), and return one report per run."""
    reports = {day: RunReport(day, {}) for day in run_dates}
    for day, namespace, name, value in sorted(
        outputs.counters.read(run_dates).collect()
    ):
        reports[day].counters[f"{namespace}/{name}"] = value
        logger.info("%s: %s/%s = %d", day, namespace, name, value)
    for report in reports.values():
        if report.alert:
            log_low_match_rate(report.run_date, report.matched, report.leads)
    return list(reports.values())
