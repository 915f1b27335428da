"""Ingest web analytics feeds from the landing zone as normalized session rows."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from leadloom.bounded import distinct_dates
from leadloom.errors import InvalidInputError
from leadloom.operators.sessions import decode_ga4_lines, normalize_adobe, normalize_ga4
from leadloom.schemas import LONG
from leadloom.sinks.outputs import Outputs
from leadloom.sources.config import read_accounts
from leadloom.sources.landing import LandingZone
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import (
    Scratch,
    materialize,
    scratch_folder,
    new_work_folder_path,
)

logger = logging.getLogger(__name__)


def ingest_sessions(
    spark: SparkSession,
    root: str,
    load_dates: Collection[date] | None = None,
    *,
    accounts_path: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Load the configured accounts' GA4 and Adobe rows into the session table and return them.

    ``load_dates`` defaults to all available dates. A rerun overwrites the dates it reads.
    """
    landing_zone = LandingZone(spark, root)
    outputs = Outputs(spark, root)
    accounts = read_accounts(spark, accounts_path or landing_zone.accounts_path)
    load_dates = landing_zone.load_dates() if load_dates is None else load_dates
    with scratch_folder(spark) as scratch:
        sessions = read_sessions(
            landing_zone, accounts, load_dates, outputs, scratch, strict=strict
        )
        outputs.sessions.replace(sessions, load_dates)
    return outputs.sessions.read(load_dates)


def read_sessions(
    landing_zone: LandingZone,
    accounts: Collection[str],
    load_dates: Collection[date],
    outputs: Outputs,
    scratch: Scratch,
    *,
    strict: bool,
) -> DataFrame:
    """Read and normalize the GA4 and Adobe feeds, scanning each feed once for all accounts.

    In ``strict`` mode, an invalid GA4 line fails the run before any output is modified. Otherwise,
    invalid lines are quarantined with a warning. JSON is parsed once and materialized in ``scratch``.
    """
    is_invalid = col("reason").isNotNull()
    decoded = decode_ga4_lines(landing_zone.ga4_lines(accounts, load_dates))
    decoded = materialize(
        decoded.withColumn("line", when(is_invalid, col("line"))), scratch
    )

    invalid_lines = decoded.filter(is_invalid)
    quarantine = outputs.ga4_quarantine()
    error_message = _describe_invalid_lines(invalid_lines)
    if not error_message:
        quarantine.clear(load_dates)
    elif strict:
        raise InvalidInputError(error_message)
    else:
        quarantine.replace(invalid_lines, load_dates)
        logger.warning("%s; they are kept in %s", error_message, quarantine.path)

    adobe_sessions = normalize_adobe(landing_zone.adobe_rows(accounts, load_dates))
    return normalize_ga4(decoded.filter(~is_invalid)).unionByName(adobe_sessions)


def _describe_invalid_lines(invalid_lines: DataFrame) -> str | None:
    error_details = struct("load_date", "folder_account", "reason")
    count, example = invalid_lines.agg(F.count("*"), F.min(error_details)).first()
    if not count:
        return None
    partition_path = f"account_id={example.folder_account}/date={example.load_date}"
    return f"found {count} unusable GA4 line(s), such as {example.reason} in {partition_path}"


def ga4_lines_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the GA4 lines that would fail a run in strict mode."""
    lines = Warehouse(spark, data_dir).table("ga4_lines")
    outputs = Outputs(spark, new_work_folder_path(spark, "preflight"))
    quarantine = outputs.ga4_quarantine(line_id=LONG)
    invalid_lines = decode_ga4_lines(lines).filter(col("reason").isNotNull())
    quarantine.replace(invalid_lines, distinct_dates(lines, "load_date"))
    return quarantine.read().drop("line")
