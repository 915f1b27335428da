"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadloom.catalog import QUERIES, STREAMS
from leadloom.errors import ConfigError, LeadloomError
from leadloom.plans.daily.load import (
    LoadOptions,
    RunReport,
    run_backfill,
    run_daily_load,
)
from leadloom.plans.daily.reports import dead_letters_newest_first, leads_report
from leadloom.plans.ingest.crm import ingest_crm
from leadloom.plans.ingest.sessions import ingest_sessions
from leadloom.plans.upserts.erasure import UserErasure
from leadloom.session import build_session
from leadloom.sinks.outputs import Outputs
from leadloom.sources.config import read_accounts
from leadloom.sources.landing import LandingZone
from leadloom.sources.warehouse import DEFAULT_RUN_DATE, Warehouse
from leadloom.streaming.ingest import CrmUploads, SessionIngest, UploadTriggeredLoad
from leadloom.workspace import remove_work_folders

Handler = Callable[[SparkSession, argparse.Namespace], None]

_OPTION_PARSERS = {int: int, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 on an input or configuration error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    try:
        _run_command(build_session(args.local), args)
    except (LeadloomError, AnalysisException) as error:
        print(f"leadloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    try:
        args.handler(spark, args)
    finally:
        remove_work_folders(spark)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job for one date."""
    _print_reports(
        [run_daily_load(spark, args.root, args.date, _build_load_options(args))]
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the daily job over a date range."""
    _print_reports(
        run_backfill(spark, args.root, args.first, args.last, _build_load_options(args))
    )


def _ingest_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest both feeds into the session table."""
    strict = not args.lenient
    ingest_sessions(
        spark, args.root, args.date, accounts_path=args.accounts_path, strict=strict
    )


def _ingest_crm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the current CRM export into the lead history."""
    ingest_crm(
        spark,
        args.root,
        args.date,
        crm_path=args.crm_path,
        multi_line=args.multi_line_crm,
    )


def _watch_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append feed files to a session table as they land."""
    zone = LandingZone(spark, args.root)
    accounts = read_accounts(spark, args.accounts_path or zone.accounts_path)
    SessionIngest(zone, accounts, f"{args.root}/streams/sessions").run(args.every)


def _watch_crm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate dated CRM uploads as they land."""
    zone = LandingZone(spark, args.root, multi_line_crm=args.multi_line_crm)
    CrmUploads(zone, f"{args.root}/streams/crm-uploads").run(args.every)


def _watch_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job for each completed CRM upload."""
    folder = f"{args.root}/streams/upload-loads"
    UploadTriggeredLoad(spark, args.root, folder, _build_load_options(args)).run(
        args.every
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase users from the sessions, leads, lead history and dead letters."""
    _write_or_show(
        UserErasure(_build_outputs(spark, args)).erase(spark.read.text(args.users)),
        args,
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named streaming job on new files in the warehouse tables."""
    job = STREAMS[args.name](
        Warehouse(spark, args.data_dir, args.inbox_dir), args.folder
    )
    job.run(args.every)
    _write_or_show(job.read(), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the leads for one date, ordered by class and descending score."""
    _write_or_show(leads_report(_build_outputs(spark, args), args.date), args)


def _dead_letters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the dead letters from all runs, newest first."""
    _write_or_show(dead_letters_newest_first(Outputs(spark, args.root)), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the views leads_enriched, dead_letter and run_counters."""
    _build_outputs(spark, args).create_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a warehouse folder."""
    query = QUERIES[args.name]
    _write_or_show(
        query(spark, args.data_dir, **_parse_query_options(query, args.set or [])), args
    )


def _parse_query_options(query: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` settings into query keyword arguments, inferring types from defaults.

    Parameters that default to ``DEFAULT_RUN_DATE`` must be set explicitly.
    """
    _, _, *params = inspect.signature(query).parameters.values()
    parsers = {
        param.name: _OPTION_PARSERS.get(type(param.default), str) for param in params
    }
    try:
        pairs = (setting.split("=", 1) for setting in settings)
        options = {name: parsers[name](value) for name, value in pairs}
    except (KeyError, ValueError) as error:
        usage = (
            ", ".join(f"{param.name}={param.default}" for param in params)
            or "no settings"
        )
        raise ConfigError(
            f"bad setting ({error}); {query.__name__} takes {usage}"
        ) from error
    for param in params:
        if param.default is DEFAULT_RUN_DATE and param.name not in options:
            raise ConfigError(f"{query.__name__} needs --set {param.name}=YYYY-MM-DD")
    return options


def _build_outputs(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    return Outputs(spark, args.root, args.leads_path, args.leads_table)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        rules_path=args.rules_path,
        accounts_path=args.accounts_path,
        crm_path=args.crm_path,
        leads_path=args.leads_path,
        leads_table=args.leads_table,
        strict=not args.lenient,
        require_deliveries=args.require_deliveries,
        multi_line_crm=args.multi_line_crm,
    )


def _print_reports(reports: Sequence[RunReport]) -> None:
    for report in reports:
        run = {
            "date": str(report.run_date),
            "match_rate": report.match_rate,
            "alert": report.alert,
        }
        print(json.dumps({**run, "counters": report.counters}))


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a day written as YYYY-MM-DD"
        ) from error


_DATE_ARG_KWARGS = {"type": _date, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--root": {
        "required": True,
        "help": "folder of the raw files, configuration and outputs",
    },
    "--date": {**_DATE_ARG_KWARGS, "required": True, "help": "the processing date"},
    "--from": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "dest": "first",
        "help": "first date of the range",
    },
    "--to": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "dest": "last",
        "help": "last date of the range",
    },
    "--rules-path": {"help": "default: ROOT/config/lead_classification_rules.json"},
    "--accounts-path": {"help": "default: ROOT/config/accounts.json"},
    "--crm-path": {"help": "file, folder or pattern; default: ROOT/crm/files/data.csv"},
    "--leads-path": {"help": "default: ROOT/tables/leads_enriched"},
    "--leads-table": {
        "help": "name of a catalog table to use in place of --leads-path"
    },
    "--lenient": {
        "action": "store_true",
        "help": "quarantine unusable GA4 lines and go on",
    },
    "--require-deliveries": {
        "action": "store_true",
        "help": "stop a date that lacks a delivery",
    },
    "--multi-line-crm": {
        "action": "store_true",
        "help": "quoted CRM cells may hold line breaks",
    },
    "--users": {
        "required": True,
        "help": "text file or folder with one user id per line",
    },
    "--every": {
        "help": "keep polling, such as '5 minutes'; default: stop once caught up"
    },
    "--data-dir": {"required": True, "help": "folder of the warehouse tables"},
    "--inbox-dir": {
        "help": "folder of the tables that new files land in; default: DATA_DIR"
    },
    "--folder": {
        "required": True,
        "help": "where the job keeps its results and its progress",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "an option of the query",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print when there is no --output",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadloom")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Handler, *options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    leads_opts = ("--leads-path", "--leads-table")
    flags = ("--lenient", "--require-deliveries", "--multi-line-crm")
    load_opts = ("--rules-path", "--accounts-path", *leads_opts, *flags)
    output_opts = ("--output", "--rows")
    add_command("daily", _daily, "--root", "--date", "--crm-path", *load_opts)
    add_command(
        "backfill", _backfill, "--root", "--from", "--to", "--crm-path", *load_opts
    )
    sessions_parser = add_command(
        "ingest-sessions", _ingest_sessions, "--root", "--accounts-path", "--lenient"
    )
    sessions_parser.add_argument(
        "--date",
        **_DATE_ARG_KWARGS,
        action="append",
        help="may be repeated; default: all",
    )
    add_command(
        "ingest-crm", _ingest_crm, "--root", "--date", "--crm-path", "--multi-line-crm"
    )
    add_command(
        "watch-sessions", _watch_sessions, "--root", "--accounts-path", "--every"
    )
    add_command("watch-crm", _watch_crm, "--root", "--multi-line-crm", "--every")
    add_command(
        "watch-uploads", _watch_uploads, "--root", *load_opts, "--every"
    ).set_defaults(crm_path=None)
    add_command("erase", _erase, "--root", "--users", *leads_opts, *output_opts)
    add_command("report", _report, "--root", "--date", *leads_opts, *output_opts)
    add_command("dead-letters", _dead_letters, "--root", *output_opts)
    add_command("sql", _sql, "--root", *leads_opts, *output_opts).add_argument(
        "statement"
    )

    _add_catalog_argument(
        QUERIES, add_command("query", _query, "--data-dir", "--set", *output_opts)
    )
    stream_opts = ("--data-dir", "--inbox-dir", "--folder", "--every")
    _add_catalog_argument(
        STREAMS, add_command("watch", _watch, *stream_opts, *output_opts)
    )
    return parser


def _add_catalog_argument(
    catalog: Mapping[str, Callable], command: argparse.ArgumentParser
) -> None:
    """Add a ``name`` argument that selects a catalog entry, and list the entries in the help."""
    command.add_argument("name", choices=sorted(catalog), metavar="NAME")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"  {name}: {catalog[name].__doc__.splitlines()[0]}" for name in sorted(catalog)
    )
    command.epilog = "\n".join(["names:", *summaries])
