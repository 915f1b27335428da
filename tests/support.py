"""Test data builders and helpers for comparing output with independently computed results."""

import itertools
import json
import math
import re
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.plans.statements import with_shared_ctes
from leadloom.rules import LeadRules
from leadloom.schemas import (
    ADOBE_RECORD_SCHEMA,
    CRM_COLUMNS,
    SESSION_SCHEMA,
    WAREHOUSE_TABLES,
)

# Warehouse fixtures used to compare queries with their reference SQL.
WAREHOUSE_FIXTURES = ("small_dir", "awkward_dir", "empty_dir")

RULES = LeadRules(
    converted_statuses=("won", "renewed"),
    qualified_statuses=("demo", "quote"),
    nurturing_statuses=("opened", "quote"),
    qualified_lead_score_threshold=70,
)


def name_of(function):
    return function.__name__


def day(day_number):
    """Return the given day of March 2025; out-of-range numbers roll over into other months."""
    return date(2025, 3, 1) + timedelta(day_number - 1)


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples or dicts; ``schema`` is a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate(spark, function, texts):
    """Apply a column function to each string and return the results in input order."""
    df = make_df(spark, list(enumerate(texts)), "n int, text string").repartition(2)
    return [value for _, value in sorted(df.select("n", function("text")).collect())]


def make_crm_row(
    line_id, user="u1", crm_id=None, status="new", score="10", **overrides
):
    id_fields = {
        "analytics_user_id": user,
        "crm_id": f"L{line_id}" if crm_id is None else crm_id,
    }
    lead_fields = {"status": status, "date": "2025-03-20", "lead_score": score}
    return {"line_id": line_id, **id_fields, **lead_fields, **overrides}


def make_crm_df(spark, *rows, table="crm_leads"):
    return make_df(spark, rows, WAREHOUSE_TABLES[table])


def session(user, visit_day, campaign=None, loaded=None, **overrides):
    """Build a normalized session row; ``visit_day`` and ``loaded`` are passed to :func:`day`."""
    return {
        "source_system": "ga4",
        "folder_account": "north",
        "load_date": day(visit_day + 1 if loaded is None else loaded),
        "analytics_user_id": user,
        "date": str(day(visit_day)),
        "day": day(visit_day),
        "campaign_name": campaign,
        "sessions": 1,
        **overrides,
    }


def make_session_df(spark, *rows):
    return make_df(spark, rows, SESSION_SCHEMA)


def make_ga4_record(user, visit_date="2025-03-30", campaign=None, **overrides):
    return {
        "property_id": "p1",
        "property_name": "Shop",
        "date": visit_date,
        "custom_dimension_user_id": user,
        "source_medium": "search / paid",
        "campaign_name": campaign,
        "sessions": 1,
        **overrides,
    }


def make_adobe_record(user, visit_date="Mar 30, 2025", campaign=None, **overrides):
    return {
        "report_suite_id": "r1",
        "account_name": "Group",
        "date": visit_date,
        "custom_user_id": user,
        "marketing_channel": "Banners",
        "campaign": campaign,
        "visits": 2,
        **overrides,
    }


def write_warehouse(folder, **tables):
    """Write all warehouse tables. Omitted tables are empty; ``lead_rules`` gets one version."""
    tables.setdefault(
        "lead_rules", [{"rules_version": 1, "valid_from": day(1), **asdict(RULES)}]
    )
    for name, schema in WAREHOUSE_TABLES.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


class LandingZoneWriter:
    """Writes raw files to a landing zone in each vendor's format and directory layout."""

    def __init__(self, folder, accounts=("north",), rules=RULES):
        self.path, self.root = Path(folder), str(folder)
        self.write("config/accounts.json", json.dumps({"account_ids": list(accounts)}))
        self.rules(rules)

    def write(self, name, text):
        self._new_file(name).write_bytes(text.encode())
        return str(self.path / name)

    def rules(self, rules, name="config/lead_classification_rules.json"):
        return self.write(name, json.dumps(asdict(rules), indent=2))

    def ga4(self, loaded, records, account="north", name="part.json"):
        lines = [
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        ]
        partition_dir = f"raw/ga4/sessions/account_id={account}/date={loaded}"
        self.write(f"{partition_dir}/{name}", "".join(f"{line}\n" for line in lines))

    def adobe(self, loaded, records, account="north", name="part.parquet", without=()):
        table = make_arrow_table(records, ADOBE_RECORD_SCHEMA).drop_columns(
            list(without)
        )
        partition_dir = f"raw/adobe/sessions/account_id={account}/date={loaded}"
        pq.write_table(table, self._new_file(f"{partition_dir}/{name}"))

    def crm(self, lines, name="crm/files/data.csv"):
        return self.write(
            name, "".join(f"{line}\n" for line in [",".join(CRM_COLUMNS), *lines])
        )

    def _new_file(self, name):
        (self.path / name).parent.mkdir(parents=True, exist_ok=True)
        return self.path / name


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    prior_executions, plans = iter_executions(), []
    last_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    yield plans
    newest_first = iter_executions()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        plans.insert(0, execution.physicalPlanDescription())


def get_write_input_nodes(plans, folder):
    """Return the name of the ``WriteFiles`` child node for each write to ``folder``."""
    write_plans = [
        plan for plan in plans if re.search(rf"Arguments: file:\S*{folder},", plan)
    ]
    return [re.search(r"WriteFiles \(\d+\)\W+(\w+)", plan)[1] for plan in write_plans]


@contextmanager
def stopping_at(owner, name, call=1, seen_as=InterruptedError):
    """Inject a failure at the given call of a function or method, and expect ``seen_as``."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(seen_as):
        patch.setattr(owner, name, fail_on_nth_call)
        yield


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def read_files_under(folder):
    """Return the contents of every file under ``folder``, for checking that nothing has changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def select(data_dir, sql):
    """Run a SELECT statement in DuckDB and return its rows. It may reference the shared CTEs."""
    return connect_duckdb(data_dir).execute(with_shared_ctes(sql)).fetchall()


def _order(row):
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def rows_of(df, *columns):
    """Collect rows as tuples in a deterministic order, optionally selecting ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_order)


def assert_same_rows(df, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = rows_of(df)
    expected_rows = sorted(map(tuple, expected), key=_order)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and expected_value is not None:
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def assert_matches_sql(df, data_dir, reference_sql):
    cursor = connect_duckdb(data_dir).execute(reference_sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df, cursor.fetchall())
