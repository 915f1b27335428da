"""Tests that every query with reference SQL exactly matches DuckDB's result for that SQL."""

import pytest

from leadloom.catalog import QUERIES
from leadloom.plans.statements import get_query_sql
from tests.support import WAREHOUSE_FIXTURES, name_of

QUERIES_WITH_SQL = [query for query in QUERIES.values() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [
    query for query in QUERIES.values() if query not in QUERIES_WITH_SQL
]


@pytest.mark.parametrize("tables", WAREHOUSE_FIXTURES)
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=name_of)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=name_of)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
