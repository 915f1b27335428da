import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from leadloom.plans.statements import get_query_sql
from leadloom.session import build_session
from leadloom.workspace import remove_work_folders
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, write_warehouse

# Test inputs are too small to justify the overhead of the JVM's optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    remove_work_folders(session)


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures that compare each selected ``query`` with its reference SQL on ``tables``.

    Running them concurrently is much faster and checks that jobs do not interfere with each other.
    """

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, get_query_sql(query))

    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
