from concurrent.futures import ThreadPoolExecutor

import pytest

from tastegraph.session import settings
from tastegraph.sources.scratch import scratch_scope
from tests.awkward_tables import write_tables
from tests.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_DATASET,
    get_data_dir,
    build_local_session,
    get_physical_plan,
)

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "large"])
def either_way(spark, request):
    """Run a test with both the default and the large-scale Spark configuration."""
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    edge_case_dir = write_tables(spark, tmp_path_factory.mktemp(EDGE_CASE_DATASET))
    return lambda tables: (
        edge_case_dir if tables == EDGE_CASE_DATASET else get_data_dir(tables)
    )


@pytest.fixture
def folder(folder_of, tables):
    """Return the directory of the dataset named by ``tables``."""
    return folder_of(tables)


@pytest.fixture(scope="module")
def running_queries(spark, folder_of, request):
    """Run a module's queries concurrently, each in its own Spark session.

    The queries are small, so running them sequentially would leave most cores idle.
    The edge-case dataset uses the large-scale configuration.
    """

    def run_query(query, tables):
        session = spark.newSession()
        with settings(
            session, LARGE_SCALE_CONF if tables == EDGE_CASE_DATASET else {}
        ), scratch_scope(session):
            result_df = query(session, folder_of(tables))
            return result_df.toArrow(), get_physical_plan(result_df)

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, tables):
    """Return the result of ``query`` on ``tables`` after checking its plan for forbidden operators."""
    arrow_table, plan = running_queries[query, tables].result()
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
    return arrow_table
