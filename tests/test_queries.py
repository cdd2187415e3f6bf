"""Run each catalog query on sample, edge-case and empty data, comparing to any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyward.queries.catalog import QUERIES, SQL
from tests.helpers import get_query_plan
from tests.sql_check import assert_matches_sql

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
QUERY_CASES = [
    (folder, name)
    for folder in ("sample_dir", "odd_dir", "empty_dir")
    for name in QUERIES
]


def check_query(spark, data_dir, name):
    result_df = QUERIES[name](spark.newSession(), data_dir)
    plan = get_query_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if name in SQL:
        assert_matches_sql(result_df, SQL[name], data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case, run concurrently as each uses one core on small data."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (folder, name): pool.submit(
            check_query, spark, request.getfixturevalue(folder), name
        )
        for folder, name in (item.callspec.params.values() for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), QUERY_CASES)
def test_query(outcomes, folder, name):
    outcomes[folder, name].result()
