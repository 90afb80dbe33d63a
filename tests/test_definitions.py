"""Compare each query with its brute-force reference SQL definition, where one exists."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from clustercost.definitions import load_definition, has_definition
from clustercost.registry import get_all_queries
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = get_all_queries()
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def check(spark, name: str, data_dir: str, may_be_empty: bool) -> None:
    result = QUERIES[name](spark, data_dir)
    assert not re.findall(UNSCALABLE_OPERATORS, get_physical_plan(result))
    assert_matches_sql(result, load_definition(name), data_dir, may_be_empty)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected checks in a thread pool, since planning dominates small query runtime."""
    pool, futures = ThreadPoolExecutor(5), {}
    for test in request.session.items:
        if test.module is request.module:
            data, name = (
                test.callspec.params[argument] for argument in ("data", "name")
            )
            data_dir = request.getfixturevalue(data)
            futures[data, name] = pool.submit(
                check, spark, name, data_dir, data == "empty_data"
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
@pytest.mark.parametrize("data", ["awkward_data", "medium_data", "empty_data"])
def test_query_matches_reference_sql(checks, data, name):
    checks[data, name].result()
