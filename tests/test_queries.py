"""Check that each named query with a reference SQL statement returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from menumood.plans.catalog import get_named_queries
from menumood.plans.sql import load_statements
from tests.support import assert_same_table, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query. The queries are small, so they run concurrently."""
    queries = get_named_queries()
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda name=name: queries[name](spark, data_dir).toArrow())
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, data_dir, results):
    assert_same_table(results[name].result(), run_sql(STATEMENTS[name], data_dir))
