"""Check that every query with reference SQL returns the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from faunalake.catalog import find_queries
from faunalake.crosscheck import has_sql, load_sql
from tests.support import assert_matches_sql

QUERIES = find_queries()
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since Spark job latency dominates on small data."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(request, results, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(results[name, folder].result(), data_dir, load_sql(name))


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, folder
):
    assert results[name, folder].result().num_rows == 0
