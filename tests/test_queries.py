"""Tests that compare queries with their reference SQL on sample and edge-case data, and check empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from daybreak.queries import all_queries
from tests.comparison import assert_same_rows, run_sql, to_arrow

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected queries, keyed by query name and data directory fixture.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_query(name: str, data_dir: str):
        return to_arrow(QUERIES[name](spark, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(SQL_BY_QUERY[name], request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
