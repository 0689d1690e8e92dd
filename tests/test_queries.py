"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from campaignlake.cli import discover_queries
from campaignlake.sql import get_query_sql
from tests.comparison import assert_same_rows, collect_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := get_query_sql(query))
}


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def folder(request) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since Spark job scheduling overhead dominates their runtime."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, folder)), QUERIES[name]
            )
            for name in STATEMENTS
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, folder, results):
    assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], folder))
