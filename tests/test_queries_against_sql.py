"""Test each query that has a `*_SQL` statement against DuckDB's result for that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from staylens.cli import available_queries
from tests.compare import assert_matches_sql

QUERIES = available_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
ORDERED_QUERIES = {
    "avg_price_by_neighbourhood",
    "avg_price_by_group",
    "top_priced_listings",
    "top_popular_listings",
    "sort_by_aggregate",
    "sort_multi_key",
}


@pytest.fixture(scope="module")
def results(request, spark, odd_data):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query: query(spark, odd_data).toArrow(), QUERIES[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, results, odd_data):
    result = results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(
        result, STATEMENTS[name], odd_data, ordered=name in ORDERED_QUERIES
    )
