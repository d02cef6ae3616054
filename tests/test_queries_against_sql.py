"""Check that every deterministic query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyguard.queries.catalog import discover_queries, has_sql, build_reference_sql
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture(scope="module", autouse=True)
def computed_side_by_side(request, result):
    """Precompute the selected queries concurrently, since Spark planning dominates small queries."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        for item in selected_tests:
            pool.submit(
                result, item.callspec.params["name"], item.callspec.params["extract"]
            )


@pytest.mark.parametrize("extract", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in discover_queries() if has_sql(name)])
def test_query_matches_reference_sql(name, extract, result, extracts):
    expected = run_duckdb_sql(extracts[extract], build_reference_sql(name))
    assert_same_rows(result(name, extract), expected)
    assert (
        expected.num_rows or extract == "empty"
    ), "the data does not exercise this query"
