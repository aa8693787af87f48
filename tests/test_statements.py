"""Verify that each query returns exactly the same result as its reference DuckDB statement, if it has one."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_statement, collect_rows
from wardlens.catalog import QUERIES
from wardlens.statements import duckdb_statements

STATEMENTS = duckdb_statements()


def test_every_statement_has_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.fixture(scope="module", params=["small", "odd", "empty"])
def comparisons(spark, request) -> dict[str, Future]:
    """Run the selected tests' comparisons on one dataset, in parallel because each uses only one core."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_statement(
            QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir
        )

    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_statement(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_query_without_statement_handles_empty_tables(spark, empty, name):
    assert collect_rows(QUERIES[name](spark, empty)) == []
