"""Compare named queries with their reference SQL on typical, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from barlake.plans.index import get_named_queries
from tests.helpers import NO_BROADCAST_CONF, assert_same_rows, run_sql, settings

QUERIES = get_named_queries()
SQL_DEFINITIONS = {
    name: definition
    for name, query in QUERIES.items()
    if (definition := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def run_selected_queries(request, spark, folder: str) -> dict:
    """Run the selected tests' queries and return their futures by name. Concurrent runs are faster on small tables."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_ordinary(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def check_against_definition(futures: dict, name: str, folder: str) -> int:
    actual = futures[name].result()
    expected = run_sql(SQL_DEFINITIONS[name], folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_typical_tables(on_ordinary, data_dir, name):
    assert check_against_definition(on_ordinary, name, data_dir) > 0


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    on_awkward, awkward_dir, name
):
    assert check_against_definition(on_awkward, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty, empty_dir, name):
    if name in SQL_DEFINITIONS:
        check_against_definition(on_empty, name, empty_dir)
    else:
        assert on_empty[name].result().num_rows == 0
