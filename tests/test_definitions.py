"""Check that each query with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, connect_duckdb, collect_rows
from trastienda.catalog import all_queries
from trastienda.definitions import list_definitions, sql_definition

QUERIES = {
    name: query for name, query in all_queries().items() if name in list_definitions()
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield a future per selected query. Queries run concurrently because each mostly waits on data this small."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, odd_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def columns(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(results, odd_dir, name):
    expected = connect_duckdb(odd_dir).sql(sql_definition(name)).to_arrow_table()
    actual = results[name].result()
    assert expected.num_rows > 0
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, collect_rows(expected))
