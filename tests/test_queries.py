"""Compare catalog queries with their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterhouse.catalog import all_queries, expected_sql
from tests.comparison import assert_same_rows, connect

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]
# The dashboard renders empty panels even with no input records; test_upkeep compares that output.
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in (*QUERIES_WITH_SQL, "serve_dashboard")
]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case. Cases run concurrently because a single query leaves most cores idle."""

    def run_query(name, kind):
        return QUERIES[name](spark, folders[kind]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["kind"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, kind):
    expected = connect(folders[kind]).sql(expected_sql(QUERIES[name])).to_arrow_table()
    assert_same_rows(results[name, kind].result(), expected)
    assert expected.num_rows or kind == "empty", "two empty results prove nothing"


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
