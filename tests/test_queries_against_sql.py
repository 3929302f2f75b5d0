"""Compare every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from tickweave.queries import (
    chain,
    feeds,
    streams,
)
from tickweave.queries.catalog import all_queries


@pytest.fixture(scope="class")
def results(request, session, data):
    """Run the class's selected queries concurrently, since a single query would leave most cores idle."""

    def run_query(query):
        return query(session, data).toArrow()

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def session(request, spark):
    isolated_session = spark.newSession()
    for name, value in request.cls.settings.items():
        isolated_session.conf.set(name, value)
    return isolated_session


@pytest.fixture(scope="class")
def data(request):
    return request.getfixturevalue(request.cls.tables)


class TestEmptyTables:
    tables, settings = "empty_data", {}

    @pytest.mark.parametrize("query", all_queries().values(), ids=all_queries())
    def test_returns_no_rows(self, results, query):
        assert results[query].result().num_rows == 0
