"""Check that every query with reference SQL exactly matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chainsift.plans import discovery, discovery_sql
from chainsift.plans.catalog import queries, get_sql_statements
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""

    def assert_query_matches_sql(name: str) -> None:
        assert_same_rows(
            queries()[name](spark, data), run_sql(get_sql_statements()[name], data)
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(assert_query_matches_sql, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_sql_statements())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_discovered_messages_match_reference_sql(spark, data):
    messages_df = discovery.discover_contracts(spark, data).drop("timestamp")
    assert_same_rows(messages_df, run_sql(discovery_sql.NEWEST_CONTRACT_MESSAGES, data))
