"""Test that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from marketloom.registry import discover_queries
from marketloom.sql_definitions import list_definitions
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definitions()]
ORDERED_QUERIES = {
    "category_weekly_gmv",
    "cohort_matrix",
    "cohort_retention",
    "funnel_monthly",
    "funnel_stages",
    "pareto_shares",
    "rfm_segment_counts",
    "rfm_summary",
    "rfm_users_preview",
    "top_categories",
    "top_category_trend",
    "top_customers",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, odd, empty):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""
    folders = {"sample": sample, "odd": odd, "empty": empty}

    def compare(name: str, tables: str) -> None:
        result = QUERIES[name](spark, folders[tables])
        assert_matches_sql(
            result, name, folders[tables], ordered=name in ORDERED_QUERIES
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(
            inheritable_thread_target(spark)(compare), **item.callspec.params
        )
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.name].result()
