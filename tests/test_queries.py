"""Tests that every query with an exact result matches its reference SQL."""

from importlib import import_module

import pytest

from orderloom.queries.catalog import all_queries
from tests.comparison import assert_matches_sql

# Pair each query with its reference SQL: the constant of the same name in the sibling ``_sql`` module.
QUERIES_WITH_REFERENCE_SQL = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
# Together, these queries cover every type of salted join and bucketed window.
QUERIES_WITH_SIZE_DEPENDENT_PLANS = [
    *(
        "load_with_quarantine",
        "revenue_reconciliation",
        "dimension_breakdowns",
        "restate_order_totals",
    ),
    *(
        "staged_order_diff",
        "feed_lateness_audit",
        "product_abc_classes",
        "customer_rfm_scores",
    ),
]


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query, sql = QUERIES_WITH_REFERENCE_SQL[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(spark, small_data, name):
    _assert_query_matches_sql(spark, name, small_data)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_edge_case_data(spark, odd_data, name):
    _assert_query_matches_sql(spark, name, odd_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SIZE_DEPENDENT_PLANS)
def test_query_matches_sql_with_large_table_plans(spark, odd_data, as_if_large, name):
    _assert_query_matches_sql(spark, name, odd_data)
