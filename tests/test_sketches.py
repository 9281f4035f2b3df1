"""Compare sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from orderloom.analytics import sketches
from orderloom.operators.selection import Selection
from orderloom.queries import analytics
from orderloom.queries.dashboard_sql import LINES_CTE
from tests.comparison import connect
from tests.samples import make_df


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_exact_values(data_dir: str, sql: str) -> dict:
    """Run the reference query and return its rows keyed by the first two columns."""
    with connect(data_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}


def collect_estimates(df) -> dict:
    return {row[:2]: row[2:] for row in df.collect()}


def test_distinct_buyers(spark, data_dir):
    exact = fetch_exact_values(
        data_dir,
        """SELECT selection_id, region, count(*), count(DISTINCT customer_id)
           FROM saved_selections JOIN wh_orders ON order_date BETWEEN start_date AND end_date GROUP BY ALL""",
    )
    estimates = collect_estimates(analytics.approx_distinct_buyers(spark, data_dir))
    assert estimates == {
        key: (order_count, pytest.approx(buyer_count, rel=0.05, abs=2))
        for key, (order_count, buyer_count) in exact.items()
    }


def test_order_value_quantiles(spark, data_dir):
    sorted_totals_sql = "SELECT year(order_date), segment, list_sort(list(sales_total)) FROM wh_orders GROUP BY ALL"
    exact = fetch_exact_values(data_dir, sorted_totals_sql)
    estimates = collect_estimates(
        analytics.approx_order_value_quantiles(spark, data_dir)
    )
    assert estimates.keys() == exact.keys()
    for key, (order_count, *quantiles) in estimates.items():
        (totals,), rank_tolerance = exact[key], 0.001 * order_count + 1
        assert order_count == len(totals)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            assert (
                bisect_left(totals, value) + 1 - rank_tolerance
                <= probability * order_count
                <= bisect_right(totals, value) + rank_tolerance
            )


@pytest.mark.parametrize(
    "first, step", [("1e15", "1e15"), ("98765432109876543210", "0.0001")]
)
def test_quantiles_of_large_totals_are_exact_input_values(spark, first, step):
    totals = [Decimal(first) + index * Decimal(step) for index in range(200)]
    orders_df = make_df(
        spark,
        "order_date date, segment string, sales_total decimal(24,4)",
        [(date.min, "", t) for t in totals],
    )
    assert sketches.estimate_order_value_quantiles(orders_df).collect() == [
        (1, "", 200, totals[99], totals[179], totals[197])
    ]


def test_frequent_products(spark, data_dir):
    exact = dict(
        fetch_exact_values(
            data_dir, "SELECT product_id, count(*) FROM wh_order_items GROUP BY ALL"
        ).keys()
    )
    line_count = sum(exact.values())
    estimates = analytics.approx_frequent_products(spark, data_dir).collect()
    assert {
        product for product, count in exact.items() if count >= 0.005 * line_count
    } <= {row.product_id for row in estimates}
    for product, count, total_lines in estimates:
        assert total_lines == line_count and exact[product] >= 0.0025 * line_count
        assert abs(count - exact[product]) <= math.ceil(0.0025 * line_count)


def test_buyer_overlap(spark, data_dir):
    exact = fetch_exact_values(
        data_dir,
        f"""WITH {LINES_CTE}, buyers AS (SELECT sub_category, list(DISTINCT customer_id) AS ids FROM lines GROUP BY ALL)
            SELECT a.sub_category, b.sub_category, list_unique(a.ids || b.ids), len(list_intersect(a.ids, b.ids))
            FROM buyers a JOIN buyers b ON a.sub_category < b.sub_category""",
    )
    estimates = collect_estimates(analytics.approx_buyer_overlap(spark, data_dir))
    assert estimates == {
        pair: pytest.approx(counts, abs=max(2, 0.05 * counts[0]))
        for pair, counts in exact.items()
    }


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(0, 300_000, 1, 6).selectExpr(
        "string(id % 200000) AS customer_id",
        "IF(id < 150000, 'a', 'b') AS sub_category",
        "CASE WHEN id % 190 = 0 THEN 'frequent' WHEN id % 410 = 1 THEN 'rare' ELSE string(id) END AS product_id",
        "date_add(DATE'2024-01-01', int(id % 7)) AS order_date",
        "'Coastal' AS region",
        "'Household' AS segment",
        "CAST(10000000000000.0001 + id * 7 % 300000 AS decimal(24,4)) AS sales_total",
    )
    buyers_df = sketches.estimate_distinct_buyers(
        sketches.daily_buyer_sketches(df), Selection().as_saved(spark)
    )
    assert buyers_df.first().customers == pytest.approx(200_000, rel=0.05)
    assert sketches.estimate_buyer_overlap(df).first()[2:] == pytest.approx(
        (200_000, 100_000), abs=10_000
    )
    assert sketches.estimate_frequent_products(df).collect() == [
        ("frequent", pytest.approx(1579, abs=750), 300_000)
    ]
    ranks = [
        value - Decimal("10000000000000.0001")
        for value in sketches.estimate_order_value_quantiles(df).first()[3:]
    ]
    assert all(rank == int(rank) for rank in ranks)
    assert list(map(int, ranks)) == pytest.approx([150_000, 270_000, 297_000], abs=300)
