"""Boundary value tests for the analytics queries."""

from datetime import date, timedelta
from decimal import Decimal

from orderloom.analytics import customers, products, trends
from orderloom.operators import dashboard, marts, quality
from orderloom.operators.selection import Selection
from orderloom.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, StarSchema
from tests.samples import make_df

FIRST_DAY = date(2024, 1, 1)


def orders(spark, *rows):
    """Build an orders DataFrame from (day offset, customer ID, sales) tuples."""
    return make_df(
        spark,
        ORDERS,
        [
            {
                "order_id": str(index),
                "order_date": FIRST_DAY + timedelta(days=day_offset),
                "customer_id": customer_id,
                "region": "Coastal",
                "sales_total": Decimal(sales),
                "profit_total": Decimal(0),
            }
            for index, (day_offset, customer_id, sales) in enumerate(rows)
        ],
    )


def items(spark, *rows):
    """Build a line items DataFrame from (order ID, product ID, sales, profit) tuples."""
    lines = [
        (n, *ids, Decimal(sales), 1, Decimal(0), Decimal(profit))
        for n, (*ids, sales, profit) in enumerate(rows)
    ]
    return make_df(spark, ITEMS, lines)


def test_rfm_scores_skip_values_after_large_tie(spark):
    orders_df = orders(spark, *((0, name, "10") for name in "abcdee"))
    scores = customers.rfm_scores(orders_df.select("customer_id").distinct(), orders_df)
    actual = {row.customer_id: row[-3:] for row in scores.collect()}
    assert actual == {**dict.fromkeys("abcd", (1, 1, 1)), "e": (1, 5, 5)}


def test_abc_thresholds_are_exclusive(spark):
    items_df = items(
        spark,
        ("O", "a", "80", "0"),
        ("O", "b", "15", "0"),
        ("O", "c", "5", "0"),
        ("O", "unknown", "9", "0"),
    )
    classes = products.abc_classes(
        items_df, make_df(spark, PRODUCTS, [(name,) for name in "abcd"])
    )
    assert [row.abc_class for row in classes.orderBy("position").collect()] == list(
        "ABCC"
    )


def test_revenue_alerts_use_exclusive_thresholds_and_include_days_without_orders(spark):
    baseline = [(day, "a", "10") for day in range(5)]
    next_week = [
        (7, "a", "20"),
        (8, "a", "20.0001"),
        (10, "a", "5"),
        (11, "a", "4.9999"),
    ]
    alerts = trends.daily_revenue_alerts(
        orders(spark, *baseline, *next_week), weeks=1
    ).collect()
    assert {(row.order_date - FIRST_DAY).days: row.alert for row in alerts} == {
        8: "spike",
        9: "drop",
        11: "drop",
    }


def test_customer_is_active_for_exactly_the_rolling_window(spark):
    orders_df = orders(
        spark, (0, "a", "1"), (29, "b", "1"), (30, "c", "1"), (59, "b", "1")
    )
    daily_counts = (
        customers.rolling_active_customers(orders_df).orderBy("order_date").collect()
    )
    assert [row[1:] for row in daily_counts] == [
        (1, 1, 1, 1),
        (1, 1, 2, 2),
        (1, 1, 2, 3),
        (0, 1, 2, 3),
    ]


def test_average_order_value_rounds_half_away_from_zero(spark):
    daily_df = marts.daily_sales(
        orders(
            spark, (0, "a", "0.0001"), (0, "a", "0"), (1, "a", "-0.0001"), (1, "a", "0")
        )
    )
    assert [row.avg_order_value for row in sorted(daily_df.collect())] == [
        Decimal("0.0001"),
        Decimal("-0.0001"),
    ]


def test_best_day_breaks_ties_by_earliest_date(spark):
    assert (
        marts.best_day(
            marts.daily_sales(orders(spark, (3, "a", "5"), (0, "a", "5")))
        ).first()[0]
        == FIRST_DAY
    )


def test_order_total_check_tolerates_exactly_one_cent(spark):
    orders_df = orders(spark, (0, "a", "10.01"), (0, "a", "10.0101"), (0, "a", "0"))
    items_df = items(spark, ("0", "P", "10", "0"), ("1", "P", "10", "0"))
    assert [
        row.order_id
        for row in quality.order_total_mismatches(orders_df, items_df).collect()
    ] == ["1"]


def test_reduced_loss_is_reported_as_negative_change(spark):
    star = StarSchema(
        make_df(spark, CUSTOMERS, [("a",)]),
        make_df(spark, PRODUCTS, [("P",)]),
        orders(spark, (0, "a", "0"), (1, "a", "0")),
        items(spark, ("0", "P", "0", "-100"), ("1", "P", "10", "-50")),
    )
    second_day = FIRST_DAY + timedelta(days=1)
    changes = dashboard.kpi_period_change(
        star, Selection(second_day, second_day).as_saved(spark)
    )
    actual = {row.metric: row[2:] for row in changes.collect()}
    assert (actual["profit"], actual["revenue"]) == ((-50, -100, -50), (10, 0, None))
