"""Test queries on a synthetic four-order warehouse against hand-calculated results.

===== ========== ======== ============ =========================================
order placed     customer delivered to lines
===== ========== ======== ============ =========================================
A     2023-01-31 ann      Elm, North   pan 10 (2 units), pen 10 (1 unit)
B     2023-02-01 bob      Oak, South   pan 20 (2 units)
C     2024-02-01 ann      Ash, South   pan 18 (3 units), unknown product 5
D     2024-02-01 unknown  Elm, North   pen 7 (1 unit), but a recorded total of 9
===== ========== ======== ============ =========================================

One additional orphan line has sales of 3 and no matching order. Every line has a profit of 1.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.queries import analytics, dashboard, quality
from tests.comparison import assert_same_rows
from tests.samples import make_raw_line, write_tables

JAN_31 = date(2023, 1, 31)
FEB_1 = date(2023, 2, 1)
NEXT_FEB_1 = date(2024, 2, 1)
CUSTOMER_ATTRIBUTES = {
    "segment": "Home",
    "country": "Orland",
    "city": "Elm",
    "state": "North",
    "postal_code": "1",
    "region": "Coast",
}


def order(order_id, order_date, customer_id, sales, item_count, lead=0, **overrides):
    totals = {
        "item_count": item_count,
        "sales_total": Decimal(sales),
        "profit_total": Decimal(item_count),
    }
    dates = {"order_date": order_date, "ship_date": order_date + timedelta(days=lead)}
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "ship_mode": "Road",
        **dates,
        **CUSTOMER_ATTRIBUTES,
        **overrides,
        **totals,
    }


def item(item_id, order_id, product_id, sales, quantity=1, discount="0"):
    amounts = {
        "sales_amount": Decimal(sales),
        "discount": Decimal(discount),
        "profit": Decimal(1),
    }
    return {
        "item_id": item_id,
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        **amounts,
    }


def product(product_id, category):
    return {
        "product_id": product_id,
        "product_name": product_id,
        "category": category,
        "sub_category": f"{product_id}s",
    }


def make_selection(selection_id, start, end, **filters):
    default_filters = dict.fromkeys(
        ("cities", "categories", "segments", "regions", "ship_modes"), []
    )
    dates = {"start_date": start, "end_date": end}
    return {
        "selection_id": selection_id,
        **dates,
        **default_filters,
        **filters,
        "top_n": 1,
        "compare_previous": True,
    }


def make_change(change_id, event_hour, **delay):
    changed_at = datetime(2025, 1, 1, event_hour)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(**delay),
    }
    return {"change_id": change_id, **timestamps, "change_type": "delete", "item_id": 1}


ORDERS = [
    order("A", JAN_31, "ann", 20, 2, lead=2),
    order("B", FEB_1, "bob", 20, 1, lead=3, city="Oak", state="South", segment="Firm"),
    order("C", NEXT_FEB_1, "ann", 23, 2, lead=0, city="Ash", state="South"),
    order("D", NEXT_FEB_1, "nobody", 9, 1, lead=-1),
]
TABLES = {
    "wh_customers": [
        {"customer_id": name, "customer_name": name.title(), **CUSTOMER_ATTRIBUTES}
        for name in ("ann", "bob")
    ],
    "wh_products": [product("pan", "Kitchen"), product("pen", "Office")],
    "wh_orders": ORDERS,
    "wh_order_items": [
        *(
            item(1, "A", "pan", 10, 2),
            item(2, "A", "pen", 10),
            item(3, "B", "pan", 20, 2),
            item(4, "C", "pan", 18, 3),
        ),
        *(item(5, "C", "lost", 5), item(6, "D", "pen", 7), item(7, "none", "pen", 3)),
    ],
    "stg_customers": [
        {"customer_id": None, **CUSTOMER_ATTRIBUTES},
        {"customer_id": "cy", **CUSTOMER_ATTRIBUTES, "city": None},
    ],
    "stg_products": [product("ink", None), *[product("pen", "Office")] * 2],
    "stg_orders": [
        *(
            ORDERS[0],
            ORDERS[1] | {"city": "Fir", "sales_total": Decimal("20.0101")},
            order("E", FEB_1, "ann", 0, 0),
        ),
        *(order("F", FEB_1, "ann", sales, 1) for sales in ("1.01", "1")),
    ],
    "stg_order_items": [
        *(
            item(1, "A", "pan", 10, discount="1"),
            item(2, "A", "pen", 10, discount="1.0001"),
        ),
        *(
            item(3, "B", "pan", 20, discount="-0.0001"),
            item(8, "F", "pan", 1),
            item(9, "f", "ink", 21),
        ),
    ],
    "saved_selections": [
        make_selection(1, JAN_31, FEB_1),
        make_selection(
            2, FEB_1, FEB_1, categories=["Kitchen", "kitchen", "kitchen", None]
        ),
        make_selection(3, FEB_1, JAN_31),
    ],
    "raw_order_lines": [
        make_raw_line(1),
        make_raw_line(2, city=" Elm", sales="$5"),
        make_raw_line(3, city="Elm "),
        make_raw_line(4, sales="N/A"),
    ],
    "order_line_changes": [
        make_change(1, 0, hours=3),
        *[make_change(2, 1, hours=1)] * 2,
        make_change(3, 2, days=1, microseconds=1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def assert_rows(result_df, expected):
    """Assert that the rows match, converting whole-number decimals so expected amounts can be integers."""
    actual = [
        [int(v) if isinstance(v, Decimal) and v == int(v) else v for v in row]
        for row in result_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_quality_checks_fail_just_outside_valid_bounds(spark, data_dir):
    """A total of 0 fails, while a discount of 1 and a total that is off by 0.01 both pass."""
    failed_checks_df = quality.quality_report(spark, data_dir).filter(
        "layer = 'staged' AND NOT passed"
    )
    assert dict(failed_checks_df.select("check_name", "violations").collect()) == {
        "null_customers": 2,
        "null_products": 1,
        "nonpositive_orders": 1,
        "orphan_items": 1,
        "discount_range": 2,
        "order_totals": 1,
    }


def test_sales_cube(spark, data_dir):
    """Order A has lines in both categories but is counted once in the grand total."""
    cube_df = analytics.sales_cube(spark, data_dir).filter(
        "order_year IS NULL AND region IS NULL AND segment IS NULL"
    )
    expected = [
        (None, 3, 2, 8, 58, 4),
        ("Kitchen", 3, 2, 7, 48, 3),
        ("Office", 1, 1, 1, 10, 1),
    ]
    assert_rows(cube_df.drop("order_year", "region", "segment"), expected)


def test_staged_batch_drift(spark, data_dir):
    """The cumulative sales distributions differ most at 18, where they are 6/7 and 3/5."""
    drift_df = quality.staged_batch_drift(spark, data_dir).filter(
        "column_name IN ('sales_amount', 'city')"
    )
    assert_rows(
        drift_df, [("sales_amount", 7, 5, 6 / 7 - 3 / 5, 2), ("city", 4, 5, 0.5, 1)]
    )


def test_open_order_backlog(spark, data_dir):
    backlog_df = analytics.open_order_backlog(spark, data_dir)
    assert backlog_df.count() == 367
    assert_rows(
        backlog_df.filter("placed + shipped + open_orders > 0").drop("region"),
        [
            *(
                (JAN_31, 1, 0, 1, 20, 0),
                (FEB_1, 1, 0, 2, 40, 1),
                (date(2023, 2, 2), 0, 1, 1, 20, 1),
            ),
            *(
                (date(2023, 2, 3), 0, 0, 1, 20, 2),
                (date(2023, 2, 4), 0, 1, 0, 0, None),
                (NEXT_FEB_1, 1, 1, 0, 0, None),
            ),
        ],
    )
