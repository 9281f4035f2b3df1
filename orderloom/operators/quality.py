"""Data quality checks for the star schema. They report violations and never fail a job.

Each ``check_*`` function returns one row with the number of ``violations``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import cast_money, sum_counts, total
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join
from orderloom.schemas import StarSchema

TOLERANCE = Decimal("0.01")


def check_null_customers(customers: DataFrame) -> DataFrame:
    return _count_violations(customers.filter("customer_id IS NULL OR city IS NULL"))


def check_null_products(products: DataFrame) -> DataFrame:
    return _count_violations(products.filter("product_id IS NULL OR category IS NULL"))


def check_nonpositive_orders(orders: DataFrame) -> DataFrame:
    return _count_violations(orders.filter("sales_total <= 0"))


def check_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    orphans = (
        items.groupBy("order_id")
        .count()
        .join(orders.select("order_id").distinct(), "order_id", "left_anti")
    )
    return orphans.agg(sum_counts("count").alias("violations"))


def check_discount_range(items: DataFrame) -> DataFrame:
    return _count_violations(items.filter("discount < 0 OR discount > 1"))


def check_order_totals(
    orders: DataFrame, items: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Count orders whose totals do not match their lines. Duplicates with identical totals count once."""
    return _count_violations(
        _find_total_mismatches(orders, items, tolerance)
        .select("order_id", "sales_total", "profit_total")
        .distinct()
    )


def order_total_mismatches(
    orders: DataFrame, items: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return orders whose header sales or profit differs from the sum of their lines by more than ``tolerance``."""
    return _find_total_mismatches(orders, items, tolerance).drop(
        "sales_total", "profit_total"
    )


def _find_total_mismatches(
    orders: DataFrame, items: DataFrame, tolerance: Decimal
) -> DataFrame:
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("sales_amount").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    comparison = lookup_join(orders, item_totals, "order_id", "left").select(
        "order_id",
        "sales_total",
        "profit_total",
        F.expr("coalesce(lines, 0) AS line_count"),
        cast_money("coalesce(sales, 0)").alias("line_sales"),
        cast_money("coalesce(profit, 0)").alias("line_profit"),
        cast_money("coalesce(sales_total, 0) - coalesce(sales, 0)").alias("sales_diff"),
        cast_money("coalesce(profit_total, 0) - coalesce(profit, 0)").alias(
            "profit_diff"
        ),
    )
    return comparison.filter(
        F.expr("greatest(abs(sales_diff), abs(profit_diff))") > tolerance
    )


def quality_report(star: StarSchema) -> DataFrame:
    """Return one row for each of the six checks, with a ``message`` for those that failed."""
    customers, products, orders, items = star
    checks = [
        (
            "null_customers",
            check_null_customers(customers),
            "Customers without an id or a city",
        ),
        (
            "null_products",
            check_null_products(products),
            "Products without an id or a category",
        ),
        (
            "nonpositive_orders",
            check_nonpositive_orders(orders),
            "Orders with sales of 0 or less",
        ),
        (
            "orphan_items",
            check_orphan_items(items, orders),
            "Order lines that belong to no order",
        ),
        (
            "discount_range",
            check_discount_range(items),
            "Order lines with a discount outside 0 to 1",
        ),
        (
            "order_totals",
            check_order_totals(orders, items),
            "Orders whose totals differ from their lines",
        ),
    ]
    return union_all(
        result.selectExpr(
            f"{check_no} AS check_no",
            f"'{name}' AS check_name",
            "violations",
            "violations = 0 AS passed",
            f"IF(violations = 0, NULL, concat('{message}: ', violations, '.')) AS message",
        )
        for check_no, (name, result, message) in enumerate(checks, start=1)
    )


def revenue_reconciliation(star: StarSchema) -> DataFrame:
    """Reconcile order header revenue with dashboard revenue by month.

    The dashboard excludes lines with an unknown customer or product. Orphan lines have no order
    date, so they are grouped in a separate row with a null month.
    """
    products = star.products.selectExpr("product_id", "true AS has_product")
    customers = star.customers.selectExpr("customer_id", "true AS has_customer")
    item_totals = (
        lookup_join(star.order_items, products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            total("sales_amount").alias("sold"),
            total("IF(has_product, sales_amount, 0)").alias("catalogued"),
        )
    )
    return (
        lookup_join(star.orders, customers, "customer_id", "left")
        .join(item_totals, "order_id", "full")
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            total("sales_total").alias("order_revenue"),
            total("sold").alias("line_revenue"),
            total("IF(has_customer, catalogued, 0)").alias("dashboard_revenue"),
            total("IF(order_date IS NOT NULL AND has_customer IS NULL, sold, 0)").alias(
                "unknown_customer_revenue"
            ),
            total("IF(has_customer, sold - catalogued, 0)").alias(
                "unknown_product_revenue"
            ),
        )
    )


def _count_violations(violations: DataFrame) -> DataFrame:
    return violations.agg(F.count("*").alias("violations"))
