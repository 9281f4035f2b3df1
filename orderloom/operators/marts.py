"""The warehouse's three summary tables, plus the totals and top performers used in reports.

Facts are aggregated before joining to a dimension, so a hot customer or product key is reduced to
a single row and cannot skew the join. Ties are broken by key in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import (
    average_order_value,
    line_totals,
    cast_money,
    order_totals,
    total,
)
from orderloom.operators.frames import single_row_frame
from orderloom.schemas import (
    CUSTOMER_SUMMARY,
    DAILY_SALES,
    TOP_PRODUCTS,
    StarSchema,
    Table,
)


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count, header revenue and profit, and average order value for each day with orders."""
    return with_average_order_value(
        orders.groupBy("order_date").agg(
            F.count("*").alias("orders_count"), *order_totals()
        )
    )


def with_average_order_value(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.withColumn(
        "avg_order_value", average_order_value("revenue", "orders_count")
    )


def product_sales(items: DataFrame) -> DataFrame:
    """Aggregate line count, units, revenue and profit by product ID."""
    counts = F.count("*").alias("lines"), F.sum("quantity").alias("units_sold")
    return items.groupBy("product_id").agg(*counts, *line_totals())


def top_products(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, excluding IDs missing from the product dimension."""
    return top_products_from_sales(product_sales(items), products, n)


def top_products_from_sales(
    sales: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Compute :func:`top_products` from precomputed :func:`product_sales`."""
    enriched_sales = sales.join(products, "product_id").select(*TOP_PRODUCTS.columns)
    return enriched_sales.orderBy(F.desc("revenue"), "product_id").limit(n)


def customer_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count and header revenue and profit by customer ID."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("orders_count"), *order_totals()
    )


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order count, lifetime value and profit per known customer, with zeros for those without orders."""
    return customer_summary_from_sales(customers, customer_sales(orders))


def customer_summary_from_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute :func:`customer_summary` from precomputed :func:`customer_sales`."""
    return customers.join(sales, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "city",
        "state",
        F.expr("coalesce(orders_count, 0) AS orders_count"),
        cast_money("coalesce(revenue, 0)").alias("lifetime_value"),
        cast_money("coalesce(profit, 0)").alias("profit"),
    )


def build_summary_tables(star: StarSchema) -> dict[Table, DataFrame]:
    return {
        DAILY_SALES: daily_sales(star.orders),
        TOP_PRODUCTS: top_products(star.order_items, star.products),
        CUSTOMER_SUMMARY: customer_summary(star.customers, star.orders),
    }


def table_counts(star: StarSchema) -> DataFrame:
    """Return one row with the counts of customers, products, orders and order items."""
    counts = {
        name: df.agg(F.count("*")).scalar() for name, df in star._asdict().items()
    }
    return single_row_frame(star.orders.sparkSession, **counts)


def sales_totals(orders: DataFrame) -> DataFrame:
    """Return one row with the order count and the total revenue and profit from order headers."""
    return orders.agg(F.count("*").alias("orders"), *order_totals())


def warehouse_totals(star: StarSchema) -> DataFrame:
    """Return :func:`sales_totals` plus the customer count, including customers without orders."""
    return sales_totals(star.orders).withColumn(
        "customers", star.customers.agg(F.count("*")).scalar()
    )


def top_category(items: DataFrame, products: DataFrame) -> DataFrame:
    return _top_by_revenue(
        product_sales(items).join(products, "product_id"), "category", "revenue"
    )


def top_state(orders: DataFrame) -> DataFrame:
    return _top_by_revenue(orders, "state", "sales_total")


def best_day(daily_totals: DataFrame) -> DataFrame:
    return (
        daily_totals.select("order_date", "revenue")
        .orderBy(F.desc("revenue"), "order_date")
        .limit(1)
    )


def best_customer(summary: DataFrame) -> DataFrame:
    top_customer = summary.orderBy(F.desc("lifetime_value"), "customer_id").limit(1)
    return top_customer.select(
        "customer_name", "city", "state", "lifetime_value", "profit"
    )


def report_top_products(product_totals: DataFrame, n: int = 5) -> DataFrame:
    return product_totals.orderBy(F.desc("revenue"), "product_id").limit(n)


def sample_daily_sales(daily_totals: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest days, which the report shows as a sample of the daily sales table."""
    return daily_totals.orderBy("order_date").limit(n)


def _top_by_revenue(df: DataFrame, group_col: str, amount_col: str) -> DataFrame:
    return (
        df.groupBy(group_col)
        .agg(total(amount_col).alias("revenue"))
        .orderBy(F.desc("revenue"), group_col)
        .limit(1)
    )
