"""Reporting queries on the existing warehouse: summary tables, metrics, the sales report and ad hoc SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import marts
from orderloom.operators.frames import union_all
from orderloom.plans import reporting
from orderloom.queries.support import create_scratch_store, stored
from orderloom.schemas import CUSTOMER_SUMMARY, DAILY_SALES, TOP_PRODUCTS
from orderloom.scratch import create_scratch_folder
from orderloom.sources.dataset import read_star, read_table
from orderloom.sources.documents import write_metrics_json
from orderloom.sources.sql import read_sql, register_views

CITY_SALES_QUESTION = """
    SELECT city, state, ship_mode, count(*) AS orders,
           CAST(sum(sales_total) AS decimal(24,4)) AS revenue, CAST(sum(profit_total) AS decimal(24,4)) AS profit
    FROM fact_orders
    WHERE order_date BETWEEN :start_date AND :end_date AND city IN (:cities)
    GROUP BY city, state, ship_mode"""
CITY_SALES_PARAMETERS = {
    "start_date": date(2022, 1, 1),
    "end_date": date(2024, 6, 30),
    "cities": ["Brelmouth", "Drévanholt", "Ulm's Landing"],
}


def daily_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily sales mart: order count, revenue, profit and average order value per day."""
    return stored(
        DAILY_SALES, marts.daily_sales(read_table(spark, data_dir, "wh_orders"))
    )


def top_products_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of the top ten products by revenue."""
    star = read_star(spark, data_dir)
    return stored(TOP_PRODUCTS, marts.top_products(star.order_items, star.products))


def customer_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer summary mart: order count, lifetime value and profit per customer."""
    star = read_star(spark, data_dir)
    return stored(CUSTOMER_SUMMARY, marts.customer_summary(star.customers, star.orders))


def warehouse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals and the top category, day and state to JSON, and return them as one flattened row."""
    star = read_star(spark, data_dir)
    metrics = reporting.collect_metrics(star, marts.daily_sales(star.orders))
    json_df = write_metrics_json(
        metrics, f"{create_scratch_folder(spark, 'metrics')}/metrics.json"
    ).read(spark)
    label_fields = {
        "top_category": "category",
        "best_day": "order_date",
        "top_state": "state",
    }
    exprs = [
        (f"{name}.{label} AS {name}", f"{name}.revenue AS {name}_revenue")
        for name, label in label_fields.items()
    ]
    return json_df.selectExpr(
        "orders",
        "revenue",
        "profit",
        "customers",
        *(expr for pair in exprs for expr in pair),
    )


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales report from the summary tables and return its stored metrics, one row per entry."""
    store = create_scratch_store(
        spark, marts.build_summary_tables(read_star(spark, data_dir))
    )
    json_df = reporting.publish_report(
        store.snapshot(), create_scratch_folder(spark, "report")
    ).metrics.read(spark)
    sections = {
        "totals": "array(struct(orders AS orders_count, revenue, profit))",
        "best_customer": "array_compact(array(best_customer))",
        "top_products": "top_products",
        "sample_daily_sales": "sample_daily_sales",
    }
    report_df = union_all(
        json_df.selectExpr(f"posexplode({array_expr}) AS (place, entry)")
        .selectExpr(f"'{name}' AS section", "place + 1 AS position", "entry.*")
        .withColumnRenamed("lifetime_value", "revenue")
        for name, array_expr in sections.items()
    )
    dimensions = (
        "customer_name",
        "city",
        "state",
        "product_name",
        "category",
        "sub_category",
        "order_date",
    )
    measures = ("orders_count", "units_sold", "revenue", "profit", "avg_order_value")
    return report_df.select("section", "position", *dimensions, *measures)


def parameterized_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query sales by ship mode for three cities, using SQL with bound parameters."""
    register_views(
        {table.name: df for table, df in read_star(spark, data_dir).tables()}
    )
    return read_sql(spark, CITY_SALES_QUESTION, CITY_SALES_PARAMETERS)
