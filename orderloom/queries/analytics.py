"""Queries that analyse sales, customers, products and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import (
    backlog,
    baskets,
    customers,
    identity,
    products,
    sketches,
    trends,
)
from orderloom.operators.selection import get_selected_lines
from orderloom.queries.support import clean_lines, stored
from orderloom.schemas import SELECTIONS
from orderloom.sources.dataset import read_star, read_table


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard measures for every combination of year, region, segment and category."""
    return trends.sales_cube(_lines(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly revenue per state."""
    return trends.monthly_growth(_read_orders(spark, data_dir))


def rolling_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day revenue and a running total per state."""
    return trends.rolling_state_revenue(_read_orders(spark, data_dir))


def daily_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a region's revenue is more than twice or less than half its baseline for that weekday."""
    return trends.daily_revenue_alerts(_read_orders(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order-to-shipment lead times in days per ship mode and region."""
    return trends.shipping_lead_times(_read_orders(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count, value and maximum age of unshipped orders per region."""
    return backlog.open_order_backlog(_read_orders(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects."""
    return products.price_volume_bridge(_lines(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profitability per sub-category and discount band."""
    return products.discount_band_profit(
        _items(spark, data_dir), _read_products(spark, data_dir)
    )


def top_products_per_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per state and category."""
    star = read_star(spark, data_dir)
    return products.top_products_per_state_category(
        get_selected_lines(star), star.products
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    return products.abc_classes(
        _items(spark, data_dir), _read_products(spark, data_dir)
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment and delivery address."""
    return customers.address_history(_read_orders(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and lifetime value (RFM)."""
    return customers.rfm_scores(
        read_table(spark, data_dir, "wh_customers"), _read_orders(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for cohorts defined by first-order month."""
    return customers.cohort_retention(_read_orders(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers and rolling 30-day and 365-day active customers for each day with orders."""
    return customers.rolling_active_customers(_read_orders(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer by matching on name and postal code."""
    return identity.customer_identity_groups(clean_lines(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of renamed or relisted products and compute revenue per group."""
    return identity.product_identity_groups(clean_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.find_copurchased_pairs(_items(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of sub-categories with a minimum support of 1 in 500 orders."""
    return baskets.find_frequent_itemsets(
        _items(spark, data_dir), _read_products(spark, data_dir)
    )


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(_items(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily buyer sketches and estimate distinct customers per region for each saved date range."""
    daily_sketches = stored(
        sketches.BUYER_SKETCHES,
        sketches.daily_buyer_sketches(_read_orders(spark, data_dir)),
    )
    return sketches.estimate_distinct_buyers(
        daily_sketches, read_table(spark, data_dir, SELECTIONS.name)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per year and segment."""
    return sketches.estimate_order_value_quantiles(_read_orders(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5% of order lines, with estimated counts."""
    return sketches.estimate_frequent_products(_items(spark, data_dir))


def approx_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of sub-categories."""
    return sketches.estimate_buyer_overlap(_lines(spark, data_dir))


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_orders")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_order_items")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_products")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_selected_lines(read_star(spark, data_dir))
