"""Queries that fit a model to warehouse data. Those with a cutoff train only on orders before it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.ml import categories, customers, forecast, margins, recommendations
from orderloom.operators.selection import Selection, get_selected_lines
from orderloom.sources.dataset import read_star, read_table

YEAR_START = date(2024, 1, 1)
MID_YEAR = date(2024, 7, 1)
YEAR_END = date(2024, 12, 31)


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order line margin on discount for each sub-category."""
    star = read_star(spark, data_dir)
    return margins.discount_margin_regression(star.order_items, star.products)


def loss_line_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Predict the probability of a loss for each line ordered on or after ``cutoff``."""
    star = read_star(spark, data_dir)
    return margins.predict_loss_probabilities(
        star.orders, star.order_items, star.products, cutoff
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Return forecast and actual monthly revenue per state for the year starting at ``cutoff``."""
    return forecast.forecast_revenue(read_table(spark, data_dir, "wh_orders"), cutoff)


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = MID_YEAR,
    last_day: date = YEAR_END,
) -> DataFrame:
    """Predict the probability that each customer places no order from ``cutoff`` through ``last_day``."""
    return customers.predict_churn(
        read_table(spark, data_dir, "wh_orders"), cutoff, last_day
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments by recency, frequency and lifetime value."""
    star = read_star(spark, data_dir)
    return customers.cluster_customers_by_value(star.customers, star.orders)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before ``cutoff``."""
    purchase_history = get_selected_lines(
        read_star(spark, data_dir), Selection(end_date=cutoff - timedelta(days=1))
    )
    return recommendations.recommend_products(purchase_history)


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category and sub-category for each staged product that is not yet in the warehouse."""
    existing, staged = (
        read_table(spark, data_dir, name) for name in ("wh_products", "stg_products")
    )
    return categories.suggest_categories(existing, staged)
