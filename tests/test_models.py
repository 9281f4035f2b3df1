"""Tests that the models beat simple baselines on held-out data and do not leak future data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.ml import categories, customers, forecast, margins, recommendations
from orderloom.ml.probability import predict_probability
from orderloom.operators.selection import get_selected_lines
from orderloom.queries import models
from orderloom.queries.dashboard_sql import LINES_CTE
from orderloom.schemas import PRODUCTS
from orderloom.sources.dataset import read_star
from tests.comparison import assert_same_rows, connect
from tests.samples import make_df

ML_QUERIES = [
    models.revenue_forecast,
    models.loss_line_classifier,
    models.customer_churn_scores,
    models.customer_value_clusters,
    models.product_recommendations,
    models.product_category_suggestions,
]


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def area_under_curve(scores, labels) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def mean_squared_error(scores, labels) -> float:
    return np.mean((np.array(scores) - np.array(labels)) ** 2)


def test_forecast_beats_prior_year_monthly_average(spark, large_data):
    rows = models.revenue_forecast(spark, large_data).collect()
    revenue_sql = "SELECT state, sum(sales_total) FROM wh_orders WHERE year(order_date) = {} GROUP BY state"
    last_year, this_year = (
        dict(fetch_rows(large_data, revenue_sql.format(year))) for year in (2023, 2024)
    )
    assert {row[:2] for row in rows} == {
        (state, date(2024, m, 1)) for state in last_year for m in range(1, 13)
    }
    assert sum(row.actual for row in rows) == sum(this_year.values())
    error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert error < 0.9 * float(
        sum(abs(last_year[row.state] / 12 - row.actual) for row in rows)
    )


def test_forecast_next_year_applies_seasonality_and_growth():
    base_year = [10.0] * 11 + [40.0]
    assert forecast.forecast_next_year(
        [5.0, *base_year, *(1.5 * revenue for revenue in base_year)]
    ) == pytest.approx([22.5] * 11 + [90.0])
    assert forecast.forecast_next_year([1.0] * 12 + [5.0] * 12) == pytest.approx(
        [25.0] * 12
    )
    assert forecast.forecast_next_year([2.0, 4.0]) == [3.0] * 12
    assert forecast.forecast_next_year([]) == [0.0] * 12


def test_loss_probabilities_beat_discount_baseline(spark, large_data):
    item_ids, scores, labels = zip(
        *models.loss_line_classifier(spark, large_data).collect()
    )
    from_clause = "FROM wh_order_items JOIN wh_orders USING (order_id) JOIN wh_products USING (product_id)"
    discounts = dict(
        fetch_rows(
            large_data,
            f"SELECT item_id, discount::DOUBLE {from_clause} WHERE year(order_date) >= 2024",
        )
    )
    ((loss_rate,),) = fetch_rows(
        large_data,
        f"SELECT avg((profit < 0)::INTEGER) {from_clause} WHERE year(order_date) < 2024",
    )
    assert sorted(item_ids) == sorted(discounts)
    assert area_under_curve(scores, labels) > area_under_curve(
        [discounts[item_id] for item_id in item_ids], labels
    )
    assert mean_squared_error(scores, labels) < mean_squared_error(loss_rate, labels)


def test_churn_scores_beat_recency_and_constant_baselines(spark, large_data):
    _, recency, scores, churned = zip(
        *models.customer_churn_scores(spark, large_data).collect()
    )
    assert area_under_curve(scores, churned) > area_under_curve(recency, churned)
    assert mean_squared_error(scores, churned) < np.var(churned)


def test_churn_recency_and_labels_match_sql(spark, odd_data):
    reference_sql = """
        SELECT customer_id, DATE '2024-07-01' - max(order_date) FILTER (order_date < '2024-07-01') AS recency,
               NOT bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
        FROM wh_orders GROUP BY customer_id HAVING recency IS NOT NULL"""
    scored_df = models.customer_churn_scores(spark, odd_data).where(
        "churn_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scored_df.drop("churn_probability").collect(),
        fetch_rows(odd_data, reference_sql),
    )


def test_forecast_actuals_match_sql(spark, odd_data):
    reference_sql = """
        SELECT state, make_date(2024, m, 1),
               sum(IF(year(order_date) = 2024 AND month(order_date) = m, sales_total, 0))
        FROM wh_orders, range(1, 13) AS ahead(m) GROUP BY state, m HAVING min(order_date) < '2024-01-01'"""
    in_range_df = models.revenue_forecast(spark, odd_data).where(
        "forecast BETWEEN 0 AND 1e9"
    )
    assert_same_rows(
        in_range_df.drop("forecast").collect(), fetch_rows(odd_data, reference_sql)
    )


def test_loss_labels_match_sql(spark, odd_data):
    reference_sql = """
        SELECT item_id, profit < 0 FROM wh_order_items JOIN wh_orders USING (order_id)
        JOIN wh_products USING (product_id) WHERE year(order_date) >= 2024"""
    scored_df = models.loss_line_classifier(spark, odd_data).where(
        "loss_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scored_df.drop("loss_probability").collect(),
        fetch_rows(odd_data, reference_sql),
    )


@pytest.mark.parametrize(
    "history",
    [
        [("a", 1, 4, 0), ("b", 2, 4, 0)],
        [("a", 1, 4, 2)],
        [("a", 1, 500, 0), ("a", 2, 500, 500)],
        [("a", 1, 10**9, 0), ("b", 2, 10**9, 10**9)],
    ],
    ids=["one class", "constant features", "separable", "separable and collinear"],
)
def test_degenerate_training_data_yields_valid_probabilities(spark, history):
    training_df = make_df(
        spark, "shelf string, x int, cases bigint, positives bigint", history
    )
    scoring_df = make_df(spark, "shelf string, x int", [("a", 1), ("unseen", 2)])
    low, high = (
        row.p
        for row in predict_probability(
            training_df, scoring_df, "shelf + x", "p"
        ).collect()
    )
    assert 0 <= low <= high + 1e-9 and high <= 1


def test_models_do_not_leak_data_on_or_after_cutoff(spark, odd_data):
    star = read_star(spark, odd_data)
    cutoff = date(2024, 1, 1)
    is_holdout = F.col("order_date") >= cutoff
    holdout_ids = [row.order_id for row in star.orders.where(is_holdout).collect()]
    altered_items_df = star.order_items.withColumn(
        "profit",
        F.when(F.col("order_id").isin(holdout_ids), -F.col("profit")).otherwise(
            F.col("profit")
        ),
    )

    def run_models(orders_df, items_df):
        yield forecast.forecast_revenue(orders_df, cutoff).drop("actual")
        yield customers.predict_churn(orders_df, cutoff, date(2024, 1, 7)).drop(
            "churned"
        )
        yield margins.predict_loss_probabilities(
            star.orders, items_df, star.products, cutoff
        ).drop("is_loss")

    original = run_models(star.orders, star.order_items)
    altered = run_models(star.orders.where(~is_holdout), altered_items_df)
    for original_df, altered_df in zip(original, altered):
        rows = original_df.collect()
        assert len({row[-1] for row in rows}) > 1
        assert_same_rows(rows, altered_df.collect())


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_clusters_converge_with_low_inertia(spark, request, data):
    rows = models.customer_value_clusters(
        spark, request.getfixturevalue(data)
    ).collect()
    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((features - features[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ],
        axis=1,
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(rows)), labels].sum() <= 0.35 * (features**2).sum()


def test_identical_customers_share_a_cluster(spark, odd_data):
    star = read_star(spark, odd_data)
    orders_df = star.customers.selectExpr(
        "customer_id", "DATE'2024-01-01' AS order_date", "-5 AS sales_total"
    )
    assert (
        customers.cluster_customers_by_value(star.customers, orders_df)
        .select("cluster_id")
        .distinct()
        .count()
        == 1
    )


def test_recommendations_meet_hit_rate_and_coverage_thresholds(spark, large_data):
    purchase_history = defaultdict(set)
    holdout = set()
    purchases_sql = f"WITH {LINES_CTE} SELECT DISTINCT customer_id, product_id, year(order_date) < 2024 FROM lines"
    for customer, product, is_history in fetch_rows(large_data, purchases_sql):
        if is_history:
            purchase_history[customer].add(product)
        else:
            holdout.add((customer, product))
    buyer_counts = Counter(
        product for products in purchase_history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in purchase_history.items()
        for product in [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
    }
    recommended = {
        (row.customer_id, row.product_id)
        for row in models.product_recommendations(spark, large_data).collect()
    }
    assert Counter(customer for customer, _ in recommended) == Counter(
        customer for customer, _ in baseline
    )
    assert not any(
        product in purchase_history[customer] for customer, product in recommended
    )
    assert len(recommended & holdout) >= 0.75 * len(baseline & holdout)
    assert len({product for _, product in recommended}) >= 2 * len(
        {product for _, product in baseline}
    )


def test_recommendations_match_brute_force_scoring(spark, odd_data, monkeypatch):
    monkeypatch.setattr(recommendations, "WALK_STEP", 2)
    lines_df = get_selected_lines(read_star(spark, odd_data))
    purchases = set(
        lines_df.select("customer_id", "product_id", "sub_category").collect()
    )
    buyer_counts = Counter(row[1:] for row in purchases)
    sub_category_counts = Counter(row.sub_category for row in purchases)
    prior = recommendations.PRIOR_PURCHASES
    expected = []
    for customer in {row.customer_id for row in purchases}:
        affinity = Counter(
            row.sub_category for row in purchases if row.customer_id == customer
        )
        scores = [
            count
            * (
                affinity[sub_category] / sub_category_counts[sub_category]
                + prior / len(purchases)
            )
            / (affinity.total() + prior)
            for (product, sub_category), count in buyer_counts.items()
            if (customer, product, sub_category) not in purchases
        ]
        expected += [
            (customer, *entry)
            for entry in enumerate(sorted(scores, reverse=True)[:3], start=1)
        ]
    assert_same_rows(
        recommendations.recommend_products(lines_df, n=3).drop("product_id").collect(),
        expected,
    )


def test_most_suggestions_match_staged_sub_category(spark, large_data):
    staged = dict(
        fetch_rows(
            large_data,
            "SELECT product_id, sub_category FROM stg_products WHERE sub_category IS NOT NULL",
        )
    )
    rows = models.product_category_suggestions(spark, large_data).collect()
    assert {row[2:] for row in rows} <= set(
        fetch_rows(large_data, "SELECT category, sub_category FROM wh_products")
    )
    assert (
        np.mean(
            [
                row.suggested_sub_category == staged[row[0]]
                for row in rows
                if row[0] in staged
            ]
        )
        > 0.7
    )


def test_suggestions_depend_only_on_product_name(spark):
    known = [
        ("1", "Red Pen", "Desk", "Pens"),
        ("2", "Blue Pen", "Desk", "Pens"),
        ("3", "Red Pot", "Kitchen", "Pots"),
    ]
    staged = [("4", "red POT", "Desk", "Pens"), ("5", "?"), ("1", "Pot"), ("6", None)]
    staged_df = make_df(spark, PRODUCTS, staged * 2)
    assert sorted(
        categories.suggest_categories(
            make_df(spark, PRODUCTS, known), staged_df
        ).collect()
    ) == [
        ("4", "red POT", "Kitchen", "Pots"),
        ("5", "?", "Desk", "Pens"),
    ]
    cold_start_df = categories.suggest_categories(
        make_df(spark, PRODUCTS, []), staged_df
    )
    assert {row[2:] for row in cold_start_df.collect()} == {(None, None)}


@pytest.mark.parametrize("query", ML_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []
