"""Customer churn prediction and segmentation."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.customers import rfm_measures
from orderloom.ml.probability import predict_probability
from orderloom.scratch import checkpoint

_CHURN_FEATURES = ("recency_days", "tenure_days", "orders_count", "recent_orders")


def predict_churn(orders: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Predict each customer's probability of placing no order from ``cutoff`` through ``end_date``.

    The model is trained on the same window shifted back by whole years, so seasonality matches
    and all labels are known before the cutoff. ``churned`` is the observed outcome.
    """
    training_offset = timedelta(
        days=365 * math.ceil(((end_date - cutoff).days + 1) / 365)
    )
    features = {f"log_{name}": F.log1p(name) for name in _CHURN_FEATURES}
    history_df = _build_churn_features(
        orders, cutoff - training_offset, end_date - training_offset
    ).withColumns(features)
    training_df = history_df.select(
        *features, F.expr("1D AS cases"), F.expr("double(churned) AS positives")
    )
    scoring_df = _build_churn_features(orders, cutoff, end_date).withColumns(features)
    predictions = predict_probability(
        training_df, scoring_df, " + ".join(features), "churn_probability"
    )
    return predictions.select(
        "customer_id", "recency_days", "churn_probability", "churned"
    )


def _build_churn_features(orders: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Build customer features from orders before ``cutoff``, with a churn label for the window through ``end_date``."""
    order_ages = orders.filter(
        f"order_date <= DATE'{end_date.isoformat()}'"
    ).selectExpr(
        "customer_id", f"datediff(DATE'{cutoff.isoformat()}', order_date) AS age"
    )
    customers = order_ages.groupBy("customer_id").agg(
        F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
        F.expr("max(age) AS tenure_days"),
        F.expr("count_if(age > 0) AS orders_count"),
        F.expr("count_if(age > 0 AND age <= 365) AS recent_orders"),
        F.expr("min(age) > 0 AS churned"),
    )
    return customers.filter("orders_count > 0")


def cluster_customers_by_value(
    customers: DataFrame, orders: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Segment buyers with k-means on log-transformed, standardised recency, frequency and monetary value (RFM)."""
    rfm_df = checkpoint(rfm_measures(customers, orders))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster_id", F.lit(0))
    log_features_sql = ", ".join(
        f"log1p(greatest({name}, 0))" for name in rfm_df.columns[1:]
    )
    features_df = rfm_df.withColumn(
        "logarithms", array_to_vector(F.expr(f"array({log_features_sql})"))
    )
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    scaled_df = scaler.fit(features_df).transform(features_df)
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster_id"
    ).fit(scaled_df)
    return model.transform(scaled_df).select(*rfm_df.columns, "cluster_id")
