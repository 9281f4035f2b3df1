"""Discount impact on profit: margin regression per sub-category and loss probability per order line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ml.probability import predict_probability
from orderloom.operators.joins import lookup_join

# A discount outside [0, 1) is a data entry error and carries no pricing information.
_IS_VALID_DISCOUNT = "discount >= 0 AND discount < 1"
_LOSS_FEATURES = {
    "shelf": "'in ' || sub_category",
    "markdown": f"IF({_IS_VALID_DISCOUNT}, double(round(discount, 2)), 0D)",
    "implausible": f"IF({_IS_VALID_DISCOUNT}, 0D, 1D)",
}


def discount_margin_regression(items: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least squares regression of margin percentage on discount for each sub-category.

    All fits run in one aggregation. The regression statistics are null if the discount is constant,
    and ``r_squared`` is also null if the margin is constant.
    """
    valid_items = items.filter("sales_amount > 0 AND discount >= 0 AND discount <= 1")
    # Scale amounts to integers, which are exact as doubles, so equal margins are bitwise identical.
    points = lookup_join(valid_items, products, "product_id").selectExpr(
        "category",
        "sub_category",
        "double(discount) AS x",
        "100 * (double(profit * 10000) / double(sales_amount * 10000)) AS y",
    )
    return points.groupBy("category", "sub_category").agg(
        F.expr("count(*) AS line_count"),
        F.expr("IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
        F.expr("IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
        F.expr(
            "IF(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"
        ),
    )


def predict_loss_probabilities(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the loss probability and observed outcome for each line ordered on or after ``cutoff``.

    The model is trained on earlier lines using only sub-category and discount. Lines are
    pre-aggregated by those features, so the training set does not grow with sales volume.
    """
    is_before_cutoff = F.expr(f"order_date < DATE'{cutoff.isoformat()}'")
    training_df = (
        _build_loss_features(orders.filter(is_before_cutoff), items, products)
        .groupBy(*_LOSS_FEATURES)
        .agg(F.count("*").alias("cases"), F.count_if("is_loss").alias("positives"))
    )
    scoring_df = _build_loss_features(orders.filter(~is_before_cutoff), items, products)
    predictions = predict_probability(
        training_df, scoring_df, " + ".join(_LOSS_FEATURES), "loss_probability"
    )
    return predictions.select("item_id", "loss_probability", "is_loss")


def _build_loss_features(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build features and the ``is_loss`` label for the lines of ``orders`` that have a matching product."""
    order_items = lookup_join(items, orders.select("order_id"), "order_id", "left_semi")
    lines = lookup_join(
        order_items,
        products.select("product_id", "sub_category"),
        "product_id",
        origin=items,
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _LOSS_FEATURES.items())
    return lines.selectExpr("item_id", *feature_exprs, "profit < 0 AS is_loss")
