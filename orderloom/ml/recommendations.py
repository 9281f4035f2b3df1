"""Product recommendations based on each customer's sub-category affinity and each product's popularity.

A score is the probability that the customer's next new product is from that sub-category, times the
product's share of the sub-category's buyers. The ranking within a sub-category is therefore the same
for all customers, so the top ``n`` unpurchased products are among its first ``n + owned``, where
``owned`` counts those already purchased. The same bound holds for the whole catalogue, which covers
sub-categories the customer has never bought from. Scoring only these candidates gives the model's
exact top ``n`` without a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join, materialized_lookup_join
from orderloom.operators.ranking import running_sums, top_n_per_group
from orderloom.scratch import materialize

# Weight, in purchases, of the prior that smooths customer affinities towards the global distribution.
PRIOR_PURCHASES = 5.0
# Long candidate lists, such as the guest account's, are split across tasks in chunks of this size to limit skew.
WALK_STEP = 1024

# Each product belongs to two ranking groups (the ``shelf`` column): its sub-category and the whole catalogue.
_SHELVES = "explode(array('in ' || sub_category, 'all')) AS shelf"


def recommend_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products for each customer in ``lines``, excluding those they already purchased."""
    purchases = materialize(
        lines.select("customer_id", "product_id", "sub_category").distinct(), "bought"
    )
    popularity = purchases.groupBy("product_id", "sub_category").agg(
        F.count("*").alias("buyers")
    )
    group_products = materialize(
        popularity.selectExpr("product_id", "buyers", _SHELVES), "shelves"
    )
    ranked = running_sums(
        group_products,
        [F.desc("buyers"), "product_id"],
        {"place": F.lit(1)},
        by=["shelf"],
    )
    ranks = materialize(
        ranked.selectExpr("struct(shelf, place) AS spot", "product_id", "buyers"),
        "places",
    )

    candidate_ranks = (
        _compute_customer_affinities(purchases, group_products)
        .selectExpr("*", f"explode(sequence(1L, owned + {n}, {WALK_STEP}L)) AS start")
        .repartition("customer_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {WALK_STEP - 1}, owned + {n}))) AS place",
        )
        .selectExpr("customer_id", "per_buyer", "struct(shelf, place) AS spot")
    )
    scores = lookup_join(candidate_ranks, ranks, "spot").selectExpr(
        "customer_id", "product_id", "per_buyer * buyers AS score"
    )
    candidates = (
        union_all(
            [
                scores,
                purchases.selectExpr("customer_id", "product_id", "true AS is_owned"),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("is_owned IS NULL")
    )
    recommendations = top_n_per_group(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], n
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _compute_customer_affinities(
    purchases: DataFrame, group_products: DataFrame
) -> DataFrame:
    """Compute the ``owned`` product count and ``per_buyer`` score weight for each group a customer bought from."""
    owned = (
        purchases.selectExpr("customer_id", _SHELVES)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    demand = group_products.groupBy("shelf").agg(F.sum("buyers").alias("demand"))
    # A customer has at most one row per sub-category, and the catalogue-level row holds the totals.
    customer_window = Window.partitionBy("customer_id")
    affinity = F.expr("IF(shelf = 'all', 0D, owned / demand)")
    prior = PRIOR_PURCHASES / F.max("demand").over(customer_window)
    score_per_buyer = (affinity + prior) / (
        F.max("owned").over(customer_window) + PRIOR_PURCHASES
    )
    return materialized_lookup_join(owned, demand, "shelf").withColumn(
        "per_buyer", score_per_buyer
    )
