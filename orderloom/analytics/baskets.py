"""Market basket analysis. A basket is the set of distinct products or sub-categories in an order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.cooccurrence import LARGE_BASKET_THRESHOLD, Baskets
from orderloom.operators.frames import empty_frame
from orderloom.operators.joins import find_hot_keys, lookup_join, salted_join
from orderloom.operators.sizing import fits_broadcast
from orderloom.schemas import Table
from orderloom.scratch import checkpoint, materialize
from orderloom.session import get_shuffle_partitions

CHECKPOINT_INTERVAL = 5

_FREQUENT_ITEMSETS = Table(
    "frequent_sets", {"items": "array<string>", "freq": "bigint"}
)


def find_copurchased_pairs(
    items: DataFrame, min_orders: int = 3, ordinary_size: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = Baskets(items, ordinary_size)
    pairs = baskets.frequent_pairs(max(1, min_orders)).selectExpr(
        "a.product_id AS product_a",
        "b.product_id AS product_b",
        "shared AS pair_orders",
        "a.orders AS orders_a",
        "b.orders AS orders_b",
        "shared / a.orders AS confidence",
    )
    basket_count = baskets.members.agg(F.count_distinct("basket")).scalar()
    return pairs.withColumn(
        "lift", F.col("confidence") * basket_count / F.col("orders_b")
    )


def compute_copurchase_pagerank(
    items: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    ordinary_size: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Compute the weighted PageRank and neighbour count of every co-purchased product.

    The edge weight between two products is the number of baskets they share, but scores are not
    propagated over product pairs. Each product sends its score to its baskets and receives the other
    products' contributions, so an iteration is linear in the number of lines regardless of basket size.
    """
    baskets = Baskets(items, ordinary_size)
    nodes, edges = _build_basket_graph(baskets.members)
    uniform_score = 1 / max(1, nodes.count())
    # The edges never change, so detect hot keys once instead of in every iteration.
    hot_keys = {
        key: {} if fits_broadcast(edges) else find_hot_keys(edges, key)
        for key in ("node", "hub")
    }

    def propagate(
        scores: DataFrame, source_col: str, target_col: str, weight_col: str
    ) -> DataFrame:
        messages = salted_join(edges, scores, source_col, hot_keys[source_col])
        return messages.groupBy(target_col).agg(
            F.expr(f"sum({weight_col} * score) AS score")
        )

    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = propagate(
            propagate(scores, "node", "hub", "pays"), "hub", "node", "gets"
        )
        scores = contributions.selectExpr(
            "node", f"{(1 - damping) * uniform_score}D + {damping}D * score AS score"
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = checkpoint(scores)
    ranked = nodes.join(scores, "node").join(baskets.neighbour_counts(), "product_id")
    return ranked.select("product_id", "neighbours", "score")


def _build_basket_graph(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return numbered product nodes and product-hub edges with outgoing (``pays``) and incoming (``gets``) weights.

    Every basket with at least two products is a hub. Each product also has a private hub whose
    negative weight cancels the product's own contribution coming back from its baskets.
    """
    unique_id = F.monotonically_increasing_id()
    hubs = materialize(
        members.groupBy("basket")
        .count()
        .filter("count > 1")
        .withColumn("hub", unique_id),
        "hubs",
    )
    hub_members = materialize(
        lookup_join(members, hubs, "basket").drop("basket"), "held"
    )
    product_stats = hub_members.groupBy("product_id").agg(
        F.expr("count(*) AS baskets"), F.expr("1 / sum(count - 1) AS pays")
    )
    nodes = materialize(product_stats.withColumn("node", unique_id), "nodes")
    basket_edges = lookup_join(hub_members, nodes, "product_id").selectExpr(
        "node", "hub", "pays", "1L AS gets"
    )
    return nodes, materialize(
        basket_edges.union(nodes.selectExpr("node", "-1 - node", "pays", "-baskets")),
        "links",
    )


def find_frequent_itemsets(
    items: DataFrame,
    products: DataFrame,
    min_support: Fraction = Fraction(1, 500),
    min_orders: int = 2,
) -> DataFrame:
    """Return sub-category itemsets that reach ``min_support`` and occur in at least ``min_orders`` baskets.

    Basket size is bounded by the number of sub-categories, and FP-growth never enumerates a basket's subsets.
    """
    categorized_items = lookup_join(
        items, products.select("product_id", "sub_category"), "product_id"
    )
    baskets = checkpoint(
        categorized_items.groupBy("order_id")
        .agg(F.collect_set("sub_category").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(1, min_orders, math.ceil(Fraction(str(min_support)) * basket_count))
    if min_count > basket_count:
        itemsets = empty_frame(items.sparkSession, _FREQUENT_ITEMSETS)
    else:
        # FP-growth converts minSupport to a count by rounding up; subtracting 0.5 yields exactly min_count.
        num_partitions = get_shuffle_partitions(items.sparkSession)
        itemsets = (
            FPGrowth(
                minSupport=(min_count - 0.5) / basket_count,
                numPartitions=num_partitions,
            )
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.selectExpr(
        "array_join(sort_array(items), '|') AS sub_categories",
        "size(items) AS set_size",
        "freq AS orders",
        f"try_divide(freq, {basket_count}) AS support",
    )
