"""Approximate aggregates from bounded-size sketches, for queries that are too expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.selection import join_date_ranges
from orderloom.schemas import Table
from orderloom.scratch import checkpoint, materialize

# A distinct-count sketch of 2**14 entries has a standard error of about 0.8 percent.
SKETCH_BITS = 14
MERGE_GROUPS = 256

BUYER_SKETCHES = Table(
    "daily_buyer_sketches",
    {"order_date": "date", "region": "string", "orders": "bigint", "buyers": "binary"},
    ("order_date", "region"),
)

# Hash the ids first: sketches ignore the empty string, which is a valid customer id.
_BUYER_HASH_SQL = "xxhash64(customer_id)"


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers per day and region."""
    return orders.groupBy(*BUYER_SKETCHES.key).agg(
        F.expr("count(*) AS orders"),
        F.expr(f"hll_sketch_agg({_BUYER_HASH_SQL}, {SKETCH_BITS}) AS buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame, selections: DataFrame) -> DataFrame:
    """Merge daily sketches into order counts and distinct customer estimates per selection date range and region."""
    selected_sketches = join_date_ranges(
        sketches, selections.select("selection_id", "start_date", "end_date")
    )
    return selected_sketches.groupBy("selection_id", "region").agg(
        F.expr("sum(orders) AS orders"),
        F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS customers"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per year and segment using KLL sketches.

    Each result is an actual order total, with a rank error well below 0.1 percent. The sketches store
    doubles, and several totals may round to the same double. A second scan therefore counts the totals
    matching each estimate and those between estimates, then picks the total closest to the target rank.
    """
    keys = ["order_year", "segment"]
    percentiles = (50, 90, 99)
    totals = orders.selectExpr(
        "*", "year(order_date) AS order_year", "double(sales_total) AS rough"
    )
    build_sql = f"kll_sketch_agg_double(rough, {2**SKETCH_BITS})"
    merge_sql = f"kll_merge_agg_double(sketch, {2**SKETCH_BITS})"
    quantiles_sql = ", ".join(
        f"kll_sketch_get_quantile_double(sketch, {percentile}D / 100)"
        for percentile in percentiles
    )
    estimates = _aggregate_sketches_two_stage(
        totals, keys, build_sql, merge_sql
    ).selectExpr(*keys, "rows", f"array({quantiles_sql}) AS estimates")

    buckets = totals.join(materialize(estimates, "estimates"), keys).groupBy(
        *(*keys, "rows"),
        F.expr(
            " + ".join(f"int(rough > estimates[{i}])" for i in range(len(percentiles)))
        ).alias("above"),
        F.expr("IF(array_contains(estimates, rough), sales_total, NULL) AS candidate"),
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        "above", F.asc_nulls_first("candidate")
    )
    ranked = (
        buckets.count()
        .withColumn("last_rank", F.sum("count").over(rank_window))
        .filter("candidate IS NOT NULL")
    )

    def pick_nearest_candidate(percentile: int) -> Column:
        target_rank = f"rows * {percentile} / 100"
        distance = f"greatest(last_rank - count + 1 - {target_rank}, {target_rank} - last_rank, 0)"
        return F.expr(
            f"min_by(candidate, struct({distance}, candidate)) AS p{percentile}"
        )

    return ranked.groupBy(*keys, F.col("rows").alias("orders")).agg(
        *map(pick_nearest_candidate, percentiles)
    )


def estimate_frequent_products(
    items: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Estimate counts for every product on at least ``min_support`` of all lines, excluding any below half that.

    Each task keeps a fixed number of counters, so only sketches are shuffled, never product rows.
    The sketch is sized to keep each estimate's error within ``min_support / 8`` of the total line count.
    """
    num_counters = math.ceil(32 / min_support)
    top_k = math.ceil(2 / min_support)
    # Unlike a global aggregate, grouping by a constant key returns no row when there are no sketches to combine.
    merged = _aggregate_sketches_two_stage(
        items.withColumn("scope", F.lit("all")),
        ["scope"],
        f"approx_top_k_accumulate(product_id, {num_counters})",
        f"approx_top_k_combine(sketch, {num_counters})",
    )
    counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, line_count)",
        "rows AS total_lines",
    )
    return counts.filter(
        F.col("line_count") >= F.col("total_lines") * min_support * 0.75
    )


def estimate_buyer_overlap(lines: DataFrame) -> DataFrame:
    """Estimate how many customers buy from either and from both of each pair of sub-categories.

    Builds one theta sketch of customers per sub-category and pairs only those few sketches, which
    avoids generating sub-category pairs for each customer.
    """
    build_sql = f"theta_sketch_agg({_BUYER_HASH_SQL}, {SKETCH_BITS})"
    merge_sql = f"theta_union_agg(sketch, {SKETCH_BITS})"
    sketches = checkpoint(
        _aggregate_sketches_two_stage(
            lines, ["sub_category"], build_sql, merge_sql
        ).drop("rows")
    )
    pairs = (
        sketches.toDF("sub_category_a", "a")
        .withColumn("labels", sketches.agg(F.collect_list("sub_category")).scalar())
        .withColumn(
            "sub_category_b",
            F.expr("explode(filter(labels, label -> label > sub_category_a))"),
        )
        .join(sketches.toDF("sub_category_b", "b"), "sub_category_b")
        .withColumn(
            "either_buyers",
            F.expr(f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS}))"),
        )
    )
    intersection_sql = (
        "least(theta_sketch_estimate(theta_intersection(a, b)), either_buyers)"
    )
    return pairs.selectExpr(
        "sub_category_a",
        "sub_category_b",
        "either_buyers",
        f"{intersection_sql} AS both_buyers",
    )


def _aggregate_sketches_two_stage(
    df: DataFrame, keys: list[str], build_sql: str, merge_sql: str
) -> DataFrame:
    """Return the merged ``sketch`` and row count (``rows``) for each key.

    Sketches are pre-aggregated by partition group. Otherwise, with few keys, a single task would have
    to merge a key's sketches from every partition.
    """
    groups = df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "_group"
    )
    partial_sketches = groups.agg(
        F.expr(f"{build_sql} AS sketch"), F.expr("count(*) AS rows")
    )
    return partial_sketches.groupBy(*keys).agg(
        F.expr(f"{merge_sql} AS sketch"), F.expr("sum(rows) AS rows")
    )
