"""Entity resolution for customer and product ids, based on shared order line attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import total
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join, materialized_lookup_join
from orderloom.scratch import materialize


def customer_identity_groups(lines: DataFrame) -> DataFrame:
    """Return each customer id with the smallest id and the size of its identity group.

    Two ids are linked when their lines have the same postal code and case-insensitive name. Groups
    are the connected components of the resulting graph.
    """
    match_key_sql = "IF(customer_name != '' AND postal_code != '', struct(lower(customer_name) name, postal_code), NULL)"
    distinct_keys = (
        lines.selectExpr("customer_id AS node", f"{match_key_sql} AS trait")
        .distinct()
        .filter("node != ''")
    )
    match_keys = materialize(distinct_keys, "traits")
    components = materialize(_link(match_keys), "components")
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    all_customers = (
        match_keys.select("node")
        .distinct()
        .join(lookup_join(components, groups, "component"), "node", "left")
    )
    return all_customers.selectExpr(
        "node AS customer_id",
        "coalesce(group_id, node) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Return the id count, name count and revenue of each group of product ids transitively linked by name."""
    grouped_lines = lines.groupBy(
        F.expr("product_id AS node"), F.expr("nullif(product_name, '') AS trait")
    )
    match_keys = materialize(
        grouped_lines.agg(total("sales").alias("revenue")).filter("node != ''"),
        "traits",
    )
    return (
        lookup_join(match_keys, _link(match_keys), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(
            F.expr("min(node) AS group_id"),
            F.expr("count(DISTINCT node) AS product_ids"),
            F.expr("count(DISTINCT trait) AS product_names"),
            total("revenue").alias("revenue"),
        )
        .drop("component")
    )


def _link(match_keys: DataFrame) -> DataFrame:
    """Return the connected components of ids that share a match key (``trait``).

    Each id is linked only to the smallest id with the same key, so a common key produces one edge
    per id instead of one per pair.
    """
    non_null_keys = match_keys.select("node", "trait").filter("trait IS NOT NULL")
    shared_keys = (
        non_null_keys.groupBy("trait")
        .agg(F.min("node").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return connected_components(
        materialized_lookup_join(non_null_keys, shared_keys, "trait").selectExpr(
            "node AS a", "b"
        )
    )
