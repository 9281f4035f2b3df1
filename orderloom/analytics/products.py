"""Product analytics: discount profitability, revenue rankings and year-over-year revenue bridges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import (
    line_totals,
    cast_money,
    percent,
    rolled_up_totals,
    sum_counts,
    total,
)
from orderloom.operators.frames import as_scalar_subquery
from orderloom.operators.marts import product_sales
from orderloom.operators.ranking import running_sums, top_n_per_group
from orderloom.scratch import checkpoint

DISCOUNT_BAND = """
    CASE WHEN discount < 0 OR discount > 1 THEN 'invalid' WHEN discount = 0 THEN 'none'
         WHEN discount <= 0.2 THEN 'low' WHEN discount <= 0.4 THEN 'medium' ELSE 'high' END"""


def discount_band_profit(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return line count, loss-making lines, revenue and margin per sub-category and discount band."""
    per_product = items.groupBy("product_id", F.expr(DISCOUNT_BAND).alias("band")).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count_if(profit < 0) AS loss_lines"),
        F.expr("sum(quantity) AS units_sold"),
        *line_totals(),
    )
    return (
        per_product.join(products, "product_id")
        .groupBy("category", "sub_category", "band")
        .agg(
            *(
                sum_counts(name).alias(name)
                for name in ("line_count", "loss_lines", "units_sold")
            ),
            *rolled_up_totals(),
        )
        .withColumn("margin", percent("profit", "revenue"))
    )


def top_products_per_state_category(
    lines: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` products by revenue in each state and category, with their revenue share."""
    group_keys = ["state", "category"]
    product_totals = checkpoint(
        lines.groupBy(*group_keys, "product_id").agg(
            F.sum("quantity").alias("units_sold"),
            total("sales_amount").alias("revenue"),
        )
    )
    group_totals = product_totals.groupBy(*group_keys).agg(
        total("revenue").alias("whole_revenue")
    )
    return (
        top_n_per_group(
            product_totals, group_keys, [F.desc("revenue"), "product_id"], n
        )
        .join(group_totals, group_keys)
        .join(products.select("product_id", "product_name"), "product_id")
        .withColumn("revenue_share", percent("revenue", "whole_revenue"))
        .select(
            *group_keys,
            "position",
            "product_id",
            "product_name",
            "units_sold",
            "revenue",
            "revenue_share",
        )
    )


def abc_classes(
    items: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes, avoiding a single-partition sort.

    A product is class A if higher-ranked products account for less than ``a_percent`` of total revenue,
    class B if less than ``b_percent``, and class C otherwise. Products without positive revenue are class C.
    """
    product_revenue = checkpoint(
        products.join(product_sales(items), "product_id", "left").select(
            "product_id", cast_money("coalesce(revenue, 0)").alias("revenue")
        )
    )
    sort_order = [F.desc("revenue"), "product_id"]
    ranked = running_sums(
        product_revenue, sort_order, {"position": F.lit(1), "held": F.col("revenue")}
    )
    scaled_prior_revenue = "100 * (cumulative_revenue - revenue)"
    abc_class = f"""CASE WHEN revenue > 0 AND {scaled_prior_revenue} < {a_percent} * whole_revenue THEN 'A'
                         WHEN revenue > 0 AND {scaled_prior_revenue} < {b_percent} * whole_revenue THEN 'B' ELSE 'C' END"""
    return ranked.withColumns(
        {
            "cumulative_revenue": cast_money("held"),
            "whole_revenue": product_revenue.agg(total("revenue")).scalar(),
        }
    ).selectExpr(
        "product_id",
        "position",
        "revenue",
        "cumulative_revenue",
        f"{abc_class} AS abc_class",
    )


def price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Split each category's year-over-year revenue change into volume, price and assortment effects.

    For products with units sold in both years, the volume effect is the change in units at the prior
    year's price and the price effect is the remainder. All other products count toward assortment.
    """
    yearly_sales = lines.groupBy(
        "product_id", "category", F.year("order_date").alias("sold_in")
    ).agg(total("sales_amount").alias("sold"), F.sum("quantity").alias("sold_units"))
    # Emit each year's sales twice: once for that year and once as the next year's baseline.
    product_years = (
        yearly_sales.withColumn("lag", F.expr("explode(array(0, 1))"))
        .groupBy("product_id", "category", F.expr("sold_in + lag AS order_year"))
        .agg(
            total("IF(lag = 0, sold, 0)").alias("now"),
            total("IF(lag = 1, sold, 0)").alias("before"),
            sum_counts("IF(lag = 0, sold_units, 0)").alias("units_now"),
            sum_counts("IF(lag = 1, sold_units, 0)").alias("units_before"),
        )
        .withColumn("continues", F.expr("units_now > 0 AND units_before > 0"))
        .withColumn(
            "volume",
            F.expr(
                "IF(continues, (units_now - units_before) * double(before) / units_before, 0)"
            ),
        )
    )
    bridges = checkpoint(
        product_years.groupBy("order_year", "category").agg(
            total("before").alias("previous_revenue"),
            total("now").alias("revenue"),
            F.sum("volume").alias("volume_effect"),
            total("IF(continues, now - before, 0)").alias("continuing_change"),
            total("IF(continues, 0, now - before)").alias("assortment_effect"),
        )
    )
    # Exclude the first year, which has no baseline, and the last, which is past the data and has only a baseline.
    year_bounds = as_scalar_subquery(
        bridges.selectExpr("min(order_year) AS first", "max(order_year) AS last")
    )
    return (
        bridges.withColumn("years", year_bounds)
        .filter("order_year > years.first AND order_year < years.last")
        .withColumn("price_effect", F.expr("double(continuing_change) - volume_effect"))
        .select(*bridges.columns[:5], "price_effect", "assortment_effect")
    )
