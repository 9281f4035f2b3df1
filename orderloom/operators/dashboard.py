"""Dashboard metrics, computed per ``selection_id`` from the order lines matching each selection.

Revenue and profit always come from the selected lines, never from order header totals.
All metrics except product metrics also accept the much smaller output of :func:`aggregate_order_categories`.
Distinct counts are exact, and revenue ties are broken by dimension value in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.measures import (
    line_totals,
    percent,
    percent_change,
    ratio,
    rolled_up_totals,
    sum_counts,
    total,
)
from orderloom.operators.frames import union_all
from orderloom.operators.ranking import top_n_per_group
from orderloom.operators.selection import get_date_bounds, get_saved_selection_lines
from orderloom.schemas import PRODUCTS, StarSchema
from orderloom.scratch import materialize

SELECTION_KEYS = ("selection_id",)
PERIOD_KEYS = (*SELECTION_KEYS, "is_current")
ORDER_DIMENSIONS = ("segment", "region", "ship_mode", "state")
LEADER_DIMENSIONS = ("category", "order_date", "state", "segment")
COMPARED_KPIS = ("revenue", "profit", "orders", "customers", "margin", "aov")
CUSTOMER_LOCATION_KEYS = ("customer_id", "city", "state")

_CUSTOMER_OUTPUT_COLUMNS = (
    "customer_name",
    "city",
    "state",
    "orders",
    "revenue",
    "profit",
)


def aggregate_order_categories(
    lines: DataFrame, group_cols: Sequence[str] = SELECTION_KEYS
) -> DataFrame:
    """Pre-aggregate ``lines`` to one row per order and category in each group, summing the measures."""
    dimension_cols = (
        "order_id",
        "order_date",
        "customer_id",
        "city",
        *ORDER_DIMENSIONS,
        "category",
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("sales_amount", "quantity", "discount", "profit")
    )
    return lines.groupBy(*group_cols, *dimension_cols).agg(
        *sum_exprs, F.count("*").alias("lines")
    )


def kpi_summary(
    lines: DataFrame, selections: DataFrame, group_cols: Sequence[str] = SELECTION_KEYS
) -> DataFrame:
    """Compute the KPIs for each selection, returning zeros for selections with no matching lines."""
    # Each order has one customer, so order counts are additive across customers. Grouping by customer
    # first avoids the row expansion caused by two distinct counts in a single aggregation.
    per_customer = lines.groupBy(*group_cols, "customer_id").agg(
        _count_distinct_orders(), *line_totals(), *_line_sums(lines)
    )
    return (
        union_all([per_customer, selections.select(*group_cols)])
        .groupBy(*group_cols)
        .agg(
            sum_counts("orders").alias("orders"),
            F.count("customer_id").alias("customers"),
            sum_counts("units_sold").alias("items"),
            *rolled_up_totals(),
            percent("sum(profit)", "sum(revenue)").alias("margin"),
            ratio("sum(revenue)", "sum(orders)").alias("aov"),
            _average_discount(),
        )
    )


def kpi_period_change(star: StarSchema, selections: DataFrame) -> DataFrame:
    """Compare six KPIs per selection with the preceding period of equal length, in a single pass.

    The comparison is null if it is disabled, if either period has no matching lines, or if the
    previous period would start before the warehouse's first order.
    """
    periods = build_comparison_periods(selections, star.orders)
    return period_change_from_kpis(
        kpi_summary(get_saved_selection_lines(star, periods), periods, PERIOD_KEYS)
    )


def build_comparison_periods(selections: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each selection's current period and any previous period, distinguished by ``is_current``."""
    min_order_date = get_date_bounds(orders).select("min_date").scalar()
    previous_periods = selections.filter(
        "compare_previous AND start_date <= end_date"
    ).withColumns(
        {
            "start_date": F.expr(
                "date_sub(start_date, datediff(end_date, start_date) + 1)"
            ),
            "end_date": F.expr("date_sub(start_date, 1)"),
            "is_current": F.lit(False),
        }
    )
    periods = selections.withColumn("is_current", F.lit(True)).union(
        previous_periods.filter(F.col("start_date") >= min_order_date)
    )
    return materialize(periods, "periods")


def period_change_from_kpis(kpis: DataFrame) -> DataFrame:
    """Compute :func:`kpi_period_change` from a :func:`kpi_summary` over :func:`build_comparison_periods`."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS double)" for name in COMPARED_KPIS
    )
    return (
        kpis.selectExpr(
            *SELECTION_KEYS,
            "is_current",
            "orders",
            f"stack({len(COMPARED_KPIS)}, {stack_args}) AS (metric, value)",
        )
        .groupBy(*SELECTION_KEYS, "metric")
        .agg(
            F.expr("max(value) FILTER (WHERE is_current) AS current_value"),
            F.expr(
                "IF(min(orders) > 0, max(value) FILTER (WHERE NOT is_current), NULL) AS previous_value"
            ),
        )
        .withColumn("pct_change", percent_change("current_value", "previous_value"))
    )


def sales_by(lines: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate order count, revenue and profit by ``dimensions``, such as segment, region or category."""
    return lines.groupBy(*SELECTION_KEYS, *dimensions).agg(
        _count_distinct_orders(), *line_totals()
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    return sales_by(lines, "order_date").withColumn("aov", ratio("revenue", "orders"))


def dimension_breakdowns(lines: DataFrame) -> DataFrame:
    """Aggregate sales by segment, region, ship mode, state and category in one pass, ranked by revenue.

    An order is counted once in each of its categories. For the other dimensions, only its first
    category row is counted, so distinct counts reduce to sums over a small pre-aggregated table.
    """
    order_categories = lines.groupBy(
        *SELECTION_KEYS, "order_id", *ORDER_DIMENSIONS, "category"
    ).agg(*line_totals())
    order_window = Window.partitionBy(*SELECTION_KEYS, "order_id").orderBy("category")
    dimension_totals = (
        order_categories.withColumn("place", F.row_number().over(order_window))
        .groupBy(*SELECTION_KEYS, *ORDER_DIMENSIONS, "category")
        .agg(
            F.expr("count(*) AS touched"),
            F.expr("count_if(place = 1) AS opened"),
            *rolled_up_totals(),
        )
    )
    stack_args = [
        *(f"'{name}', {name}, opened" for name in ORDER_DIMENSIONS),
        "'category', category, touched",
    ]
    rank_window = Window.partitionBy(*SELECTION_KEYS, "dimension").orderBy(
        F.desc("revenue"), "value"
    )
    return (
        dimension_totals.selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, value, orders)",
        )
        .groupBy(*SELECTION_KEYS, "dimension", "value")
        .agg(*rolled_up_totals(), F.sum("orders").alias("orders"))
        .withColumn("position", F.row_number().over(rank_window))
        .select(
            *SELECTION_KEYS,
            "dimension",
            "value",
            "position",
            "revenue",
            "profit",
            "orders",
        )
    )


def selection_leaders(lines: DataFrame) -> DataFrame:
    """Return the top category, day, state and segment by revenue for each non-empty selection."""
    grouping_sets = [[*SELECTION_KEYS, name] for name in LEADER_DIMENSIONS]
    dimension_cases = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in LEADER_DIMENSIONS
    )
    value_casts = ", ".join(f"CAST({name} AS string)" for name in LEADER_DIMENSIONS)
    totals = (
        lines.groupingSets(grouping_sets, *SELECTION_KEYS, *LEADER_DIMENSIONS)
        .agg(
            F.expr(f"CASE {dimension_cases} END AS dimension"),
            total("sales_amount").alias("revenue"),
        )
        .selectExpr(
            *SELECTION_KEYS, "dimension", f"coalesce({value_casts}) AS value", "revenue"
        )
    )
    return _top_per_dimension(totals)


def leaders_from_breakdowns(breakdowns: DataFrame, trend: DataFrame) -> DataFrame:
    """Compute :func:`selection_leaders` from precomputed :func:`dimension_breakdowns` and :func:`daily_trend`."""
    daily_revenue = trend.selectExpr(
        *SELECTION_KEYS,
        "'order_date' AS dimension",
        "string(order_date) AS value",
        "revenue",
    )
    return _top_per_dimension(
        daily_revenue.union(
            breakdowns.filter(F.col("dimension").isin(*LEADER_DIMENSIONS)).select(
                daily_revenue.columns
            )
        )
    )


def _top_per_dimension(totals: DataFrame) -> DataFrame:
    return top_n_per_group(
        totals, [*SELECTION_KEYS, "dimension"], [F.desc("revenue"), "value"], 1
    ).drop("position")


def state_leaderboard(lines: DataFrame, n: int = 15) -> DataFrame:
    states = top_n_per_group(
        sales_by(lines, "state"), SELECTION_KEYS, [F.desc("revenue"), "state"], n
    )
    return states.select(
        *SELECTION_KEYS, "position", "state", "orders", "revenue", "profit"
    )


def product_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue, profit and mean discount by product, merging IDs with identical attributes."""
    per_product = lines.groupBy(*SELECTION_KEYS, "product_id").agg(
        *line_totals(), *_line_sums(lines)
    )
    return (
        per_product.join(products, "product_id")
        .groupBy(*SELECTION_KEYS, *PRODUCTS.attributes)
        .agg(
            F.sum("units_sold").alias("units_sold"),
            *rolled_up_totals(),
            _average_discount(),
        )
    )


def top_n_products(performance: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's ``top_n`` rows of :func:`product_performance` by revenue."""
    max_top_n = selections.agg(F.max("top_n")).first()[0] or 0
    ranked = top_n_per_group(
        performance,
        SELECTION_KEYS,
        [F.desc("revenue"), *PRODUCTS.attributes],
        max_top_n,
    )
    top_ranked = ranked.join(
        selections.select(*SELECTION_KEYS, "top_n"), "selection_id"
    ).filter("position <= top_n")
    return top_ranked.select(
        *SELECTION_KEYS, "position", *performance.drop(*SELECTION_KEYS).columns
    )


def sales_by_customer(lines: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and profit by customer and delivery city; a customer may have multiple rows."""
    return sales_by(lines, *CUSTOMER_LOCATION_KEYS)


def customer_performance(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return :func:`sales_by_customer` enriched with customer names."""
    return _with_customer_names(sales_by_customer(lines), customers).select(
        *SELECTION_KEYS, "customer_id", *_CUSTOMER_OUTPUT_COLUMNS
    )


def top_customers(
    customer_sales: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows of :func:`sales_by_customer` per selection, joining names after the limit."""
    top_ranked = top_n_per_group(
        customer_sales, SELECTION_KEYS, [F.desc("revenue"), *CUSTOMER_LOCATION_KEYS], n
    )
    return _with_customer_names(top_ranked, customers).select(
        *SELECTION_KEYS, "position", *_CUSTOMER_OUTPUT_COLUMNS
    )


def customer_concentration(
    customer_sales: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """Return :func:`top_customers` with ``top_share``, their combined percentage of the selection's revenue.

    ``customer_sales`` is read twice, so materialize it first.
    """
    selection_totals = customer_sales.groupBy(*SELECTION_KEYS).agg(
        total("revenue").alias("whole_revenue")
    )
    top_ranked = top_customers(customer_sales, customers, n).join(
        selection_totals, "selection_id"
    )
    revenue_share = percent(
        "sum(revenue) OVER (PARTITION BY selection_id)", "whole_revenue"
    )
    return top_ranked.withColumn("top_share", revenue_share).drop("whole_revenue")


def _with_customer_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    return df.drop("customer_name").join(
        customers.select("customer_id", "customer_name"), "customer_id"
    )


def _count_distinct_orders() -> Column:
    return F.expr("count(DISTINCT order_id) AS orders")


def _line_sums(df: DataFrame) -> list[Column]:
    line_count = F.sum("lines") if "lines" in df.columns else F.count("*")
    return [
        F.expr("sum(quantity) AS units_sold"),
        F.expr("sum(discount) AS discounts"),
        line_count.alias("lines"),
    ]


def _average_discount() -> Column:
    """Compute the unweighted mean discount per line from the partial aggregates of :func:`_line_sums`."""
    return ratio("sum(discounts)", "sum(lines)").alias("avg_discount")
