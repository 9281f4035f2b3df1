"""Sales trends over time and by dimension.

Orders are pre-aggregated by day, month or lead time, so window partition size is bounded by the
date range.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.measures import (
    line_totals,
    cast_money,
    percent_change,
    rolled_up_totals,
    sum_counts,
    total,
)
from orderloom.operators.frames import as_scalar_subquery
from orderloom.operators.selection import get_date_bounds
from orderloom.session import get_shuffle_partitions

CUBE_DIMENSIONS = ("order_year", "region", "segment", "category")


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return each state's monthly and year-to-date revenue, with month-over-month and year-over-year growth.

    Window frames are ranges of calendar months, so months without orders still count toward the offset.
    """

    def build_lagged_revenue_sql(months: int) -> str:
        return f"""sum(revenue) OVER (PARTITION BY state ORDER BY 12 * year(order_month) + month(order_month)
                                      RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"""

    state_months = orders.groupBy(
        "state", F.trunc("order_date", "month").alias("order_month")
    )
    return state_months.agg(total("sales_total").alias("revenue")).withColumns(
        {
            "ytd_revenue": cast_money(
                "sum(revenue) OVER (PARTITION BY state, year(order_month) ORDER BY order_month)"
            ),
            "mom_pct": percent_change("revenue", build_lagged_revenue_sql(1)),
            "yoy_pct": percent_change("revenue", build_lagged_revenue_sql(12)),
        }
    )


def rolling_state_revenue(
    orders: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return each state's daily revenue, rolling sums over ``window_days`` calendar days, and running total."""

    def sum_trailing_revenue(frame_start: str):
        return cast_money(
            f"sum(revenue) OVER (PARTITION BY state ORDER BY order_date RANGE {frame_start} PRECEDING)"
        )

    daily_revenue = orders.groupBy("state", "order_date").agg(
        total("sales_total").alias("revenue")
    )
    rolling_cols = {
        f"revenue_{days}d": sum_trailing_revenue(str(days - 1)) for days in window_days
    }
    return daily_revenue.withColumns(
        {**rolling_cols, "running_revenue": sum_trailing_revenue("UNBOUNDED")}
    )


def daily_revenue_alerts(
    orders: DataFrame, weeks: int = 8, factor: Decimal | int = 2
) -> DataFrame:
    """Return days when a region's revenue is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the mean for the same weekday over the preceding ``weeks`` weeks. Each day's revenue is
    exploded to the later dates whose baseline includes it, which also creates rows for days without orders.
    """
    factor = F.lit(Decimal(str(factor)))
    daily_revenue = (
        orders.groupBy("region", "order_date")
        .agg(total("sales_total").alias("sold"))
        .withColumn("weeks_on", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
        .groupBy("region", F.expr("date_add(order_date, 7 * weeks_on) AS order_date"))
        .agg(
            total("IF(weeks_on = 0, sold, 0)").alias("revenue"),
            total("IF(weeks_on > 0, sold, 0)").alias("history"),
        )
        .withColumn("bounds", as_scalar_subquery(get_date_bounds(orders)))
        .filter(
            f"order_date >= date_add(bounds.min_date, {7 * weeks}) AND order_date <= bounds.max_date"
        )
        .filter("history > 0")
    )
    # Compare sums instead of means to avoid rounding errors from division.
    scaled_revenue = (F.col("revenue") * weeks).cast("decimal(28,4)")
    history = F.col("history")
    alert = F.when(scaled_revenue > history * factor, "spike").when(
        scaled_revenue * factor < history, "drop"
    )
    flagged = daily_revenue.withColumns(
        {"baseline": history.cast("double") / weeks, "alert": alert}
    )
    return flagged.filter("alert IS NOT NULL").drop("history", "bounds")


def shipping_lead_times(orders: DataFrame) -> DataFrame:
    """Return shipping lead times in days per ship mode and region, with exact percentiles from a histogram.

    Orders shipped before they were placed are included in the counts but excluded from the other measures.
    """
    histogram = orders.groupBy(
        "ship_mode", "region", F.datediff("ship_date", "order_date").alias("days")
    ).count()
    group_window = Window.partitionBy("ship_mode", "region")
    cumulative = histogram.withColumn(
        "valid", F.expr("IF(days >= 0, count, NULL)")
    ).withColumns(
        {
            "covered": F.sum("valid").over(group_window.orderBy("days")),
            "all_valid": F.sum("valid").over(group_window),
        }
    )
    return cumulative.groupBy("ship_mode", "region").agg(
        sum_counts("count").alias("orders"),
        sum_counts("IF(days < 0, count, 0)").alias("negative_orders"),
        F.expr("sum(valid * days) / sum(valid) AS mean_days"),
        F.expr(
            "min(days) FILTER (WHERE 100 * covered >= 50 * all_valid) AS median_days"
        ),
        F.expr("min(days) FILTER (WHERE 100 * covered >= 95 * all_valid) AS p95_days"),
        F.expr("max(days) FILTER (WHERE days >= 0) AS max_days"),
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Compute the dashboard measures for all 16 grouping sets of year, region, segment and category.

    Lines are pre-aggregated per customer and cube cell, giving exact distinct counts without replicating
    lines or orders 16 times. When category is rolled up, an order is counted only under its first category.
    """
    order_categories = (
        lines.withColumn("order_year", F.year("order_date"))
        .groupBy("order_id", "customer_id", *CUBE_DIMENSIONS)
        .agg(F.sum("quantity").alias("items"), *line_totals())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("order_id").orderBy("category")),
        )
    )
    sum_exprs = [F.sum("items").alias("items"), *rolled_up_totals()]
    customer_cells = order_categories.groupBy("customer_id", *CUBE_DIMENSIONS).agg(
        F.expr("count(*) AS touched"),
        F.expr("count_if(place = 1) AS opened"),
        *sum_exprs,
    )
    # Dimension cardinality bounds the cells per customer. Partitioning by customer lets the expanded rows be
    # deduplicated without a shuffle, but only with a generator such as explode(): cube() loses the partitioning.
    is_grouped_sql = {
        name: f"getbit(subset, {bit}) = 1" for bit, name in enumerate(CUBE_DIMENSIONS)
    }
    return (
        customer_cells.repartition(
            get_shuffle_partitions(lines.sparkSession), "customer_id"
        )
        .withColumn(
            "subset", F.expr(f"explode(sequence(0, {2 ** len(CUBE_DIMENSIONS) - 1}))")
        )
        .groupBy(
            "subset",
            *(
                F.expr(f"IF({is_grouped_sql[name]}, {name}, NULL) AS {name}")
                for name in CUBE_DIMENSIONS
            ),
        )
        .agg(
            F.expr(f"sum(IF({is_grouped_sql['category']}, touched, opened)) AS orders"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            *sum_exprs,
        )
        .drop("subset")
    )
