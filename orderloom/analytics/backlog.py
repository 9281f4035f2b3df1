"""Daily backlog of orders that have been placed but not yet shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.measures import cast_money, sum_counts, total
from orderloom.operators.frames import union_all
from orderloom.scratch import materialize


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Return placed, shipped and open order counts, open value and oldest open order age per region and calendar day.

    An order is open from its order date through the day before it ships. Orders shipped before they were placed
    are excluded. Orders are pre-aggregated by order date and ship date, never exploded to one row per open day.
    """
    intervals = orders.filter("ship_date >= order_date").groupBy(
        "region", "order_date", "ship_date"
    )
    intervals = materialize(
        intervals.agg(
            F.count("*").alias("orders"), total("sales_total").alias("value")
        ),
        "spans",
    )
    min_date, max_date = (
        intervals.agg(agg_fn("order_date")).scalar() for agg_fn in (F.min, F.max)
    )

    # An order date is the oldest open date once all earlier orders have shipped, until its own last order ships.
    preceding_window = (
        Window.partitionBy("region")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_open = (
        intervals.groupBy("region", "order_date")
        .agg(F.max("ship_date").alias("cleared"))
        .withColumn(
            "since", F.greatest("order_date", F.max("cleared").over(preceding_window))
        )
        .withColumn("through", F.least(F.date_sub("cleared", 1), max_date))
        .filter("since <= through")
        .selectExpr(
            "region",
            "explode(sequence(since, through)) AS backlog_date",
            "order_date AS oldest",
        )
    )
    daily_inputs = [
        intervals.select("region")
        .distinct()
        .withColumn("backlog_date", F.explode(F.sequence(min_date, max_date))),
        intervals.selectExpr(
            "region", "order_date AS backlog_date", "orders AS placed", "value"
        ),
        intervals.filter(F.col("ship_date") <= max_date).selectExpr(
            "region",
            "ship_date AS backlog_date",
            "orders AS shipped",
            "-value AS value",
        ),
        oldest_open,
    ]
    daily_totals = (
        union_all(daily_inputs)
        .groupBy("region", "backlog_date")
        .agg(
            *(sum_counts(name).alias(name) for name in ("placed", "shipped")),
            total("value").alias("value"),
            F.min("oldest").alias("oldest"),
        )
    )
    running_window_sql = "OVER (PARTITION BY region ORDER BY backlog_date)"
    return daily_totals.select(
        *("region", "backlog_date", "placed", "shipped"),
        F.expr(f"sum(placed - shipped) {running_window_sql} AS open_orders"),
        cast_money(f"sum(value) {running_window_sql}").alias("open_value"),
        F.datediff("backlog_date", "oldest").alias("oldest_open_days"),
    )
