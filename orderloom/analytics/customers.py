"""Customer analytics: address history, RFM scores, cohort retention and active customer counts.

Orders are aggregated to one row per customer and day or month before any window function, so window
partition size is bounded by the date range, even for the guest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.measures import percent, total
from orderloom.operators.frames import as_scalar_subquery, last_per_key
from orderloom.operators.ranking import running_sums
from orderloom.schemas import TOTAL_MONEY
from orderloom.scratch import checkpoint

ADDRESS_COLUMNS = ("segment", "country", "city", "state", "region")
# Maps each score to its underlying measure, signed so that higher is better.
RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "orders_count",
    "value_score": "lifetime_value",
}


def address_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment and delivery address; ``valid_to`` is exclusive.

    Each day takes its values from its last order. Reverting to earlier values creates a new version.
    """
    daily_addresses = last_per_key(
        orders, ["customer_id", "order_date"], ["order_id"], ADDRESS_COLUMNS
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    address = F.struct(*ADDRESS_COLUMNS)
    changes = daily_addresses.withColumn(
        "moved", ~address.eqNullSafe(F.lag(address).over(customer_window))
    ).filter("moved")
    return changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        *ADDRESS_COLUMNS,
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(customer_window).alias("valid_to"),
    )


def rfm_measures(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return days since the last order, order count and lifetime value for each known customer with orders."""
    buyers = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count("*").alias("orders_count"),
        total("sales_total").alias("lifetime_value"),
    )
    recency = F.datediff(orders.agg(F.max("order_date")).scalar(), "last_order").alias(
        "recency_days"
    )
    known_buyers = buyers.join(customers, "customer_id", "left_semi")
    return known_buyers.select("customer_id", recency, "orders_count", "lifetime_value")


def rfm_scores(customers: DataFrame, orders: DataFrame, levels: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to ``levels`` by the fraction of customers with a strictly worse value.

    Ties get the same score. Exact score thresholds are computed from histograms and each customer
    is compared against those few thresholds, which avoids sorting or joining the customer rows.
    """
    buyers = checkpoint(rfm_measures(customers, orders))
    stack_args = ", ".join(
        f"'{score}', CAST({measure} AS {TOTAL_MONEY})"
        for score, measure in RFM_MEASURES.items()
    )
    histograms = (
        buyers.selectExpr(f"stack(3, {stack_args}) AS (score, value)")
        .groupBy("score", "value")
        .count()
    )
    value_levels = (
        running_sums(histograms, ["value"], {"no_better": F.col("count")}, by=["score"])
        .withColumn("buyers", buyers.agg(F.count("*")).scalar())
        .withColumn(
            "level", F.expr(f"int(1 + {levels} * (no_better - count) DIV buyers)")
        )
    )
    # When many customers tie, some levels are skipped and have no threshold.
    threshold_exprs = (
        f"collect_list(struct(level, lowest)) FILTER (WHERE score = '{name}') AS {name}"
        for name in RFM_MEASURES
    )
    thresholds = (
        value_levels.groupBy("score", "level")
        .agg(F.min("value").alias("lowest"))
        .selectExpr(*threshold_exprs)
    )
    score_exprs = (
        f"array_max(filter(steps.{score}, step -> step.lowest <= {measure}).level) AS {score}"
        for score, measure in RFM_MEASURES.items()
    )
    return buyers.withColumn("steps", as_scalar_subquery(thresholds)).selectExpr(
        *buyers.columns, *score_exprs
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first order month."""
    customer_months = orders.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")
    )
    cohorts = (
        customer_months.agg(total("sales_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.expr(
                "CAST(months_between(order_month, cohort_month) AS int) AS months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        # Every customer is active in their first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "retention_pct",
        "revenue",
    )


def rolling_active_customers(
    orders: DataFrame, window_days: tuple[int, ...] = (30, 365)
) -> DataFrame:
    """Return new, daily and exact rolling distinct customer counts for each day with orders.

    Rolling counts are running sums of deltas, so customer sets are never collected. A customer adds 1
    when they order while inactive, and subtracts 1 once a full window passes without another order.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    customer_days = orders.select("customer_id", "order_date").distinct()
    order_gaps = customer_days.select(
        "order_date",
        F.datediff("order_date", F.lag("order_date").over(customer_window)).alias(
            "pause_before"
        ),
        F.datediff(F.lead("order_date").over(customer_window), "order_date").alias(
            "pause_after"
        ),
    )
    deltas = (
        order_gaps.withColumn("span", F.explode(F.lit(list(window_days))))
        .groupBy("span", "order_date")
        .agg(
            F.expr("count_if(pause_before IS NULL) AS new_customers"),
            F.expr("count(*) AS customers"),
            F.expr("count_if(coalesce(pause_before, span) >= span) AS entering"),
            F.expr("count_if(coalesce(pause_after, span) >= span) AS leaving"),
        )
        .selectExpr(
            "span",
            """stack(2, order_date, entering, new_customers, customers, date_add(order_date, span), -leaving, 0L, 0L)
               AS (order_date, flow, new_customers, customers)""",
        )
    )
    return (
        deltas.withColumn(
            "active",
            F.sum("flow").over(Window.partitionBy("span").orderBy("order_date")),
        )
        .filter("customers > 0")
        .groupBy("order_date", "new_customers", "customers")
        .agg(
            *(
                F.expr(f"max(active) FILTER (WHERE span = {days}) AS active_{days}d")
                for days in window_days
            )
        )
    )
