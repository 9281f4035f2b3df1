"""Shared business measure definitions. Monetary values stay exact decimals; only ratios are doubles.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import TOTAL_MONEY


def cast_money(amount: str) -> Column:
    return F.expr(f"CAST({amount} AS {TOTAL_MONEY})")


def total(amount: str) -> Column:
    """Sum an amount as an exact decimal, returning 0 for empty input."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def sum_counts(count: str) -> Column:
    """Sum a count column, returning 0 for empty input."""
    return F.expr(f"coalesce(sum({count}), 0)")


def line_totals() -> list[Column]:
    """Aggregate ``revenue`` and ``profit`` from order lines."""
    return [total("sales_amount").alias("revenue"), total("profit").alias("profit")]


def order_totals() -> list[Column]:
    """Aggregate ``revenue`` and ``profit`` from order-level totals."""
    return [
        total("sales_total").alias("revenue"),
        total("profit_total").alias("profit"),
    ]


def rolled_up_totals() -> list[Column]:
    """Roll up ``revenue`` and ``profit`` from pre-aggregated groups."""
    return [total("revenue").alias("revenue"), total("profit").alias("profit")]


def average_order_value(revenue: str, order_count: str) -> Column:
    """Return revenue per order as ``TOTAL_MONEY``, rounded half away from zero; null if there are no orders."""
    return cast_money(f"round(try_divide({revenue}, {order_count}), 4)")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if the result is undefined."""
    return F.expr(f"coalesce({_safe_divide_sql(numerator, denominator)}, 0D)")


def percent(numerator: str, denominator: str) -> Column:
    return ratio(f"100 * ({numerator})", denominator)


def percent_change(current: str, previous: str) -> Column:
    """Return the percent change relative to the signed ``previous`` value; null if that is null or 0."""
    return F.expr(_safe_divide_sql(f"100 * (({current}) - ({previous}))", previous))


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
