"""Build the star schema's two dimension tables and two fact tables from cleaned order lines.

``position_cols`` lists the columns that define the source order of the lines. When lines have
conflicting values, the first line takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import total
from orderloom.operators.frames import first_per_key
from orderloom.operators.joins import materialized_lookup_join
from orderloom.schemas import CUSTOMERS, ITEMS, ORDER_HEADER, PRODUCTS, StarSchema
from orderloom.scratch import materialize

LINE_NO = ("line_no",)


def dim_customers(
    lines: DataFrame, position_cols: Sequence[str] = LINE_NO
) -> DataFrame:
    """Return one row per customer, taking all attributes from the customer's first line."""
    return first_per_key(lines, CUSTOMERS.key, position_cols, CUSTOMERS.attributes)


def dim_products(lines: DataFrame, position_cols: Sequence[str] = LINE_NO) -> DataFrame:
    """Return one row per product, taking all attributes from the product's first line."""
    return first_per_key(lines, PRODUCTS.key, position_cols, PRODUCTS.attributes)


def order_headers(lines: DataFrame) -> DataFrame:
    """Aggregate line count, ``sales`` and ``profit`` for each distinct order header."""
    return lines.groupBy("order_id", *ORDER_HEADER).agg(
        F.count("*").alias("item_count"),
        total("sales").alias("sales"),
        total("profit").alias("profit"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines or headers to order totals, with each order's input row count in ``parts``."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("parts"),
        total("sales").alias("sales_total"),
        total("profit").alias("profit_total"),
    )


def fact_orders(lines: DataFrame) -> DataFrame:
    """Build the order fact table from order headers and order-level totals.

    An order with conflicting headers gets one row per header, so the key check catches it before loading.
    """
    headers = materialize(order_headers(lines), "headers")
    # Nearly all orders have one header that already holds their totals, so only look up multi-header orders.
    multi_header_orders = order_totals(headers).filter("parts > 1")
    return materialized_lookup_join(
        headers, multi_header_orders, "order_id", "left"
    ).selectExpr(
        "order_id",
        *ORDER_HEADER,
        "item_count",
        "coalesce(sales_total, sales) AS sales_total",
        "coalesce(profit_total, profit) AS profit_total",
    )


def fact_order_items(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one order item per line, including any ``extra_cols``, without deduplicating or aggregating."""
    return lines.withColumnsRenamed(
        {"row_id": "item_id", "sales": "sales_amount"}
    ).select(*ITEMS.columns, *extra_cols)


def build_star(lines: DataFrame, position_cols: Sequence[str] = LINE_NO) -> StarSchema:
    """Build all four tables. Each reads ``lines`` separately, so materialize it first.

    The order item fact also includes ``order_date``, which determines its month partition.
    """
    facts = fact_orders(lines), fact_order_items(lines, "order_date")
    return StarSchema(
        dim_customers(lines, position_cols), dim_products(lines, position_cols), *facts
    )


def key_breakers(lines: DataFrame, position_cols: Sequence[str] = LINE_NO) -> DataFrame:
    """Return the source position and ``reason`` for each line that would violate a warehouse key constraint.

    Duplicates of a row ID after the first are flagged as ``repeated_row_id``. Among the remaining lines,
    each order's first line defines its header, and lines that differ are flagged as ``conflicting_header``.
    """
    position = f"struct({', '.join(position_cols)})"
    header = f"struct({', '.join(ORDER_HEADER)})"
    row_id_stats = lines.groupBy("row_id").agg(
        F.expr(f"min({position}) AS _first_place"), F.count("*").alias("_lines")
    )
    flagged = materialized_lookup_join(
        lines, row_id_stats.filter("_lines > 1"), "row_id", "left"
    ).withColumn("_repeated", F.expr(f"coalesce({position} != _first_place, false)"))
    conflicts = (
        flagged.filter("NOT _repeated")
        .groupBy("order_id")
        .agg(
            F.expr(f"min_by({header}, {position}) AS _header"),
            F.expr(f"min({header}) != max({header}) AS _disputed"),
        )
        .filter("_disputed")
    )
    reason = f"CASE WHEN _repeated THEN 'repeated_row_id' WHEN {header} != _header THEN 'conflicting_header' END"
    checked = materialized_lookup_join(
        flagged, conflicts, "order_id", "left", lines
    ).withColumn("reason", F.expr(reason))
    return checked.filter("reason IS NOT NULL").select(*position_cols, "reason")
