"""Change data capture (CDC) for order lines: validation, latest-state resolution and late-arrival auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.fields import any_null
from orderloom.functions.measures import total
from orderloom.operators.frames import last_per_key, union_all
from orderloom.operators.joins import lookup_join, prefilter_if_large
from orderloom.operators.ranking import running_maxima
from orderloom.schemas import (
    ITEMS,
    LINE_CHANGES,
    ORDER_HEADER,
    Table,
    partition_by_number_range,
    partition_by_text_range,
)
from orderloom.scratch import materialize

# The latest change takes precedence; change_id breaks timestamp ties.
CHANGE_ORDER = ("changed_at", "change_id")

CURRENT_LINES = Table(
    "current_lines",
    {
        "item_id": "bigint",
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "deleted": "boolean",
        **ITEMS.types,
        "order_date": "date",
    },
    ("item_id",),
    partitioning=partition_by_number_range("item_id"),
)
CURRENT_HEADERS = Table(
    "current_headers",
    {
        name: LINE_CHANGES.types[name]
        for name in ("order_id", *CHANGE_ORDER, *ORDER_HEADER)
    },
    ("order_id",),
    partitioning=partition_by_text_range("order_id"),
)


def is_incomplete() -> Column:
    return any_null(LINE_CHANGES.columns)


def fault() -> Column:
    """Return the rejection reason for a change, or null if it is valid. Deletes require no values."""
    reason = F.when(is_incomplete(), "null_value").when(
        F.col("sales_amount") <= 0, "sales_not_positive"
    )
    return F.when(F.col("change_type") != "delete", reason)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(fault().isNull())


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return deduplicated invalid changes with their rejection ``reason``."""
    return distinct_changes(
        changes.withColumn("reason", fault()).filter("reason IS NOT NULL")
    )


def distinct_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate by ``change_id`` and ``group_cols``. Redelivered rows are identical, so any copy can be kept."""
    return changes.dropDuplicates(["change_id", *group_cols])


def filter_valid_inserts(changes: DataFrame) -> DataFrame:
    """Return the valid insert events, which represent newly booked lines."""
    return filter_valid_changes(changes.filter("change_type = 'insert'"))


def current_lines(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each changed line's state after its latest valid change. Deleted lines have null values.

    ``extra_aggs`` adds optional aggregates over all valid changes to the line.
    """
    value_cols = [*ITEMS.attributes, "order_date"]
    states = filter_valid_changes(changes).selectExpr(
        "item_id",
        *CHANGE_ORDER,
        "change_type = 'delete' AS deleted",
        *(f"IF(change_type = 'delete', NULL, {name}) AS {name}" for name in value_cols),
    )
    return last_per_key(
        states, CURRENT_LINES.key, CHANGE_ORDER, CURRENT_LINES.attributes, *extra_aggs
    )


def current_headers(changes: DataFrame) -> DataFrame:
    """Return each order's header from its latest valid upsert, even if that line has changed since."""
    upserts = filter_valid_changes(changes.filter("change_type != 'delete'"))
    return last_per_key(
        upserts, CURRENT_HEADERS.key, CHANGE_ORDER, CURRENT_HEADERS.attributes
    )


def filter_newer_records(
    incoming: DataFrame, applied: DataFrame, key: str = "item_id"
) -> DataFrame:
    """Return the ``incoming`` rows that have a new key or are newer than the matching ``applied`` row."""
    applied_versions = prefilter_if_large(applied, incoming, key).select(
        key, F.struct(*CHANGE_ORDER).alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (
        F.struct(*CHANGE_ORDER) > F.col("_applied")
    )
    return (
        incoming.join(applied_versions, key, "left").filter(is_newer).drop("_applied")
    )


def get_distinct_order_ids(*dfs: DataFrame) -> DataFrame:
    """Materialize the distinct ``order_id`` values across the given DataFrames."""
    return materialize(
        union_all(df.select("order_id") for df in dfs).distinct(), "touched"
    )


def recompute_order_totals(
    orders: DataFrame,
    items: DataFrame,
    changed_lines: DataFrame,
    affected_ids: DataFrame | None = None,
) -> DataFrame:
    """Recompute counts and totals for the orders in ``affected_ids``, by default those affected by ``changed_lines``.

    The large stored tables are only used in semi and anti joins, which act as filters when the feed is small.
    Callers that pass ``affected_ids`` must pre-filter ``orders`` and ``items`` to those orders.
    """
    upserts = changed_lines.filter("NOT deleted")
    if affected_ids is None:
        affected_ids = get_distinct_order_ids(
            items.join(changed_lines, "item_id", "left_semi"), upserts
        )
        orders = orders.join(affected_ids, "order_id", "left_semi")
        items = lookup_join(items, affected_ids, "order_id", "left_semi")
    unchanged_lines = items.join(changed_lines, "item_id", "left_anti")
    line_dfs = [
        df.select("order_id", "item_id", "sales_amount", "profit")
        for df in (unchanged_lines, upserts)
    ]
    new_totals = (
        union_all([*line_dfs, affected_ids])
        .groupBy("order_id")
        .agg(
            F.count("item_id").alias("item_count"),
            total("sales_amount").alias("sales_total"),
            total("profit").alias("profit_total"),
        )
    )
    previous_totals = orders.selectExpr(
        "order_id", "sales_total AS previous_sales_total"
    )
    return new_totals.join(previous_totals, "order_id", "left")


def audit_late_arrivals(changes: DataFrame) -> DataFrame:
    """Report deliveries, distinct changes, late arrivals and out-of-order changes per received date."""
    delivery_counts = changes.groupBy(
        "change_id", "item_id", "received_at", "changed_at"
    ).count()
    # Changes received at the same time are sorted oldest first, so only an earlier arrival can make one out of order.
    arrivals = running_maxima(
        delivery_counts,
        ["received_at", "changed_at", "change_id"],
        {"newest_so_far": F.col("changed_at")},
        by=["item_id"],
    )
    return (
        arrivals.withColumn(
            "delay", F.expr("CAST(received_at - changed_at AS decimal(20,6))")
        )
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.expr("sum(count) AS deliveries"),
            F.expr("count(*) AS changes"),
            F.expr("count_if(delay > 3600) AS over_hour"),
            F.expr("count_if(delay > 24 * 3600) AS over_day"),
            F.expr("CAST(floor(max(delay)) AS bigint) AS max_delay_seconds"),
            F.expr("count_if(newest_so_far > changed_at) AS out_of_order"),
        )
    )
