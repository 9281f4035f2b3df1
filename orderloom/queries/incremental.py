"""Queries that apply or preview the staged batch and the change feed on a copy of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import changes, marts, staging
from orderloom.operators.frames import union_all
from orderloom.plans import merging, weekly
from orderloom.queries.support import (
    compute_control_totals,
    create_scratch_store,
    create_scratch_warehouse,
)
from orderloom.schemas import CUSTOMERS, DAILY_SALES, ITEMS, LINE_CHANGES, ORDERS
from orderloom.scratch import materialize
from orderloom.sources.dataset import STAGED, read_star, read_table


def merge_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch into all four tables and return action counts and control totals per table."""
    store = create_scratch_store(spark, dict(read_star(spark, data_dir).tables()))
    classified = merging.merge_staged_batch(
        dict(read_star(spark, data_dir, STAGED).tables()), store
    )
    action_counts = union_all(
        staging.count_upsert_actions(df).withColumn("table_name", F.lit(table.name))
        for table, df in classified.items()
    )
    totals = compute_control_totals(
        {table.name: df for table, df in store.snapshot().star().tables()}
    )
    return action_counts.join(
        totals.select("table_name", "row_count", "revenue"), "table_name"
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged customers and return the customer dimension with each row's upsert action."""
    store = create_scratch_store(
        spark, {CUSTOMERS: read_table(spark, data_dir, "wh_customers")}
    )
    classified = merging.merge_staged_batch(
        {CUSTOMERS: read_table(spark, data_dir, "stg_customers")}, store
    )
    actions = staging.changed_rows(classified[CUSTOMERS]).select(
        "customer_id", "action"
    )
    return (
        store.read(CUSTOMERS)
        .join(actions, "customer_id", "left")
        .fillna("unchanged", ["action"])
    )


def staged_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the staged batch would insert or update, without writing anything."""
    staged, existing = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "wh_orders")
    )
    return staging.order_diff(staging.classify_staged_rows(staged, existing, ORDERS))


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged orders and return the daily sales table with the refreshed dates flagged."""
    orders = read_table(spark, data_dir, "wh_orders")
    store = create_scratch_store(
        spark, {ORDERS: orders, DAILY_SALES: marts.daily_sales(orders)}
    )
    classified = merging.merge_staged_batch(
        {ORDERS: read_table(spark, data_dir, "stg_orders")}, store
    )
    affected_dates = staging.get_affected_dates(classified[ORDERS]).withColumn(
        "refreshed", F.lit(True)
    )
    return (
        store.read(DAILY_SALES)
        .join(affected_dates, "order_date", "left")
        .fillna(False, ["refreshed"])
    )


def apply_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the order items fact table with each row's source ``change_id``, if any."""
    store = create_scratch_store(
        spark, {ITEMS: read_table(spark, data_dir, "wh_order_items")}
    )
    merging.apply_line_changes(read_table(spark, data_dir, LINE_CHANGES.name), store)
    snapshot = store.snapshot()
    return snapshot.read(ITEMS).join(
        snapshot.read(changes.CURRENT_LINES).select("item_id", "change_id"),
        "item_id",
        "left",
    )


def scheduled_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to both fact tables and the summary tables in weekly batches and return the run log."""
    store = create_scratch_warehouse(spark, data_dir)
    weekly.refresh_from_feed(read_table(spark, data_dir, LINE_CHANGES.name), store)
    return store.read_or_empty(weekly.RUN_LOG)


def restate_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute line counts and totals for only the orders affected by the change feed."""
    star = read_star(spark, data_dir)
    latest_changes = materialize(
        changes.current_lines(read_table(spark, data_dir, LINE_CHANGES.name)), "changes"
    )
    return changes.recompute_order_totals(star.orders, star.order_items, latest_changes)


def feed_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics on late, duplicate and out-of-order records in the change feed."""
    return changes.audit_late_arrivals(read_table(spark, data_dir, LINE_CHANGES.name))
