"""Refresh the fact tables and summaries from the change feed, in weekly batches by arrival time."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import rolled_up_totals, sum_counts, total
from orderloom.operators import changes
from orderloom.operators.changes import CURRENT_HEADERS, CURRENT_LINES
from orderloom.operators.frames import last_per_key, union_all
from orderloom.plans.merging import QUARANTINED_CHANGES, unapplied_changes
from orderloom.plans.updating import (
    AffectedRows,
    quarantine,
    lookup_order_lines,
    lookup_fact_rows,
    update_facts,
)
from orderloom.schemas import (
    CUSTOMER_SUMMARY,
    DAILY_SALES,
    ITEMS,
    ORDER_HEADER,
    ORDERS,
    PRODUCT_SALES,
    TOP_PRODUCTS,
    TOTAL_MONEY,
    Table,
)
from orderloom.scratch import materialize, create_scratch_folder, scratch_scope
from orderloom.session import run_concurrently
from orderloom.sources.files import Location
from orderloom.sources.store import Release, TableStore

RUN_LOG = Table(
    "feed_runs",
    {
        "week_start": "date",
        **dict.fromkeys(
            ("changes", "rejected", "orders", "order_items", "days"), "bigint"
        ),
        **dict.fromkeys(
            ("revenue", "profit", "top_revenue", "customer_revenue"), TOTAL_MONEY
        ),
    },
    ("week_start",),
)


def refresh_from_feed(
    feed: DataFrame, store: TableStore, today: date | None = None
) -> list[date]:
    """Process each week missing from the run log, oldest first, and return the start dates of those weeks.

    Weeks run Monday to Sunday by ``received_at``. Each is committed as one release, together with its quarantined
    changes and run log entry, so a rerun resumes where the last run stopped. Logged weeks are never reprocessed;
    pass ``today`` to exclude an incomplete week.
    """
    feed_with_week = feed.withColumn(
        "week_start", F.expr("trunc(date(received_at), 'week')")
    )
    # Safe to collect: there is at most one row per calendar week.
    processed_weeks = store.read_or_empty(RUN_LOG).select("week_start").collect()
    is_pending = ~F.col("week_start").isin(
        [_date_literal(week_start) for (week_start,) in processed_weeks]
    )
    if today is not None:
        is_pending &= F.col("week_start") <= _date_literal(today - timedelta(days=7))
    with scratch_scope(store.spark):
        pending_batches = _split_weekly_batches(
            feed_with_week.filter(is_pending | F.col("week_start").isNull())
        )
        for week_start, batch in pending_batches.items():
            with scratch_scope(store.spark), store.release() as release:
                release.ensure(CURRENT_HEADERS, RUN_LOG)
                rejected = _apply_change_batch(release, batch)
                metrics = _compute_run_metrics(release, batch, rejected).withColumn(
                    "week_start", _date_literal(week_start)
                )
                release.replace(RUN_LOG, release.read(RUN_LOG).unionByName(metrics))
    return list(pending_batches)


def _split_weekly_batches(feed: DataFrame) -> dict[date, DataFrame]:
    """Return the deduplicated changes for each week, oldest first, partitioning the feed by week in a single scan."""
    spark = feed.sparkSession
    path = f"{create_scratch_folder(spark, 'weeks')}/rows"
    changes.distinct_changes(feed, "week_start").write.partitionBy(
        "week_start"
    ).parquet(path)
    reader = spark.read.schema(feed.drop("week_start").schema)
    # Changes with a null arrival time go to the default partition, which fails date parsing before any week is processed.
    partition_paths = Location(spark, f"{path}/week_start=*").matches()
    return {
        date.fromisoformat(partition_path.rpartition("=")[2]): reader.parquet(
            partition_path
        )
        for partition_path in partition_paths
    }


def _date_literal(day: date) -> Column:
    return F.expr(f"DATE'{day.isoformat()}'")


def _apply_change_batch(release: Release, batch: DataFrame) -> DataFrame:
    """Apply the valid changes and return the rejected ones.

    Every order that is referenced by a change or loses a line is recomputed, and deleted if no lines remain.
    """
    batch_headers = changes.current_headers(batch)
    (latest_changes, affected_order_ids, before), rejected, _ = run_concurrently(
        release.spark,
        partial(_lookup_affected_rows, release, batch, batch_headers),
        partial(_quarantine_invalid_changes, release, batch),
        partial(
            release.upsert,
            CURRENT_HEADERS,
            changes.filter_newer_records(
                batch_headers, release.read(CURRENT_HEADERS), "order_id"
            ),
        ),
    )
    totals = changes.recompute_order_totals(
        before.orders, before.order_lines, latest_changes, affected_order_ids
    ).drop("previous_sales_total")
    # Headers in the orders table have no change timestamp, so any header from the feed supersedes them.
    candidate_headers = union_all(
        [
            before.orders,
            release.read(CURRENT_HEADERS).join(
                affected_order_ids, "order_id", "left_semi"
            ),
        ]
    )
    latest_headers = last_per_key(
        candidate_headers, ORDERS.key, ["changed_at"], ORDER_HEADER
    )
    orders = materialize(latest_headers.join(totals, "order_id"), "orders")
    upsert_facts = partial(update_facts, release, orders, latest_changes, before)
    run_concurrently(
        release.spark,
        upsert_facts,
        partial(release.upsert, CURRENT_LINES, latest_changes),
    )
    return rejected


def _quarantine_invalid_changes(release: Release, batch: DataFrame) -> DataFrame:
    """Quarantine and return the invalid changes, materialized so the run log can count them without recomputation."""
    rejected = materialize(changes.find_invalid_changes(batch), "rejected")
    quarantine(release, QUARANTINED_CHANGES, rejected)
    return rejected


def _lookup_affected_rows(
    release: Release, batch: DataFrame, named: DataFrame
) -> tuple[DataFrame, DataFrame, AffectedRows]:
    """Return unapplied changes, affected order ids and the existing rows for both, avoiding later fact table lookups."""
    latest_changes = unapplied_changes(batch, release)
    replaced_lines = lookup_fact_rows(release, ITEMS, latest_changes)
    affected_order_ids = changes.get_distinct_order_ids(replaced_lines, named)
    orders = lookup_fact_rows(release, ORDERS, affected_order_ids)
    return (
        latest_changes,
        affected_order_ids,
        AffectedRows(
            replaced_lines,
            orders,
            lookup_order_lines(release, affected_order_ids, orders),
        ),
    )


def _compute_run_metrics(
    release: Release, batch: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Compute run metrics in a single aggregation, using the summaries to avoid rescanning the fact tables."""
    metric_inputs = [
        batch.selectExpr("1 AS changes"),
        rejected.selectExpr("1 AS rejected"),
        release.read(DAILY_SALES).selectExpr(
            "orders_count AS orders", "1 AS days", "revenue", "profit"
        ),
        release.read(PRODUCT_SALES).selectExpr("lines AS order_items"),
        release.read(TOP_PRODUCTS).selectExpr("revenue AS top_revenue"),
        release.read(CUSTOMER_SUMMARY).selectExpr("lifetime_value AS customer_revenue"),
    ]
    return union_all(metric_inputs).agg(
        *(
            sum_counts(name).alias(name)
            for name in ("changes", "rejected", "orders", "order_items", "days")
        ),
        *rolled_up_totals(),
        *(total(name).alias(name) for name in ("top_revenue", "customer_revenue")),
    )
