"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.changes import CURRENT_LINES
from orderloom.operators.frames import union_all
from orderloom.schemas import DAILY_SALES, LINE_CHANGES, RAW_LINES, Table
from orderloom.scratch import create_scratch_folder
from orderloom.sources.dataset import read_table, table_path
from orderloom.streaming import bookings, feed, ingest
from orderloom.streaming.runtime import StreamWorkspace, read_stream, await_termination


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into the clean and quarantine tables, and count lines by outcome."""
    workspace = _run_streaming_job(spark, data_dir, ingest.clean_ingest, RAW_LINES)
    clean_df = workspace.read_log(ingest.CLEAN_LINES).selectExpr(
        "'clean' AS outcome", "line_no", "sales"
    )
    rejected_df = workspace.read_log(ingest.REJECTED_LINES).selectExpr(
        "reason AS outcome", "line_no"
    )
    return (
        union_all([clean_df, rejected_df])
        .groupBy("outcome")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("min(line_no) AS first_line_no"),
            F.expr("max(line_no) AS last_line_no"),
            F.expr("sum(sales) AS revenue"),
        )
    )


def stream_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from a stream of raw lines."""
    return _run_streaming_job(
        spark, data_dir, ingest.customer_dimension, RAW_LINES
    ).read(ingest.CUSTOMER_DIMENSION)


def stream_deduplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed and return the resulting change log."""
    log_df = _run_streaming_job(spark, data_dir, feed.deduplicate_changes).read_log(
        feed.CHANGE_LOG
    )
    return log_df.select(
        "change_id",
        "changed_at",
        "received_at",
        "change_type",
        "item_id",
        "order_id",
        "sales_amount",
    )


def stream_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every order line in the change feed."""
    return (
        _run_streaming_job(spark, data_dir, feed.current_lines)
        .read(CURRENT_LINES)
        .drop("order_date")
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders, revenue and profit from the change feed's non-deleted lines."""
    return _run_streaming_job(spark, data_dir, feed.daily_sales).read(DAILY_SALES)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid changes per hour and flag hours in which they exceed 10% of changes."""
    return _run_streaming_job(spark, data_dir, feed.quality_alerts).read(
        feed.HOURLY_QUALITY
    )


def stream_hourly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate newly booked sales by hour and product category."""
    job = partial(
        bookings.hourly_category_sales,
        products=read_table(spark, data_dir, "wh_products"),
    )
    return _run_streaming_job(spark, data_dir, job).read(bookings.HOURLY_CATEGORY_SALES)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by booked revenue per 24-hour window, sliding every six hours."""
    return _run_streaming_job(spark, data_dir, bookings.trending_products).read(
        bookings.TRENDING_PRODUCTS
    )


def stream_buying_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's bookings into session windows with a 30-minute inactivity gap."""
    return _run_streaming_job(spark, data_dir, bookings.buying_sessions).read(
        bookings.BUYING_SESSIONS
    )


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings that were deleted within 24 hours."""
    return _run_streaming_job(spark, data_dir, bookings.quick_cancellations).read(
        bookings.QUICK_CANCELLATIONS
    )


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, StreamWorkspace], list[StreamingQuery]],
    source: Table = LINE_CHANGES,
) -> StreamWorkspace:
    workspace = StreamWorkspace(spark, create_scratch_folder(spark, "stream"))
    await_termination(
        job(read_stream(spark, table_path(data_dir, source.name), source), workspace)
    )
    return workspace
