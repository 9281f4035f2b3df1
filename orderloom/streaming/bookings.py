"""Streaming jobs over bookings, which are the valid inserts in the change feed.

Redelivered bookings are deduplicated. Later updates and deletes do not retract anything from these tables.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.measures import line_totals, rolled_up_totals, total
from orderloom.operators.changes import (
    filter_valid_inserts,
    distinct_changes,
    filter_valid_changes,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join, filter_by_batch_keys
from orderloom.operators.ranking import top_n_per_group
from orderloom.schemas import (
    LINE_CHANGES,
    LINE_MONEY,
    TOTAL_MONEY,
    Table,
    partition_by_day,
)
from orderloom.scratch import materialize, scratch_scope
from orderloom.session import run_concurrently
from orderloom.sources.store import Release
from orderloom.streaming.runtime import StreamWorkspace

HOURLY_CATEGORY_SALES = Table(
    "hourly_category_sales",
    {
        "hour_start": "timestamp_ntz",
        "category": "string",
        "line_count": "bigint",
        "units_sold": "bigint",
        "revenue": TOTAL_MONEY,
        "profit": TOTAL_MONEY,
    },
    ("hour_start", "category"),
)
TRENDING_PRODUCTS = Table(
    "trending_products",
    {
        "period_start": "timestamp_ntz",
        "position": "int",
        "product_id": "string",
        "units_sold": "bigint",
        "revenue": TOTAL_MONEY,
    },
    ("period_start", "position"),
)
BUYING_SESSIONS = Table(
    "buying_sessions",
    {
        "customer_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "line_count": "bigint",
        "revenue": TOTAL_MONEY,
    },
    ("customer_id", "session_start"),
    sorted_by=("session_end",),
    partitioning=partition_by_day("session_start"),
)
QUICK_CANCELLATIONS = Table(
    "quick_cancellations",
    {
        **dict.fromkeys(("insert_id", "delete_id", "item_id"), "bigint"),
        "order_id": "string",
        "booked_at": "timestamp_ntz",
        "cancelled_at": "timestamp_ntz",
        "sales_amount": LINE_MONEY,
    },
    ("booked_at", "insert_id", "delete_id"),
    partitioning=partition_by_day("booked_at"),
)
BOOKINGS_AND_DELETES = Table(
    "bookings_and_deletes",
    {
        name: LINE_CHANGES.types[name]
        for name in (
            "change_id",
            "changed_at",
            "change_type",
            "item_id",
            "order_id",
            "sales_amount",
        )
    },
    ("changed_at", "change_id"),
    partitioning=partition_by_day("changed_at"),
)


def hourly_category_sales(
    feed: DataFrame, home: StreamWorkspace, products: DataFrame
) -> list[StreamingQuery]:
    """Maintain booked sales per clock hour and category. Unknown products have a null category."""

    def merge_batch(release: Release, bookings: DataFrame) -> None:
        release.ensure(HOURLY_CATEGORY_SALES)
        # Pre-aggregate to one row per product and hour so hot keys do not skew the product join.
        batch_totals = (
            bookings.groupBy(
                F.window("changed_at", "1 hour")["start"].alias("hour_start"),
                "product_id",
            )
            .agg(
                F.expr("count(*) AS line_count"),
                F.expr("sum(quantity) AS units_sold"),
                *line_totals(),
            )
            .join(
                filter_by_batch_keys(
                    products.select("product_id", "category"), bookings, "product_id"
                ),
                "product_id",
                "left",
            )
        )
        hourly_totals = (
            union_all(
                [
                    batch_totals.withColumn("touched", F.lit(True)),
                    release.read(HOURLY_CATEGORY_SALES),
                ]
            )
            .groupBy(*HOURLY_CATEGORY_SALES.key)
            .agg(
                *_sum_columns("line_count", "units_sold"),
                *rolled_up_totals(),
                F.max("touched").alias("touched"),
            )
        )
        release.upsert(HOURLY_CATEGORY_SALES, hourly_totals.filter("touched"))

    return [
        home.maintain(
            HOURLY_CATEGORY_SALES,
            _get_distinct_bookings(feed, "product_id", "quantity", "profit"),
            merge_batch,
        )
    ]


def trending_products(
    feed: DataFrame,
    home: StreamWorkspace,
    n: int = 10,
    period: str = "24 hours",
    step: str = "6 hours",
) -> list[StreamingQuery]:
    """Maintain the top ``n`` products by booked revenue in each sliding window."""

    def update_top_products(release: Release, updated_totals: DataFrame) -> None:
        # Booked revenue never decreases, so only the previous top N and the updated products need ranking.
        release.ensure(TRENDING_PRODUCTS)
        candidates = (
            union_all(
                [
                    updated_totals.withColumn("grew", F.lit(True)),
                    release.read(TRENDING_PRODUCTS),
                ]
            )
            .groupBy("period_start", "product_id")
            .agg(
                F.expr("max_by(units_sold, revenue) AS units_sold"),
                F.expr("max(revenue) AS revenue"),
                F.expr("max(position) AS stored_position"),
                F.expr("max(grew) AS grew"),
            )
        )
        top_products = top_n_per_group(
            candidates, ["period_start"], [F.desc("revenue"), "product_id"], n
        )
        release.upsert(
            TRENDING_PRODUCTS,
            top_products.filter("grew OR position != stored_position"),
        )

    totals = (
        _get_distinct_bookings(feed, "product_id", "quantity")
        .groupBy(F.window("changed_at", period, step), "product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            total("sales_amount").alias("revenue"),
        )
        .selectExpr(
            "window.start AS period_start", "product_id", "units_sold", "revenue"
        )
    )
    return [home.maintain(TRENDING_PRODUCTS, totals, update_top_products)]


def buying_sessions(
    feed: DataFrame, home: StreamWorkspace, gap: timedelta = timedelta(minutes=30)
) -> list[StreamingQuery]:
    """Sessionize each customer's bookings, allowing at most ``gap`` between them. Late data may merge sessions."""

    def merge_batch(release: Release, bookings: DataFrame) -> None:
        release.ensure(BUYING_SESSIONS)
        # Bookings in one gap-sized time bucket share a session. Pre-aggregating bounds each customer's
        # row count by the time range, even for the guest customer.
        buckets = bookings.groupBy(
            "customer_id", _time_bucket("changed_at", gap).alias("slot")
        ).agg(
            F.expr("min(changed_at) AS session_start"),
            F.expr("max(changed_at) AS session_end"),
            F.expr("count(*) AS line_count"),
            total("sales_amount").alias("revenue"),
        )
        can_merge = (
            F.col("session_end")
            >= bookings.agg(F.min("changed_at") - F.lit(gap)).scalar()
        )
        existing = filter_by_batch_keys(
            release.read(BUYING_SESSIONS).filter(can_merge), bookings, "customer_id"
        )
        release.upsert(
            BUYING_SESSIONS,
            _merge_sessions(existing, buckets, gap),
            delete_when="absorbed",
        )

    return [
        home.maintain(
            BUYING_SESSIONS, _get_distinct_bookings(feed, "customer_id"), merge_batch
        )
    ]


def _merge_sessions(
    existing: DataFrame, incoming: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that ``incoming`` creates or extends, plus superseded ones flagged as ``absorbed``."""
    intervals = union_all(
        [
            existing.withColumn("is_added", F.lit(False)),
            incoming.withColumn("is_added", F.lit(True)),
        ]
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "is_added"
    )
    max_prev_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("customer_id", "session_no")
    merged = (
        intervals.withColumn(
            "absorbed",
            F.coalesce(
                F.col("session_start") <= max_prev_end + F.lit(gap), F.lit(False)
            ),
        )
        .withColumn("session_no", F.count_if(~F.col("absorbed")).over(customer_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "line_count": F.sum("line_count").over(session_window),
                "revenue": F.sum("revenue").over(session_window),
                "touched": F.max("is_added").over(session_window),
            }
        )
    )
    return merged.filter("touched AND NOT (absorbed AND is_added)")


def quick_cancellations(
    feed: DataFrame, home: StreamWorkspace, within: timedelta = timedelta(hours=24)
) -> list[StreamingQuery]:
    """Match each booking to every delete of the same line that follows it by at most ``within``.

    Events may arrive out of order and arbitrarily late, so they are deduplicated into a day-partitioned
    table instead of streaming state. Each micro-batch is joined against nearby partitions only.
    """

    def match_batch(release: Release, batch: DataFrame) -> None:
        release.ensure(BOOKINGS_AND_DELETES)
        # Safe to collect: there is only one row per distinct day in the batch.
        days = [
            day
            for (day,) in BOOKINGS_AND_DELETES.as_stored(batch)
            .select("day")
            .distinct()
            .collect()
        ]
        scan_days = {
            day + offset
            for day in days
            for offset in range(-within.days - 1, within.days + 2)
        }
        existing = (
            release.read(BOOKINGS_AND_DELETES, with_partition=True)
            .filter(F.col("day").isin(scan_days))
            .drop("day")
        )
        with scratch_scope(release.spark):
            new = materialize(
                batch.distinct().join(existing, "change_id", "left_anti"), "new"
            )
            item_ids = new.select("item_id").distinct()
            history = materialize(
                lookup_join(existing, item_ids, "item_id", "left_semi"), "earlier"
            )
            pairs = _join_cancellations(new, history.unionByName(new), within).union(
                _join_cancellations(history, new, within)
            )
            writes = ((BOOKINGS_AND_DELETES, new), (QUICK_CANCELLATIONS, pairs))
            run_concurrently(
                release.spark, *(partial(release.upsert, *write) for write in writes)
            )

    events = filter_valid_changes(
        feed.filter("change_type IN ('insert', 'delete')")
    ).select(*BOOKINGS_AND_DELETES.columns)
    return [home.maintain(QUICK_CANCELLATIONS, events, match_batch)]


def _join_cancellations(
    booking_source: DataFrame, delete_source: DataFrame, within: timedelta
) -> DataFrame:
    """Range join bookings to deletes. The time bucket in the join key limits fan-out for frequently changed lines."""
    bucket = _time_bucket("changed_at", within)
    bookings = booking_source.filter("change_type = 'insert'").select(
        F.struct("item_id", bucket.alias("slot")).alias("meeting"),
        F.col("change_id").alias("insert_id"),
        F.col("changed_at").alias("booked_at"),
        *("item_id", "order_id", "sales_amount"),
    )
    deletes = (
        delete_source.filter("change_type = 'delete'")
        .withColumn("slot", F.explode(F.array(bucket - 1, bucket)))
        .selectExpr(
            "struct(item_id, slot) AS meeting",
            "change_id AS delete_id",
            "changed_at AS cancelled_at",
        )
    )
    in_time_range = F.col("cancelled_at").between(
        F.col("booked_at"), F.col("booked_at") + F.lit(within)
    )
    return lookup_join(bookings, deletes, "meeting").filter(in_time_range)


def _get_distinct_bookings(feed: DataFrame, *columns: str) -> DataFrame:
    return distinct_changes(
        filter_valid_inserts(feed).select(
            "change_id", "changed_at", "sales_amount", *columns
        )
    )


def _time_bucket(timestamp_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing ``timestamp_col``."""
    microseconds = f"CAST(CAST({timestamp_col} - TIMESTAMP_NTZ'0001-01-01' AS decimal(20,6)) * 1000000 AS bigint)"
    return F.expr(
        f"{microseconds} DIV {max(1, bucket_size // timedelta(microseconds=1))}"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
