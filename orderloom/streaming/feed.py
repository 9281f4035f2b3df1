"""Streaming jobs that maintain the change log, current lines, daily sales and quality metrics from the change feed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.measures import line_totals
from orderloom.operators import changes
from orderloom.operators.changes import CURRENT_LINES
from orderloom.operators.frames import union_all
from orderloom.operators.marts import with_average_order_value
from orderloom.schemas import BY_ORDER_MONTH, DAILY_SALES, LINE_CHANGES, Table
from orderloom.sources.store import Release
from orderloom.streaming.runtime import StreamWorkspace

CHANGE_LOG = Table("change_log", LINE_CHANGES.types)
INVALID_CHANGES = Table(
    "quarantined_changes", {**LINE_CHANGES.types, "reason": "string"}
)
LINES_BY_DAY = Table(
    "lines_by_day",
    {
        name: LINE_CHANGES.types[name]
        for name in ("order_date", "item_id", "order_id", "sales_amount", "profit")
    },
    ("order_date", "item_id"),
    sorted_by=("order_date",),
    partitioning=BY_ORDER_MONTH,
)
HOURLY_QUALITY = Table(
    "hourly_quality",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(
            ("changes", "incomplete", "nonpositive", "bad_discount", "bad_changes"),
            "bigint",
        ),
        "alert": "boolean",
    },
    ("hour_start",),
)


def deduplicate_changes(feed: DataFrame, home: StreamWorkspace) -> list[StreamingQuery]:
    """Append each change to the change log exactly once, no matter how late a duplicate arrives."""
    return [home.append(CHANGE_LOG, changes.distinct_changes(feed))]


def current_lines(feed: DataFrame, home: StreamWorkspace) -> list[StreamingQuery]:
    """Upsert the latest valid state of each changed line, and quarantine invalid changes."""
    return [
        home.upsert(CURRENT_LINES, changes.current_lines(feed)),
        home.append(INVALID_CHANGES, changes.find_invalid_changes(feed)),
    ]


def daily_sales(feed: DataFrame, home: StreamWorkspace) -> list[StreamingQuery]:
    """Maintain daily orders, revenue and profit over active lines, retracting updated and deleted values.

    Each line's state tracks every order date it has had, so a micro-batch reads only the affected dates.
    """
    lines = changes.current_lines(feed, F.collect_set("order_date").alias("days"))
    return [home.maintain(DAILY_SALES, lines, _refresh_daily_totals)]


def _refresh_daily_totals(release: Release, changed: DataFrame) -> None:
    """Upsert changed lines under their current date, delete them from previous dates, and recompute affected totals."""
    line_dates = changed.withColumnRenamed("order_date", "current_day").withColumn(
        "order_date", F.explode("days")
    )
    release.upsert(
        LINES_BY_DAY, line_dates, delete_when="order_date IS DISTINCT FROM current_day"
    )

    # The distinct dates are few enough to collect. Date literals are pushed down, and their months prune partitions.
    affected_dates = line_dates.select("order_date").distinct()
    month_by_date = dict(
        affected_dates.selectExpr(
            "string(order_date)", BY_ORDER_MONTH.expression
        ).collect()
    )
    pruned = release.read(LINES_BY_DAY, with_partition=True).filter(
        F.col("order_month").isin(set(month_by_date.values()))
    )
    active_lines = pruned.filter(
        f"order_date IN ({', '.join(f'DATE{day!r}' for day in month_by_date) or 'NULL'})"
    )
    grouped = union_all([active_lines, affected_dates]).groupBy("order_date")
    totals = grouped.agg(
        F.expr("count(DISTINCT order_id) AS orders_count"), *line_totals()
    )
    release.upsert(
        DAILY_SALES, with_average_order_value(totals), delete_when="orders_count = 0"
    )


def quality_alerts(
    feed: DataFrame, home: StreamWorkspace, alert_share: Decimal = Decimal("0.1")
) -> list[StreamingQuery]:
    """Count changes that fail quality checks per hour, and flag hours whose failure rate exceeds ``alert_share``."""
    checks = {
        "incomplete": changes.is_incomplete(),
        "nonpositive": F.expr("sales_amount <= 0"),
        "bad_discount": F.expr("discount < 0 OR discount > 1"),
    }
    checks["bad_changes"] = (
        checks["incomplete"] | checks["nonpositive"] | checks["bad_discount"]
    )
    check_results = (
        feed.filter("change_type != 'delete'")
        .withColumns(checks)
        .select("change_id", "changed_at", *checks)
    )
    hourly_metrics = (
        changes.distinct_changes(check_results)
        .groupBy(F.window("changed_at", "1 hour"))
        .agg(
            F.count("*").alias("changes"),
            *(F.count_if(name).alias(name) for name in checks),
        )
        .withColumn("hour_start", F.col("window.start"))
        .withColumn(
            "alert", F.col("bad_changes") > F.col("changes") * Decimal(str(alert_share))
        )
    )
    return [home.upsert(HOURLY_QUALITY, hourly_metrics)]
