"""Test that each streaming job matches its batch result regardless of micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.cli import STREAM_JOBS
from orderloom.operators.changes import CURRENT_LINES
from orderloom.queries import incremental_sql, ingestion_sql, streaming_sql
from orderloom.schemas import DAILY_SALES, LINE_CHANGES
from orderloom.sources.dataset import read_table
from orderloom.streaming import bookings, feed, ingest
from orderloom.streaming.runtime import StreamWorkspace, read_stream, await_termination
from tests.comparison import assert_same_rows, connect
from tests.helpers import command
from tests.samples import EdgeCaseRowGenerator, make_arrow_table, make_edge_case_tables

INVALID_CHANGES_SQL = f"""
    SELECT DISTINCT * FROM order_line_changes
    WHERE change_type != 'delete' AND NOT ({incremental_sql.NOT_NULL_PREDICATE} AND sales_amount > 0)"""

EXPECTED_SQL_BY_JOB = {
    "clean-ingest": {
        ingest.CLEAN_LINES: ingestion_sql.CLEAN_ORDER_LINES,
        ingest.REJECTED_LINES: ingestion_sql.REJECTED_ORDER_LINES,
    },
    "customer-dimension": {
        ingest.CUSTOMER_DIMENSION: streaming_sql.STREAM_CUSTOMER_DIMENSION
    },
    "deduplicate-changes": {
        feed.CHANGE_LOG: "SELECT DISTINCT * FROM order_line_changes"
    },
    "current-lines": {
        CURRENT_LINES: streaming_sql.STREAM_CURRENT_LINES,
        feed.INVALID_CHANGES: INVALID_CHANGES_SQL,
    },
    "daily-sales": {DAILY_SALES: streaming_sql.STREAM_DAILY_SALES},
    "quality-alerts": {feed.HOURLY_QUALITY: streaming_sql.STREAM_QUALITY_ALERTS},
    "hourly-category-sales": {
        bookings.HOURLY_CATEGORY_SALES: streaming_sql.STREAM_HOURLY_CATEGORY_SALES
    },
    "trending-products": {
        bookings.TRENDING_PRODUCTS: streaming_sql.STREAM_TRENDING_PRODUCTS
    },
    "buying-sessions": {bookings.BUYING_SESSIONS: streaming_sql.STREAM_BUYING_SESSIONS},
    "quick-cancellations": {
        bookings.QUICK_CANCELLATIONS: streaming_sql.STREAM_QUICK_CANCELLATIONS
    },
}


def delete_last_commit(workspace_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the batch output was written."""
    for commits_dir in workspace_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_micro_batches_with_replay_match_batch_result(spark, tmp_path, odd_data, name):
    source, job = STREAM_JOBS[name]
    if job is bookings.hourly_category_sales:
        job = partial(job, products=read_table(spark, odd_data, "wh_products"))
    rows = make_edge_case_tables(seed=1)[source.name]
    random.Random(2).shuffle(rows)
    input_dir = tmp_path / "inbox"
    workspace = StreamWorkspace(spark, str(tmp_path / "home"))
    input_dir.mkdir()

    for batch_ids in ([0, 1], [2]):
        delete_last_commit(tmp_path / "home")
        for batch_id in batch_ids:
            pq.write_table(
                make_arrow_table(source, rows[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
        await_termination(
            job(
                read_stream(spark, str(input_dir), source, files_per_batch=1), workspace
            )
        )

    with connect(odd_data) as connection:
        for table, sql in EXPECTED_SQL_BY_JOB[name].items():
            actual_df, expected = (
                workspace.read(table) if table.key else workspace.read_log(table)
            ), connection.sql(sql)
            assert_same_rows(
                actual_df.select(*expected.columns).collect(), expected.fetchall()
            )


def test_late_booking_merges_two_sessions_in_running_job(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    workspace = StreamWorkspace(
        spark, str(tmp_path / "home"), interval="100 milliseconds"
    )
    input_dir.mkdir()
    base_row = EdgeCaseRowGenerator(1).values() | {
        "change_type": "insert",
        "item_id": 1,
        "sales_amount": Decimal(1),
    }

    def process_bookings(*minute_offsets):
        event_times = {
            minute: datetime(2025, 1, 1) + timedelta(minutes=minute)
            for minute in minute_offsets
        }
        rows = [
            base_row | {"change_id": minute, "changed_at": ts, "received_at": ts}
            for minute, ts in event_times.items()
        ]
        pq.write_table(make_arrow_table(LINE_CHANGES, rows), tmp_path / "arriving")
        (tmp_path / "arriving").rename(input_dir / f"{minute_offsets[0]}.parquet")
        query.processAllAvailable()
        return sorted(
            row.line_count for row in workspace.read(bookings.BUYING_SESSIONS).collect()
        )

    (query,) = bookings.buying_sessions(
        read_stream(spark, str(input_dir), LINE_CHANGES), workspace
    )
    try:
        assert process_bookings(0, 60, 91) == [1, 1, 1]
        assert process_bookings(30) == [1, 3]
    finally:
        query.stop()


def test_job_without_input_creates_empty_table(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    workspace_dir = command(
        tmp_path, "stream", "daily-sales", "--source", tmp_path / "inbox"
    )["stream_path"]
    assert StreamWorkspace(spark, workspace_dir).read(DAILY_SALES).collect() == []
