"""Tests for the completeness, atomicity and idempotency of full and incremental loads."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderloom.operators import marts
from orderloom.operators.constraints import constraint_summary
from orderloom.operators.selection import (
    Selection,
    sales_detail,
    get_saved_selection_lines,
)
from orderloom.plans import loading, updating, weekly
from orderloom.plans.ingesting import FILE_LEDGER, QUARANTINED_RECORDS
from orderloom.schemas import (
    CUSTOMERS,
    ITEMS,
    LINE_CHANGES,
    MODEL_TABLES,
    ORDERS,
    PRODUCT_SALES,
    RAW_LINES,
    WAREHOUSE_TABLES,
)
from orderloom.session import session_settings
from orderloom.sources.dataset import STAGED, read_star, read_table
from orderloom.sources.files import Location
from orderloom.sources.order_files import read_sales_tsv
from orderloom.sources.store import Release, TableStore
from tests.comparison import assert_same_rows
from tests.helpers import command
from tests.samples import (
    make_df,
    make_edge_case_tables,
    make_raw_df,
    make_raw_line,
    to_tsv,
)


@pytest.fixture
def warehouse(spark, tmp_path, odd_data):
    star = read_star(spark, odd_data)
    store = TableStore(spark, tmp_path / "warehouse")
    store.replace_all({**dict(star.tables()), **marts.build_summary_tables(star)})
    return store


def read_warehouse_contents(store: TableStore) -> dict:
    snapshot = store.snapshot()
    return {
        table.name: Counter(snapshot.read(table).collect())
        for table in WAREHOUSE_TABLES
    }


def test_full_load_replaces_tables_atomically(spark, warehouse, monkeypatch):
    before = read_warehouse_contents(warehouse)
    raw_df = make_raw_df(spark, {}, {"discount": "7"})
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Release, "publish", lambda _: 1 / 0)
        loading.build_warehouse(raw_df, warehouse)
    assert read_warehouse_contents(warehouse) == before

    assert loading.build_warehouse(raw_df, warehouse).loaded
    row_counts = {
        name: rows.total() for name, rows in read_warehouse_contents(warehouse).items()
    }
    assert row_counts == {
        table.name: 2 if table is ITEMS else 1 for table in WAREHOUSE_TABLES
    }


def test_full_load_scans_materialized_lines_once_per_table(spark, tmp_path, scans):
    assert loading.build_warehouse(
        make_raw_df(spark, {}, {"sales": "0"}), TableStore(spark, tmp_path)
    ).loaded
    scan_counts = Counter(path for path in scans if path.endswith("/rows"))
    assert max(scan_counts.values()) == len(MODEL_TABLES)


def test_full_load_counts_invalid_ids_in_complete_lines_and_accepts_empty_input(
    spark, tmp_path
):
    """A null ID only drops its line. An unparseable ID is a violation, even on a line dropped for non-positive sales."""
    store = TableStore(spark, tmp_path)
    invalid_id_lines = [{"row_id": "x"}, {"row_id": "x", "sales": "0"}]
    raw_df = make_raw_df(
        spark,
        {},
        {"row_id": "1"},
        {"row_id": None},
        {"row_id": "x", "city": None},
        *invalid_id_lines,
    )
    assert loading.build_warehouse(raw_df, store).violations == {
        "bad_row_ids": 2,
        "repeated_item_ids": 1,
    }
    result = loading.build_warehouse(raw_df.limit(0), store)
    assert result.loaded and not any(result.counts.values())


def test_every_raw_line_is_loaded_or_quarantined_once(spark, tmp_path, odd_data):
    raw_df = read_table(spark, odd_data, RAW_LINES.name)
    store = TableStore(spark, tmp_path)
    result = loading.load_with_quarantine(raw_df, store)
    quarantined_df = store.read(loading.QUARANTINED_LINES)
    reasons = dict(quarantined_df.select("line_no", "reason").collect())
    assert (
        result.loaded and result.counts["order_items"] + len(reasons) == raw_df.count()
    )
    assert {"missing_field", "repeated_row_id", "conflicting_header"} < set(
        reasons.values()
    )
    assert quarantined_df.select(*RAW_LINES.columns).exceptAll(raw_df).count() == 0


def test_constraint_summary_counts_each_violation_type(spark, odd_data):
    tables = make_edge_case_tables(seed=1)
    key_counts = Counter(
        row["customer_id"]
        for row in tables["stg_customers"]
        if row["customer_id"] is not None
    )
    summary = {
        row.table_name: row[1:]
        for row in constraint_summary(read_star(spark, odd_data, STAGED)).collect()
    }
    assert all(summary[CUSTOMERS.name][:3]) and summary[CUSTOMERS.name] == (
        len(tables["stg_customers"]),
        sum(count > 1 for count in key_counts.values()),
        sum(
            any(row[name] is None for name in CUSTOMERS.columns)
            for row in tables["stg_customers"]
        ),
        0,
    )
    assert (
        summary[ORDERS.name][3]
        == sum(
            row["customer_id"] not in {None, *key_counts}
            for row in tables["stg_orders"]
        )
        > 0
    )


@pytest.fixture
def three_months(spark, tmp_path):
    store = TableStore(spark, tmp_path / "warehouse")
    lines = (
        {"order_id": f"O-{month}", "order_date": f"{month}/4/2023"}
        for month in (1, 2, 3)
    )
    loading.build_warehouse(make_raw_df(spark, *lines), store)
    return store


def test_month_selection_prunes_partitions_of_both_fact_tables(
    spark, three_months, tmp_path
):
    other_month_files = list(
        tmp_path.glob("warehouse/*/*/order_month=20230[13]/*.parquet")
    )
    assert len(other_month_files) == 4
    for file in other_month_files:
        # Corrupt the file so that any scan of it fails.
        file.write_bytes(b"not Parquet")
    star = three_months.snapshot().star()
    february = Selection(date(2023, 2, 1), date(2023, 2, 28))
    for lines_df in (
        sales_detail(star, february),
        get_saved_selection_lines(star, february.as_saved(spark)),
    ):
        assert lines_df.select("item_id").collect() == [(2,)]


def test_file_ingestion_is_incremental_and_idempotent(spark, tmp_path):
    """Line 2 conflicts with its order header but still reserves its ID, so it is a duplicate in the second file."""
    lines_by_file = {
        "a.tsv": [make_raw_line(1), make_raw_line(2, city="Elsewhere")],
        "b.tsv": [
            make_raw_line(2),
            make_raw_line(3, city="Elsewhere"),
            make_raw_line(4, product_id="P-2"),
            make_raw_line(5, sales="0"),
        ],
    }
    (inbox := tmp_path / "inbox").mkdir()
    for name, lines in lines_by_file.items():
        (inbox / name).write_text(to_tsv(lines))
        assert command(tmp_path, "ingest", "--source", inbox) == {"new_files": 1}
    assert command(tmp_path, "ingest", "--source", inbox) == {"new_files": 0}

    snapshot = TableStore(spark, tmp_path / "warehouse").snapshot()
    assert snapshot.manifest["number"] == 2
    assert sorted(snapshot.read(FILE_LEDGER).collect()) == [
        ("a.tsv", True, 1, 1, 1, 1, 1, 10.5),
        ("b.tsv", True, 1, 3, 0, 1, 0, 10.5),
    ]
    assert sorted(
        snapshot.read(QUARANTINED_RECORDS).select("row_id", "reason").collect()
    ) == [
        ("2", "conflicting_header"),
        ("2", "repeated_row_id"),
        ("3", "conflicting_header"),
        ("5", "sales_not_positive"),
    ]
    assert snapshot.read(ORDERS).select("item_count", "sales_total").collect() == [
        (2, 21)
    ]
    for table, rebuilt_df in marts.build_summary_tables(snapshot.star()).items():
        assert_same_rows(snapshot.read(table).collect(), rebuilt_df.collect())


def test_change_feed_applies_each_weekly_batch_once(spark, three_months):
    """January 5 is a Sunday, so the two changes fall in different weeks."""
    timestamps = [datetime(2025, 1, 5, 23, 59, 59), datetime(2025, 1, 6)]
    feed_df = make_df(
        spark,
        LINE_CHANGES,
        [
            (item_id, ts, ts, "delete", item_id)
            for item_id, ts in enumerate(timestamps, start=1)
        ],
    )
    assert weekly.refresh_from_feed(feed_df, three_months, today=date(2025, 1, 12)) == [
        date(2024, 12, 30)
    ]
    assert weekly.refresh_from_feed(feed_df, three_months, today=date(2025, 1, 13)) == [
        date(2025, 1, 6)
    ]
    assert weekly.refresh_from_feed(feed_df, three_months) == []
    assert sorted(row[1:] for row in three_months.read(weekly.RUN_LOG).collect()) == [
        *((1, 0, 1, 1, 1, 10.5, 3.25, 10.5, 10.5), (1, 0, 2, 2, 2, 21, 6.5, 21, 21))
    ]


def test_batch_with_order_date_change_and_insert_writes_each_fact_table_once(
    spark, three_months, tmp_path
):
    snapshot = three_months.snapshot()
    ts = datetime(2025, 1, 1)
    stored_line = (
        snapshot.read(ITEMS)
        .join(snapshot.read(ORDERS), "order_id")
        .filter("item_id = 2")
        .first()
        .asDict()
    )
    metadata = {
        "change_id": 1,
        "changed_at": ts,
        "received_at": ts,
        "change_type": "insert",
        "item_id": 4,
    }
    change = {**stored_line, **metadata, "order_date": date(2023, 3, 9)}
    weekly.refresh_from_feed(
        make_df(spark, LINE_CHANGES, [change, change]), three_months
    )

    star = three_months.snapshot().star()
    item_months = sorted(star.order_items.select("item_id", "order_month").collect())
    assert item_months == [(1, 202301), (2, 202303), (3, 202303), (4, 202303)]
    assert three_months.read(weekly.RUN_LOG).first()[1:] == (
        1,
        0,
        3,
        4,
        3,
        42,
        13,
        42,
        42,
    )
    for table, rebuilt_df in marts.build_summary_tables(star).items():
        assert_same_rows(three_months.read(table).collect(), rebuilt_df.collect())
    for fact_table in (ORDERS, ITEMS):
        assert (
            len(list(tmp_path.glob(f"warehouse/release=2-*/write={fact_table.name}-*")))
            == 1
        )


def make_change(
    store: TableStore,
    change_id: int,
    day: int,
    change_type: str,
    item_id: int,
    **overrides,
) -> dict:
    """Build a change record received on ``day`` of January 2025, based on line 2 with ``overrides`` applied."""
    snapshot = store.snapshot()
    ts = datetime(2025, 1, day)
    line = (
        snapshot.read(ITEMS)
        .join(snapshot.read(ORDERS), "order_id")
        .filter("item_id = 2")
        .first()
        .asDict()
    )
    metadata = {
        "change_id": change_id,
        "changed_at": ts,
        "received_at": ts,
        "change_type": change_type,
    }
    return {**line, **metadata, "item_id": item_id, **overrides}


def test_order_line_lookup_skips_data_in_other_partitions(
    spark, three_months, tmp_path
):
    other_month_files = list(
        tmp_path.glob(
            f"warehouse/*/write={ITEMS.name}-*/order_month=20230[13]/*.parquet"
        )
    )
    assert len(other_month_files) == 2
    for file in other_month_files:
        # Zero out the row groups so that any scan that reads more than the Parquet footer fails.
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        Location(spark, file).write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
    order_ids_df = make_df(spark, "order_id string", [("O-2",), ("O-9",)])
    with three_months.release() as release:
        lines_df = updating.lookup_order_lines(
            release,
            order_ids_df,
            updating.lookup_fact_rows(release, ORDERS, order_ids_df),
        )
    assert lines_df.select("item_id", "order_month").collect() == [(2, 202302)]


def test_change_feed_handles_duplicate_orphaned_and_null_key_lines(
    spark, three_months, tmp_path
):
    """Line 2 is duplicated, line 7 has no order, and a null-ID line is orphaned for a week while order O-1 is deleted."""
    snapshot = three_months.snapshot()
    line = snapshot.read(ITEMS).filter("item_id = 2").first().asDict()
    edge_cases = [
        {},
        {"item_id": None, "order_id": "O-1"},
        {"item_id": 7, "order_id": "O-7", "product_id": None},
    ]
    items_df = snapshot.read(ITEMS).union(
        make_df(spark, ITEMS, [line | overrides for overrides in edge_cases])
    )
    store = TableStore(spark, tmp_path / "odd")
    updating.store_warehouse(snapshot.star()._replace(order_items=items_df), store)
    changes = [make_change(three_months, 1, 1, "delete", 1)]
    changes += [
        make_change(three_months, n, 8, "insert", n, order_id=f"O-{n - 10}")
        for n in (11, 12, 17)
    ]
    assert weekly.refresh_from_feed(make_df(spark, LINE_CHANGES, []), store) == []
    weekly.refresh_from_feed(make_df(spark, LINE_CHANGES, changes + changes), store)

    orders = sorted(
        store.read(ORDERS).select("order_id", "item_count", "sales_total").collect()
    )
    assert orders == [
        ("O-1", 1, 21),
        ("O-2", 3, 31.5),
        ("O-3", 1, 10.5),
        ("O-7", 2, 21),
    ]
    assert dict(store.read(PRODUCT_SALES).select("product_id", "lines").collect()) == {
        "P-1": 7,
        None: 1,
    }
    assert [row[1:5] for row in sorted(store.read(weekly.RUN_LOG).collect())] == [
        (1, 0, 2, 5),
        (3, 0, 4, 8),
    ]


def test_null_received_at_fails_before_any_batch_is_applied(spark, three_months):
    changes = [
        make_change(three_months, 1, 1, "delete", 1),
        make_change(three_months, 2, 1, "delete", 2, received_at=None),
    ]
    with pytest.raises((TypeError, ValueError)):
        weekly.refresh_from_feed(make_df(spark, LINE_CHANGES, changes), three_months)
    assert not three_months.snapshot().has(weekly.RUN_LOG)


@pytest.fixture
def undated_lines(spark, tmp_path):
    """Yield a store with 40,000 lines in one partition, with Spark configured so that it is too large for one task."""
    columns = "id AS item_id", "string(id) AS order_id", "'P-1' AS product_id"
    measures = (
        f"1 AS {name}" for name in ("sales_amount", "quantity", "discount", "profit")
    )
    store = TableStore(spark, tmp_path)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, settings):
        store.replace_all(
            {
                ITEMS: spark.range(40_000, numPartitions=8).selectExpr(
                    *columns, *measures
                )
            }
        )
        yield store


def count_lines_per_file(store: TableStore) -> list[int]:
    return [
        line_count
        for _, line_count in store.read(ITEMS)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]


def test_undated_lines_are_written_by_multiple_tasks(undated_lines):
    assert count_lines_per_file(undated_lines) == [5000] * 8


def test_record_parsing_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys
):
    (tmp_path / "a.tsv").write_text(to_tsv([make_raw_line(1)]))
    records_df = read_sales_tsv(spark, str(tmp_path)).records
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        records_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
