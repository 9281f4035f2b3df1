"""Incrementally ingest each new file exactly once, recording per-file load metrics in a ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import sum_counts, total
from orderloom.operators import cleaning, modelling
from orderloom.operators.frames import first_per_key, union_all
from orderloom.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    prefilter_if_large,
)
from orderloom.operators.sizing import fits_broadcast, is_simple_scan
from orderloom.plans import updating
from orderloom.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_HEADER,
    ORDERS,
    PRODUCTS,
    TOTAL_MONEY,
    WAREHOUSE_TABLES,
    StarSchema,
    Table,
)
from orderloom.scratch import materialize, scratch_scope
from orderloom.session import run_concurrently
from orderloom.sources.landing import RawZone
from orderloom.sources.order_files import RECORD_POSITION, OrderFiles, read_order_files
from orderloom.sources.store import Release, TableStore

QUARANTINED_RECORDS = "quarantined_records"

_LEDGER_COUNT_COLUMNS = (
    "loaded_lines",
    "quarantined_lines",
    "new_customers",
    "new_products",
    "new_orders",
)
FILE_LEDGER = Table(
    "file_ledger",
    {
        "file_name": "string",
        "accepted": "boolean",
        **dict.fromkeys(_LEDGER_COUNT_COLUMNS, "bigint"),
        "revenue": TOTAL_MONEY,
    },
    ("file_name",),
)
# Row IDs of lines quarantined for a conflicting header. They count as used even though no stored line has them.
_WITHHELD_IDS = Table("withheld_row_ids", {"row_id": "bigint"}, ("row_id",))


def ingest_new_files(raw_zone: RawZone, store: TableStore) -> int:
    """Load all landed files not yet in the ledger in one release, and return the file count.

    Existing lines take precedence over new ones. A line is quarantined if it fails validation, duplicates an
    earlier row ID, or conflicts with its order's first header; any other line may extend an existing order.
    A rejected file is recorded with zero counts. If files arrive in name order, the result does not depend
    on how they are batched into runs.
    """
    with scratch_scope(store.spark), store.release() as release:
        release.ensure(*WAREHOUSE_TABLES, FILE_LEDGER, _WITHHELD_IDS)
        new_files = materialize(
            raw_zone.files().join(release.read(FILE_LEDGER), "file_name", "left_anti"),
            "arrived",
        )
        if file_count := new_files.count():
            _ingest_files(release, read_order_files(raw_zone, new_files))
        else:
            release.abandon()
    return file_count


def _ingest_files(release: Release, files: OrderFiles) -> None:
    position_cols = list(RECORD_POSITION)
    raw = materialize(files.records, "records")
    clean = materialize(cleaning.clean_sales(raw), "clean")
    existing_orders = _lookup_existing_orders(release, clean)
    violations = materialize(
        _find_key_violations(release, clean, existing_orders), "key-breakers"
    )
    rejected = union_all(
        [cleaning.find_rejected_lines(raw), raw.join(violations, position_cols)]
    )
    valid_lines = _exclude_quarantined_lines(clean, violations)
    new_dim_rows = (
        _find_new_dimension_rows(release, dimension, valid_lines)
        for dimension in (CUSTOMERS, PRODUCTS)
    )
    customers, products, orders, rejected = _materialize_all(
        *new_dim_rows, _merge_order_totals(existing_orders, valid_lines), rejected
    )
    replaced_orders = materialize(
        existing_orders.join(orders, "order_id", "left_semi"), "replaced"
    )

    ledger_entries = [
        files.checks.select("file_name", "accepted"),
        valid_lines.selectExpr("file_name", "1 AS loaded_lines", "sales"),
        rejected.selectExpr("file_name", "1 AS quarantined_lines"),
        customers.selectExpr("file_name", "1 AS new_customers"),
        products.selectExpr("file_name", "1 AS new_products"),
        orders.filter("is_new").selectExpr("file_name", "1 AS new_orders"),
    ]
    ledger = (
        union_all(ledger_entries)
        .groupBy("file_name")
        .agg(
            F.max("accepted").alias("accepted"),
            *(sum_counts(name).alias(name) for name in _LEDGER_COUNT_COLUMNS),
            total("sales").alias("revenue"),
        )
    )
    header_conflicts = clean.join(
        violations.filter("reason = 'conflicting_header'"), position_cols, "left_semi"
    )

    increment = StarSchema(
        customers,
        products,
        orders,
        modelling.fact_order_items(valid_lines, "order_date"),
    )
    run_concurrently(
        release.spark,
        partial(updating.extend_model, release, increment, replaced_orders),
        # Materialize the ledger because an upsert reads its input twice, once just for the keys.
        lambda: release.upsert(FILE_LEDGER, materialize(ledger, "ledger")),
        partial(release.upsert, _WITHHELD_IDS, header_conflicts),
        partial(updating.quarantine, release, QUARANTINED_RECORDS, rejected),
    )


def _lookup_existing_orders(release: Release, clean: DataFrame) -> DataFrame:
    """Return the batch's existing orders with their partition column. No later step searches the orders fact table."""
    matched = filter_by_batch_keys(
        release.read(ORDERS, with_partition=True), clean, "order_id"
    )
    # For a new warehouse, Spark knows the result is empty and also eliminates the downstream joins.
    return matched if is_simple_scan(matched) else materialize(matched, "standing")


def _find_key_violations(
    release: Release, clean: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Return the position and ``reason`` of lines that violate a key, within the batch or against stored data."""
    used_ids = (
        release.read(ITEMS)
        .selectExpr("item_id AS row_id")
        .union(release.read(_WITHHELD_IDS))
    )
    used_ids = materialize(filter_by_batch_keys(used_ids, clean, "row_id"), "taken")
    # Treat each existing header as a line with a null ID and position, so it sorts before all new lines.
    headers = existing_orders.select("order_id", *ORDER_HEADER)
    columns = [*RECORD_POSITION, "row_id", *headers.columns]
    if used_ids.isEmpty():
        return modelling.key_breakers(
            union_all([clean, headers]).select(columns), RECORD_POSITION
        )
    duplicates = lookup_join(clean, used_ids, "row_id", "left_semi").selectExpr(
        *RECORD_POSITION, "'repeated_row_id'"
    )
    candidates = union_all(
        [lookup_join(clean, used_ids, "row_id", "left_anti"), headers]
    )
    candidates = materialize(candidates.select(columns), "contenders")
    return modelling.key_breakers(candidates, RECORD_POSITION).union(duplicates)


def _exclude_quarantined_lines(clean: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the lines without key violations, in a form that is cheap to read once per target table."""
    if violations.isEmpty():
        return clean
    valid_lines = clean.join(violations, list(RECORD_POSITION), "left_anti")
    # A broadcast anti join is as cheap as a filter; otherwise materialize to avoid one shuffle per table.
    return (
        valid_lines
        if fits_broadcast(violations)
        else materialize(valid_lines, "loadable")
    )


def _find_new_dimension_rows(
    release: Release, dimension: Table, lines: DataFrame
) -> DataFrame:
    """Return the rows to insert into a dimension, each with the ``file_name`` of its first line."""
    (key,) = dimension.key
    first_rows = first_per_key(
        lines, [key], RECORD_POSITION, [*dimension.attributes, "file_name"]
    )
    return first_rows.join(
        prefilter_if_large(release.read(dimension), lines, key), key, "left_anti"
    )


def _merge_order_totals(existing_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` by order and add any existing item count and totals.

    New orders are flagged with ``is_new`` and carry the name of the first file they appear in.
    """
    deltas = lines.selectExpr(
        "order_id",
        *ORDER_HEADER,
        "file_name",
        "1L AS item_count",
        "sales AS sales_total",
        "profit AS profit_total",
    )
    return (
        union_all(
            [
                deltas,
                filter_by_batch_keys(
                    existing_orders.select(*ORDERS.columns), lines, "order_id"
                ),
            ]
        )
        .groupBy("order_id", *ORDER_HEADER)
        .agg(
            F.sum("item_count").alias("item_count"),
            *(total(name).alias(name) for name in ("sales_total", "profit_total")),
            F.min("file_name").alias("file_name"),
            F.expr("count(file_name) = count(*) AS is_new"),
        )
    )


def _materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df, "ingest") for df in dfs)
    )
