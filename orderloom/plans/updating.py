"""Incrementally update warehouse tables and their summaries within a release.

Summaries are updated from signed deltas of the inserted and deleted rows, which avoids re-aggregating the fact tables.
Customer and product totals include ids missing from the dimensions, because those may arrive in a later batch.
Tables that do not exist in the store are skipped.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.fields import any_null
from orderloom.operators import marts
from orderloom.operators.frames import union_all
from orderloom.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    prefilter_if_large,
)
from orderloom.schemas import (
    CUSTOMER_SALES,
    CUSTOMER_SUMMARY,
    CUSTOMERS,
    DAILY_SALES,
    ITEMS,
    ORDERS,
    PRODUCT_SALES,
    PRODUCTS,
    TOP_PRODUCTS,
    Partitioning,
    StarSchema,
    Table,
)
from orderloom.scratch import materialize
from orderloom.session import run_concurrently
from orderloom.sources.store import Release, TableStore

# SQL expressions for the contribution of a single order or line to each aggregate.
_ORDER_MEASURES = {
    "orders_count": "1",
    "revenue": "sales_total",
    "profit": "profit_total",
}
_LINE_MEASURES = {
    "lines": "1",
    "units_sold": "quantity",
    "revenue": "sales_amount",
    "profit": "profit",
}


class AffectedRows(NamedTuple):
    """Existing ``lines`` and ``orders`` affected by a batch, and all lines of those orders, with partition columns."""

    lines: DataFrame
    orders: DataFrame
    order_lines: DataFrame


def store_warehouse(star: StarSchema, store: TableStore) -> None:
    """Write an existing star schema without validation and build its summaries."""
    with store.release() as release:
        dated_items = lookup_join(
            star.order_items.drop("order_date"),
            _select_order_dates(star.orders),
            "order_id",
            "left",
        )
        release.replace_all({**dict(star.tables()), ITEMS: dated_items})
        rebuild_summaries(release)


def rebuild_summaries(release: Release) -> None:
    """Fully recompute the summaries from both fact tables."""
    star = release.star()

    def rebuild_customer_summaries() -> None:
        release.replace(CUSTOMER_SALES, marts.customer_sales(star.orders))
        release.replace(
            CUSTOMER_SUMMARY,
            marts.customer_summary_from_sales(
                star.customers, release.read(CUSTOMER_SALES)
            ),
        )

    def rebuild_product_summaries() -> None:
        release.replace(PRODUCT_SALES, marts.product_sales(star.order_items))
        _rebuild_top_products(release)

    rebuild_daily_sales = partial(
        release.replace, DAILY_SALES, marts.daily_sales(star.orders)
    )
    run_concurrently(
        release.spark,
        rebuild_customer_summaries,
        rebuild_product_summaries,
        rebuild_daily_sales,
    )


def with_order_dates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each line's ``order_date``, or null if no order matches. Lines are partitioned by the month of this date."""
    return lookup_join(
        items.drop("order_date"), _select_order_dates(orders), "order_id", "left"
    )


def update_customers(release: Release, rows: DataFrame, summarize: bool = True) -> None:
    release.upsert(CUSTOMERS, rows)
    if summarize and release.has(CUSTOMER_SUMMARY):
        _ensure_totals(release)
        _update_customer_summary(release, rows)


def update_products(release: Release, rows: DataFrame, summarize: bool = True) -> None:
    release.upsert(PRODUCTS, rows)
    if summarize and release.has(TOP_PRODUCTS):
        _ensure_totals(release)
        _rebuild_top_products(release)


def lookup_fact_rows(release: Release, fact_table: Table, keys: DataFrame) -> DataFrame:
    """Return fact rows matching ``keys`` with their partition column, materialized so later steps share one scan."""
    return materialize(
        release.read(fact_table, with_partition=True).join(
            keys, list(fact_table.key), "left_semi"
        ),
        "replaced",
    )


def lookup_order_lines(
    release: Release, order_ids: DataFrame, orders: DataFrame
) -> DataFrame:
    """Materialize all lines for ``order_ids``, including the partition column.

    ``orders`` is the result of :func:`lookup_fact_rows` for those ids. Lines are stored in their order's
    month partition or in the null partition, so the other partitions are pruned.
    """
    lines = release.read(ITEMS, with_partition=True)
    month = F.col(ITEMS.partitioning.name)
    # Safe to collect: there is at most one row per calendar month.
    months = [value for (value,) in orders.select(month).dropna().distinct().collect()]
    partition_filter = month.isin(months) | month.isNull()
    # Lines with a null key are not counted, so they can be orphaned. File statistics skip partitions without null keys.
    null_key_lines = lines.filter(~partition_filter & any_null(ITEMS.key))
    return materialize(
        lookup_join(
            lines.filter(partition_filter).union(null_key_lines),
            order_ids,
            "order_id",
            "left_semi",
        ),
        "lines",
    )


def extend_model(
    release: Release, added: StarSchema, old_orders: DataFrame | None = None
) -> None:
    """Upsert a batch that preserves existing order dates and contains only new lines, each with its order date.

    No line changes partition or is replaced, so products and lines are written concurrently with customers and
    orders. Every added customer must have an added order, because summaries are written only once, with the facts.
    ``old_orders`` is an optional precomputed result of :func:`lookup_fact_rows` for the added orders.
    """
    _ensure_totals(release)
    empty_lines = release.read(ITEMS, with_partition=True).limit(0)

    def update_customers_and_orders() -> None:
        update_customers(release, added.customers, summarize=False)
        update_orders(release, added.orders, old=old_orders, move_lines=False)

    def update_products_and_items() -> None:
        update_products(release, added.products, summarize=False)
        update_items(
            release,
            added.order_items,
            old=empty_lines,
            dated=added.order_items,
            all_new=True,
        )

    run_concurrently(
        release.spark, update_customers_and_orders, update_products_and_items
    )


def update_facts(
    release: Release, orders: DataFrame, lines: DataFrame, before: AffectedRows
) -> None:
    """Upsert recomputed ``orders`` and changed ``lines`` concurrently, writing each fact table only once.

    Orders with an ``item_count`` of 0 and lines flagged as ``deleted`` are removed.
    """
    _ensure_totals(release)
    remaining_orders = orders.filter("item_count > 0")

    def upsert_items() -> None:
        moved_orders = _find_orders_changing_month(before.orders, remaining_orders)
        lines_to_move = None
        if not moved_orders.isEmpty():
            moved_order_lines = lookup_join(
                before.order_lines, moved_orders, "order_id"
            )
            lines_to_move = materialize(
                moved_order_lines.join(lines, "item_id", "left_anti"), "moving"
            )
        update_items(
            release,
            lines,
            "deleted",
            before.lines,
            with_order_dates(lines, remaining_orders),
            lines_to_move,
        )

    upsert_orders = partial(
        update_orders,
        release,
        orders,
        "item_count = 0",
        before.orders,
        move_lines=False,
    )
    run_concurrently(release.spark, upsert_orders, upsert_items)


def update_orders(
    release: Release,
    rows: DataFrame,
    delete_when: str = "false",
    old: DataFrame | None = None,
    move_lines: bool = True,
) -> None:
    """Upsert ``rows``, replacing the ``old`` ones. If an order changes month, its lines move to the new partition."""
    _ensure_totals(release)
    old = lookup_fact_rows(release, ORDERS, rows) if old is None else old
    new = rows.filter(f"NOT ({delete_when})")
    deltas = _build_signed_deltas(
        old, new, ["order_date", "customer_id"], _ORDER_MEASURES
    )

    def update_daily_sales() -> None:
        updated_totals = marts.with_average_order_value(
            _apply_deltas(release, DAILY_SALES, deltas)
        )
        release.upsert(DAILY_SALES, updated_totals, delete_when="orders_count = 0")

    def update_customer_summaries() -> None:
        updated_totals = _apply_deltas(release, CUSTOMER_SALES, deltas)
        affected_customers = filter_by_batch_keys(
            release.read(CUSTOMERS), updated_totals, "customer_id"
        )
        summary = marts.customer_summary_from_sales(
            affected_customers, updated_totals.filter("orders_count != 0")
        )
        run_concurrently(
            release.spark,
            partial(
                release.upsert,
                CUSTOMER_SALES,
                updated_totals,
                delete_when="orders_count = 0",
            ),
            partial(release.upsert, CUSTOMER_SUMMARY, summary),
        )

    def move_order_lines() -> None:
        moved_orders = _find_orders_changing_month(old, new)
        if not moved_orders.isEmpty():
            release.upsert(
                ITEMS, lookup_join(release.read(ITEMS), moved_orders, "order_id")
            )

    dependent_updates = {
        DAILY_SALES: update_daily_sales,
        CUSTOMER_SUMMARY: update_customer_summaries,
        **({ITEMS: move_order_lines} if move_lines else {}),
    }
    steps = [step for table, step in dependent_updates.items() if release.has(table)]
    run_concurrently(
        release.spark, partial(release.upsert, ORDERS, rows, delete_when, old), *steps
    )


def update_items(
    release: Release,
    rows: DataFrame,
    delete_when: str = "false",
    old: DataFrame | None = None,
    dated: DataFrame | None = None,
    moving: DataFrame | None = None,
    all_new: bool = False,
) -> None:
    """Upsert ``rows`` into their orders' current month partitions, replacing the ``old`` ones.

    ``dated`` optionally provides the same rows with order dates already joined. ``moving`` lines keep their
    values and are moved to the partition of their ``order_date`` in the same write. If ``all_new`` is set,
    the rows are appended, which avoids reading the existing lines in the target partitions.
    """
    _ensure_totals(release)
    if old is None and release.has(TOP_PRODUCTS):
        old = lookup_fact_rows(release, ITEMS, rows)
    if dated is None and release.has(ORDERS):
        dated = with_order_dates(
            rows, filter_by_batch_keys(release.read(ORDERS), rows, "order_id")
        )
    elif dated is None:
        dated = rows.drop("order_date")
    moving_dfs = [] if moving is None else [moving]
    incoming_rows = union_all([dated, *moving_dfs])
    replaced_rows = None if old is None else union_all([old, *moving_dfs])

    def update_product_summaries() -> None:
        deltas = _build_signed_deltas(
            old, rows.filter(f"NOT ({delete_when})"), ["product_id"], _LINE_MEASURES
        )
        release.upsert(
            PRODUCT_SALES,
            _apply_deltas(release, PRODUCT_SALES, deltas),
            delete_when="lines = 0",
        )
        _rebuild_top_products(release)

    def write_lines() -> None:
        if all_new:
            release.append(ITEMS, incoming_rows)
        else:
            release.upsert(ITEMS, incoming_rows, delete_when, replaced_rows)

    steps = [update_product_summaries] if release.has(TOP_PRODUCTS) else []
    run_concurrently(release.spark, write_lines, *steps)


TABLE_UPDATERS = {
    CUSTOMERS: update_customers,
    PRODUCTS: update_products,
    ORDERS: update_orders,
    ITEMS: update_items,
}


def quarantine(release: Release, name: str, rejected: DataFrame) -> None:
    """Write ``rejected`` rows to a quarantine table, using a content hash as ``batch_id`` so replays are idempotent."""
    (batch_id,) = rejected.selectExpr(
        "coalesce(shiftrightunsigned(bit_xor(xxhash64(*)), 1), 0)"
    ).first()
    rows = rejected.withColumn("batch_id", F.lit(batch_id).cast("long"))
    batch_partitioning = Partitioning("batch", "batch_id", "batch_id")
    release.upsert(
        Table(name, dict(rows.dtypes), ("batch_id",), partitioning=batch_partitioning),
        rows,
    )


def _select_order_dates(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_date")


def _find_orders_changing_month(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the id and new date of each order whose month changed."""
    old_dates = old.selectExpr("order_id", "order_date AS old_date")
    moved_orders = new.join(old_dates, "order_id").filter(
        "trunc(order_date, 'month') != trunc(old_date, 'month')"
    )
    return materialize(_select_order_dates(moved_orders), "moved")


def _build_signed_deltas(
    old: DataFrame, new: DataFrame, key_columns: list[str], measures: dict[str, str]
) -> DataFrame:
    """Return deltas that subtract the measures of the ``old`` rows and add those of the ``new`` rows."""
    return union_all(
        df.selectExpr(
            *key_columns,
            *(f"{sign} * {expr} AS {name}" for name, expr in measures.items()),
        )
        for df, sign in ((old, "-1BD"), (new, "1BD"))
    )


def _apply_deltas(
    release: Release, totals_table: Table, deltas: DataFrame
) -> DataFrame:
    """Return the stored totals with ``deltas`` applied, for the affected keys only."""
    (key,), measures = totals_table.key, [
        name for name in totals_table.attributes if name in deltas.columns
    ]
    existing_totals = prefilter_if_large(
        release.read(totals_table).select(key, *measures).dropna(subset=key),
        deltas,
        key,
    )
    combined = union_all(
        [deltas.selectExpr(key, *measures, "true AS entered"), existing_totals]
    )
    sum_exprs = (
        F.sum(name).cast(totals_table.types[name]).alias(name) for name in measures
    )
    aggregated = combined.groupBy(key).agg(
        *sum_exprs, F.bool_or("entered").alias("entered")
    )
    return materialize(aggregated.filter("entered").drop("entered"), "adjusted")


def _ensure_totals(release: Release) -> None:
    """Backfill the totals that the summaries depend on, which are missing if the store was loaded table by table."""
    if release.has(CUSTOMER_SUMMARY) and not release.has(CUSTOMER_SALES):
        release.replace(CUSTOMER_SALES, marts.customer_sales(release.read(ORDERS)))
    if release.has(TOP_PRODUCTS) and not release.has(PRODUCT_SALES):
        release.replace(PRODUCT_SALES, marts.product_sales(release.read(ITEMS)))


def _update_customer_summary(release: Release, changed_customers: DataFrame) -> None:
    customers, sales = (
        filter_by_batch_keys(release.read(table), changed_customers, "customer_id")
        for table in (CUSTOMERS, CUSTOMER_SALES)
    )
    release.upsert(
        CUSTOMER_SUMMARY, marts.customer_summary_from_sales(customers, sales)
    )


def _rebuild_top_products(release: Release) -> None:
    release.replace(
        TOP_PRODUCTS,
        marts.top_products_from_sales(
            release.read(PRODUCT_SALES), release.read(PRODUCTS)
        ),
    )
