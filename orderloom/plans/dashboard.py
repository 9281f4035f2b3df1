"""Dashboard jobs: publish metrics for the saved selections and export the detail of a single selection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from orderloom.operators import dashboard
from orderloom.operators.selection import (
    Selection,
    filter_dimensions,
    filter_options,
    join_selected_order_lines,
    match_orders_to_selections,
    sales_detail,
)
from orderloom.schemas import StarSchema, Table
from orderloom.scratch import materialize, scratch_scope
from orderloom.session import run_concurrently
from orderloom.sources.exports import ExportFolder
from orderloom.sources.store import Release, TableStore

DETAIL_EXPORT = "sales_detail"


def publish_snapshot(
    star: StarSchema, selections: DataFrame, store: TableStore
) -> None:
    """Publish all dashboard tables in one release, so a page never mixes two snapshots.

    The tables are ``filter_options``, and for every selection ``kpis``, ``period_kpis``, ``kpi_period_change``,
    ``daily_trend``, ``product_performance``, ``customer_performance``, ``dimension_breakdowns``, ``leaders``,
    ``top_products`` and ``top_customers``.
    """
    _publish_dashboard_tables(star, star, selections, store)


def selection_summary(
    star: StarSchema, selection: Selection, store: TableStore
) -> None:
    """Publish the :func:`publish_snapshot` tables for one ad hoc selection, pushing its filters down to the scans."""
    orders, products = (
        filter_dimensions(df, selection) for df in (star.orders, star.products)
    )
    _publish_dashboard_tables(
        star,
        star._replace(orders=orders, products=products),
        selection.as_saved(store.spark),
        store,
    )


def _publish_dashboard_tables(
    full_star: StarSchema, star: StarSchema, selections: DataFrame, store: TableStore
) -> None:
    """Write the dashboard tables. Lines are aggregated once by order and category; only products need a second pass."""
    with scratch_scope(store.spark), store.release() as release:
        periods = dashboard.build_comparison_periods(selections, full_star.orders)
        lines = join_selected_order_lines(
            star,
            materialize(match_orders_to_selections(star, periods), "picked"),
            periods,
        )

        def write_products() -> None:
            performance = dashboard.product_performance(
                lines.filter("is_current"), star.products
            )
            performance = _write_and_read_back(
                release, "product_performance", performance
            )
            _write_and_read_back(
                release,
                "top_products",
                dashboard.top_n_products(performance, selections),
            )

        write_options = partial(
            _write_and_read_back,
            release,
            "filter_options",
            filter_options(full_star.orders, full_star.products),
        )
        write_orders = partial(
            _write_order_metrics, release, lines, periods, star.customers
        )
        run_concurrently(store.spark, write_orders, write_products, write_options)


def _write_order_metrics(
    release: Release, lines: DataFrame, periods: DataFrame, customers: DataFrame
) -> None:
    order_categories = materialize(
        dashboard.aggregate_order_categories(lines, dashboard.PERIOD_KEYS), "shares"
    )
    current = order_categories.filter("is_current")

    def write_kpis() -> None:
        period_kpis = _write_and_read_back(
            release,
            "period_kpis",
            dashboard.kpi_summary(order_categories, periods, dashboard.PERIOD_KEYS),
        )
        _write_and_read_back(
            release, "kpis", period_kpis.filter("is_current").drop("is_current")
        )
        _write_and_read_back(
            release, "kpi_period_change", dashboard.period_change_from_kpis(period_kpis)
        )

    def write_customers() -> None:
        performance = _write_and_read_back(
            release,
            "customer_performance",
            dashboard.customer_performance(current, customers),
        )
        _write_and_read_back(
            release,
            "top_customers",
            dashboard.customer_concentration(performance, customers),
        )

    def write_breakdowns() -> None:
        breakdowns = run_concurrently(
            release.spark,
            partial(
                _write_and_read_back,
                release,
                "dimension_breakdowns",
                dashboard.dimension_breakdowns(current),
            ),
            partial(
                _write_and_read_back,
                release,
                "daily_trend",
                dashboard.daily_trend(current),
            ),
        )
        _write_and_read_back(
            release, "leaders", dashboard.leaders_from_breakdowns(*breakdowns)
        )

    run_concurrently(release.spark, write_kpis, write_customers, write_breakdowns)


def export_sales_detail(
    star: StarSchema, selection: Selection, exports: ExportFolder
) -> DataFrame:
    """Export the selected lines as ``sales_detail``, sorted by date, order and line, and read the export back."""
    with scratch_scope(exports.spark):
        # Materialize first: a global sort samples its input, which would run the join twice.
        detail = materialize(sales_detail(star, selection), "detail")
        exports.replace_all(
            {DETAIL_EXPORT: detail.orderBy("order_date", "order_id", "item_id")}
        )
    return exports.read(DETAIL_EXPORT, Table.like(DETAIL_EXPORT, detail))


def _write_and_read_back(release: Release, name: str, rows: DataFrame) -> DataFrame:
    release.replace(Table.like(name, rows), rows)
    return release.read(name)
