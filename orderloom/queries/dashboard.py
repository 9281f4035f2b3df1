"""Dashboard queries for filter options and the metrics of saved and ad hoc selections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import dashboard
from orderloom.operators.frames import as_scalar_subquery, union_all
from orderloom.operators.selection import (
    FILTERS,
    Selection,
    filter_options,
    get_previous_period_detail,
    get_saved_selection_lines,
    get_selected_lines,
)
from orderloom.plans import dashboard as jobs
from orderloom.queries.support import create_scratch_store, create_scratch_warehouse
from orderloom.schemas import SELECTIONS, StarSchema
from orderloom.scratch import checkpoint, create_scratch_folder
from orderloom.sources.dataset import read_star, read_table
from orderloom.sources.exports import ExportFolder

EXAMPLE_SELECTION = Selection(
    start_date=date(2023, 1, 1),
    end_date=date(2024, 6, 30),
    cities=("Brelmouth", "Tavrenford", "Oskwick", "Port Ulvane"),
    categories=("Stationery", "Kitchen", "Electronics"),
    segments=("Household", "Business"),
    regions=("Coastal", "Highland", "Riverside"),
    ship_modes=("Economy Road", "Tracked Parcel"),
)


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date bounds and the available values for the five filters."""
    star = read_star(spark, data_dir)
    return filter_options(star.orders, star.products)


def sales_detail_export(
    spark: SparkSession, data_dir: str, selection: Selection = EXAMPLE_SELECTION
) -> DataFrame:
    """Export a selection's lines with order, customer and product attributes, and read them back."""
    exports = ExportFolder(spark, create_scratch_folder(spark, "exports"))
    return jobs.export_sales_detail(read_star(spark, data_dir), selection, exports)


def previous_period_detail(
    spark: SparkSession, data_dir: str, selection: Selection = EXAMPLE_SELECTION
) -> DataFrame:
    """Return the lines matching a selection's filters in the immediately preceding period of equal length."""
    return get_previous_period_detail(read_star(spark, data_dir), selection)


def selection_summary(
    spark: SparkSession, data_dir: str, selection: Selection = EXAMPLE_SELECTION
) -> DataFrame:
    """Persist all metrics for an ad hoc selection and return its totals and breakdowns by day and dimension."""
    store = create_scratch_store(spark)
    jobs.selection_summary(read_star(spark, data_dir), selection, store)
    snapshot = store.snapshot()
    measures = ("orders", "revenue", "profit")
    grand_total = snapshot.read("kpis").selectExpr(
        "'total' AS dimension", "'all' AS value", *measures
    )
    daily_totals = snapshot.read("daily_trend").selectExpr(
        "'order_date' AS dimension", "string(order_date) AS value", *measures
    )
    return union_all(
        [
            grand_total,
            daily_totals,
            snapshot.read("dimension_breakdowns").select(
                "dimension", "value", *measures
            ),
        ]
    )


def product_performance(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute units, revenue, profit and mean discount per product name for a selection."""
    star = read_star(spark, data_dir)
    return dashboard.product_performance(
        get_selected_lines(star, selection), star.products
    ).drop("selection_id")


def customer_performance(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute order count, revenue and profit per customer and delivery city for a selection."""
    star = read_star(spark, data_dir)
    return dashboard.customer_performance(
        get_selected_lines(star, selection), star.customers
    ).drop("selection_id")


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist all metrics for every saved selection and return the headline KPIs."""
    store = create_scratch_store(spark)
    jobs.publish_snapshot(*_read_inputs(spark, data_dir), store)
    return store.read("kpis")


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dashboard release from a stored warehouse and summarize its contents per saved selection."""
    store = create_scratch_store(spark)
    selections = read_table(spark, data_dir, SELECTIONS.name)
    jobs.publish_snapshot(
        create_scratch_warehouse(spark, data_dir).snapshot().star(), selections, store
    )
    snapshot = store.snapshot()
    options = snapshot.read("filter_options")
    selected_values = union_all(
        selections.selectExpr(
            "selection_id",
            f"'{column}' AS dimension",
            f"explode(array_distinct({name})) AS value",
        )
        for name, column in FILTERS.items()
    )
    rows_to_count = {
        "unknown_values": selected_values.dropna().join(
            options, ["dimension", "value"], "left_anti"
        ),
        "compared_kpis": snapshot.read("kpi_period_change").filter(
            "pct_change IS NOT NULL"
        ),
        "day_rows": snapshot.read("daily_trend"),
        "product_rows": snapshot.read("product_performance"),
        "customer_rows": snapshot.read("customer_performance"),
    }
    count_indicators = [
        df.selectExpr("selection_id", f"1 AS {name}")
        for name, df in rows_to_count.items()
    ]
    summary = (
        union_all([snapshot.read("period_kpis"), *count_indicators])
        .groupBy("selection_id")
        .agg(
            F.expr("max(revenue) FILTER (WHERE is_current) AS revenue"),
            F.expr(
                "IF(min(orders) > 0, max(revenue) FILTER (WHERE NOT is_current), NULL) AS previous_revenue"
            ),
            *(F.count(name).alias(name) for name in rows_to_count),
        )
    )
    option_stats = options.selectExpr(
        "min(min_date) AS min_date", "max(max_date) AS max_date", "count(*) AS choices"
    )
    unknown_count_column, *other_count_columns = rows_to_count
    return summary.withColumn("offered", as_scalar_subquery(option_stats)).select(
        "selection_id",
        "offered.*",
        unknown_count_column,
        "revenue",
        "previous_revenue",
        *other_count_columns,
    )


def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved selection's six KPIs with the previous period."""
    return dashboard.kpi_period_change(*_read_inputs(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count, revenue, profit and order value for each saved selection."""
    return dashboard.daily_trend(_read_saved_selection_lines(spark, data_dir))


def dimension_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each saved selection by segment, region, ship mode, category and state."""
    return dashboard.dimension_breakdowns(_read_saved_selection_lines(spark, data_dir))


def selection_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category, day, state and segment for each saved selection."""
    return dashboard.selection_leaders(_read_saved_selection_lines(spark, data_dir))


def state_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by revenue for each saved selection."""
    return dashboard.state_leaderboard(_read_saved_selection_lines(spark, data_dir))


def top_n_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the N best-selling products for each saved selection, with N configured per selection."""
    star, selections = _read_inputs(spark, data_dir)
    performance = dashboard.product_performance(
        get_saved_selection_lines(star, selections), star.products
    )
    return dashboard.top_n_products(performance, selections)


def top_customers_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers and their revenue share for each saved selection."""
    star, selections = _read_inputs(spark, data_dir)
    customer_sales = checkpoint(
        dashboard.sales_by_customer(get_saved_selection_lines(star, selections))
    )
    return dashboard.customer_concentration(customer_sales, star.customers)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[StarSchema, DataFrame]:
    return read_star(spark, data_dir), read_table(spark, data_dir, SELECTIONS.name)


def _read_saved_selection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_saved_selection_lines(*_read_inputs(spark, data_dir))
