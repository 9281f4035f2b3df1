"""Generate the metrics JSON and sales report from an existing warehouse without reloading it."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from orderloom.functions.measures import rolled_up_totals, sum_counts
from orderloom.operators import marts
from orderloom.operators.frames import as_scalar_subquery
from orderloom.schemas import CUSTOMER_SUMMARY, DAILY_SALES, TOP_PRODUCTS, StarSchema
from orderloom.sources.database import Database
from orderloom.sources.documents import JsonDocument, write_metrics_json
from orderloom.sources.files import Location
from orderloom.sources.store import Snapshot

REPORT_SECTIONS = {
    "best_customer": "Best customer",
    "top_products": "Top products",
    "sample_daily_sales": "First days",
}


class Report(NamedTuple):
    report_path: str
    metrics: JsonDocument


def collect_metrics(star: StarSchema, daily_sales: DataFrame) -> DataFrame:
    """Return one row with the warehouse totals, plus the top category, day and state as structs."""
    return marts.warehouse_totals(star).withColumns(
        {
            "top_category": as_scalar_subquery(
                marts.top_category(star.order_items, star.products)
            ),
            "best_day": as_scalar_subquery(marts.best_day(daily_sales)),
            "top_state": as_scalar_subquery(marts.top_state(star.orders)),
        }
    )


def report_metrics(warehouse: Snapshot | Database) -> DataFrame:
    """Return one row of report metrics, reading the three summary tables and neither fact table."""
    daily_sales = warehouse.read(DAILY_SALES)
    top_products = marts.report_top_products(warehouse.read(TOP_PRODUCTS))
    return daily_sales.agg(
        sum_counts("orders_count").alias("orders"), *rolled_up_totals()
    ).withColumns(
        {
            "best_customer": as_scalar_subquery(
                marts.best_customer(warehouse.read(CUSTOMER_SUMMARY))
            ),
            "top_products": collect_sorted_structs(
                top_products, "-revenue, product_id", TOP_PRODUCTS.attributes
            ),
            "sample_daily_sales": collect_sorted_structs(
                marts.sample_daily_sales(daily_sales), "order_date", DAILY_SALES.columns
            ),
        }
    )


def publish_report(warehouse: Snapshot | Database, folder: str) -> Report:
    """Write the same metrics to ``metrics.json`` and ``report.md``, overwriting existing files."""
    metrics = write_metrics_json(report_metrics(warehouse), f"{folder}/metrics.json")
    report_file = Location(warehouse.spark, f"{folder}/report.md")
    report_file.write_text(render_report(metrics.content))
    return Report(report_file.path, metrics)


def collect_sorted_structs(df: DataFrame, order_by: str, columns: list[str]) -> Column:
    """Aggregate a small DataFrame into an array of structs for JSON output, sorted ascending by ``order_by``."""
    entries_sql = f"collect_list(struct(struct({order_by}) AS place, struct({', '.join(columns)}) AS entry))"
    return df.selectExpr(f"sort_array({entries_sql}).entry").scalar()


def render_report(metrics: Mapping) -> str:
    """Render the report metrics as Markdown, with one table per section."""
    sections = {
        "Totals": [{name: metrics[name] for name in ("orders", "revenue", "profit")}]
    }
    for name, title in REPORT_SECTIONS.items():
        sections[title] = (
            [metrics[name]] if isinstance(metrics[name], Mapping) else metrics[name]
        )
    return "# Sales report\n" + "".join(
        f"\n## {title}\n\n{_render_markdown_table(rows)}\n"
        for title, rows in sections.items()
    )


def _render_markdown_table(rows: list[Mapping] | None) -> str:
    if not rows:
        return "Nothing to show."
    headers = [name.replace("_", " ").capitalize() for name in rows[0]]
    alignments = [
        "---" if isinstance(value, str) else "---:" for value in rows[0].values()
    ]
    lines = [
        headers,
        alignments,
        *([_format_markdown_cell(value) for value in row.values()] for row in rows),
    ]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in lines)


def _format_markdown_cell(value: object) -> str:
    if isinstance(value, Decimal):
        return f"{value:,.2f}"
    if isinstance(value, int):
        return f"{value:,}"
    return " ".join(str(value).splitlines()).replace("\\", "\\\\").replace("|", "\\|")
