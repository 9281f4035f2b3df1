"""Command-line interface. Each command runs one job on the workspace under ``--base-dir`` and prints JSON."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.quality import quality_report
from orderloom.operators.selection import FILTERS, Selection
from orderloom.operators.staging import count_upsert_actions
from orderloom.plans import dashboard, ingesting, merging, publishing, weekly
from orderloom.plans.refresh import Workspace, run_refresh
from orderloom.plans.reporting import publish_report
from orderloom.queries.catalog import all_queries
from orderloom.schemas import (
    LINE_CHANGES,
    PRODUCTS,
    RAW_LINES,
    SELECTIONS,
    WAREHOUSE_TABLES,
)
from orderloom.session import build_session
from orderloom.sources.database import CONNECTIONS, Database
from orderloom.sources.dataset import STAGED, read_star
from orderloom.sources.sql import read_sql, register_views
from orderloom.sources.store import Snapshot
from orderloom.streaming import bookings, feed, ingest
from orderloom.streaming.runtime import StreamWorkspace, read_stream, await_termination

STREAM_JOBS = {
    "clean-ingest": (RAW_LINES, ingest.clean_ingest),
    "customer-dimension": (RAW_LINES, ingest.customer_dimension),
    "deduplicate-changes": (LINE_CHANGES, feed.deduplicate_changes),
    "current-lines": (LINE_CHANGES, feed.current_lines),
    "daily-sales": (LINE_CHANGES, feed.daily_sales),
    "quality-alerts": (LINE_CHANGES, feed.quality_alerts),
    "hourly-category-sales": (LINE_CHANGES, bookings.hourly_category_sales),
    "trending-products": (LINE_CHANGES, bookings.trending_products),
    "buying-sessions": (LINE_CHANGES, bookings.buying_sessions),
    "quick-cancellations": (LINE_CHANGES, bookings.quick_cancellations),
}


def run(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run a full refresh: land, clean, export, load, check and report."""
    return run_refresh(
        options.source, workspace, _get_database(workspace, options)
    ).content


def land(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Land the source files in the raw zone without processing them."""
    files = workspace.raw_zone.land(options.source)
    counts = files.selectExpr(
        "count_if(NOT reused) AS landed", "count_if(reused) AS reused"
    ).first()
    return {"raw_path": workspace.raw_zone.root, **counts.asDict()}


def ingest_files(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Incrementally load new source files into the warehouse."""
    workspace.raw_zone.land(options.source)
    return {
        "new_files": ingesting.ingest_new_files(workspace.raw_zone, workspace.warehouse)
    }


def report(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Write the report from the current warehouse tables without refreshing them."""
    published = publish_report(
        _get_table_source(workspace, options), workspace.report_dir
    )
    return {
        "report_path": published.report_path,
        "metrics_path": published.metrics.path,
    }


def check(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run the six quality checks on the warehouse."""
    return {
        "checks": _collect_records(
            quality_report(_get_table_source(workspace, options).star())
        )
    }


def show_dashboard(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Write all dashboard metrics for a selection and print its period-over-period KPIs."""
    star = _get_table_source(workspace, options).star()
    selection = _build_selection(options)
    dashboard_store = workspace.dashboard
    dashboard.selection_summary(star, selection, dashboard_store)
    kpis = dashboard_store.read("kpi_period_change").drop("selection_id")
    return {"figures_path": dashboard_store.root, "kpis": _collect_records(kpis)}


def publish_dashboard(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Write the filter options and all dashboard metrics for the saved selections."""
    selections = workspace.spark.read.schema(SELECTIONS.ddl).parquet(options.selections)
    dashboard.publish_snapshot(
        _get_table_source(workspace, options).star(), selections, workspace.dashboard
    )
    return {"figures_path": workspace.dashboard.root}


def publish(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Publish the warehouse to a SQL database with its foreign keys, quarantining rows that violate them."""
    star = workspace.warehouse.snapshot().star()
    publishing.publish_checked(
        star, _get_database(workspace, options), workspace.held_back
    )
    return {"held_back_path": workspace.held_back.root}


def export(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Export the order lines of a selection as CSV."""
    dashboard.export_sales_detail(
        _get_table_source(workspace, options).star(),
        _build_selection(options),
        workspace.exports,
    )
    return {"export_path": workspace.exports.path(dashboard.DETAIL_EXPORT)}


def sql(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run a SQL query against the warehouse tables and export the result as CSV."""
    warehouse = _get_table_source(workspace, options)
    register_views({table.name: warehouse.read(table) for table in WAREHOUSE_TABLES})
    workspace.exports.replace_all(
        {"sql_answer": read_sql(workspace.spark, options.query, options.parameters)}
    )
    return {"export_path": workspace.exports.path("sql_answer")}


def merge(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Merge a staged batch into the warehouse."""
    staged_tables = dict(read_star(workspace.spark, options.source, STAGED).tables())
    classified_tables = merging.merge_staged_batch(staged_tables, workspace.warehouse)
    return {
        table.name: count_upsert_actions(df).first().asDict()
        for table, df in classified_tables.items()
    }


def apply_changes(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Merge a change feed into the warehouse's order lines."""
    changes = workspace.spark.read.schema(LINE_CHANGES.ddl).parquet(options.source)
    merging.apply_line_changes(changes, workspace.warehouse)
    return {
        "quarantined": workspace.warehouse.read(merging.QUARANTINED_CHANGES).count()
    }


def follow_feed(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Apply each completed, unprocessed week of a change feed to both fact tables and the summaries."""
    changes = workspace.spark.read.schema(LINE_CHANGES.ddl).parquet(options.source)
    return {
        "weeks": weekly.refresh_from_feed(
            changes, workspace.warehouse, datetime.now(UTC).date()
        )
    }


def unused(workspace: Workspace, options: argparse.Namespace) -> dict:
    """List unused directories from earlier runs for a retention job to expire."""
    stores = (
        workspace.warehouse,
        workspace.dashboard,
        workspace.held_back,
        workspace.exports,
    )
    return {
        "folders": [folder for store in stores for folder in store.unused_folders()]
    }


def stream(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run a streaming job, resuming from its last checkpoint."""
    table, job = STREAM_JOBS[options.job]
    if job is bookings.hourly_category_sales:
        job = partial(job, products=workspace.warehouse.read(PRODUCTS))
    stream_workspace = StreamWorkspace(
        workspace.spark, f"{workspace.base_dir}/streams/{options.job}", options.interval
    )
    await_termination(
        job(read_stream(workspace.spark, options.source, table), stream_workspace)
    )
    return {"stream_path": stream_workspace.root}


def query(workspace: Workspace, options: argparse.Namespace) -> dict:
    """Run a predefined query against a data directory and export the result as CSV."""
    workspace.exports.replace_all(
        {options.name: all_queries()[options.name](workspace.spark, options.source)}
    )
    return {"export_path": workspace.exports.path(options.name)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, database: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--base-dir",
            required=True,
            help="folder or URI for everything that is written",
        )
        subparser.add_argument(
            "--warehouse-dir", help="the warehouse's folder, if not below the base"
        )
        subparser.add_argument("--verbose", action="store_true", help="log each step")
        if database:
            subparser.add_argument(
                "--database-url",
                required=action is publish,
                help="JDBC address of a SQL database",
            )
            subparser.add_argument(
                "--connections",
                type=int,
                default=CONNECTIONS,
                help="connections to it per table",
            )
        return subparser

    run_parser = add_command("run", run, database=True)
    run_parser.add_argument(
        "--source", help="delivered files; leave out to use those already landed"
    )
    add_command("land", land).add_argument(
        "--source", required=True, help="a file, folder or glob of delivered files"
    )
    add_command("ingest", ingest_files).add_argument(
        "--source", required=True, help="the delivered files, old and new"
    )
    add_command("publish", publish, database=True)
    publish_dashboard_parser = add_command(
        "publish-dashboard", publish_dashboard, database=True
    )
    publish_dashboard_parser.add_argument(
        "--selections", required=True, help="the saved selections, as Parquet"
    )
    add_command("report", report, database=True)
    add_command("check", check, database=True)
    for command_name, action in (("dashboard", show_dashboard), ("export", export)):
        selection_parser = add_command(command_name, action, database=True)
        selection_parser.add_argument(
            "--start-date",
            type=date.fromisoformat,
            help="first order date, as YYYY-MM-DD",
        )
        selection_parser.add_argument(
            "--end-date", type=date.fromisoformat, help="last order date"
        )
        selection_parser.add_argument(
            "--top-n", type=int, default=Selection.top_n, help="products to rank"
        )
        for name in FILTERS:
            selection_parser.add_argument(
                f"--{name.replace('_', '-')}",
                nargs="+",
                default=(),
                help="values to allow",
            )
    sql_parser = add_command("sql", sql, database=True)
    sql_parser.add_argument("query", help="SQL with :name markers")
    sql_parser.add_argument(
        "--parameters",
        type=partial(json.loads, parse_float=Decimal),
        help="a JSON object",
    )
    add_command("merge", merge).add_argument(
        "--source", required=True, help="folder with the four stg_ tables"
    )
    add_command("apply-changes", apply_changes).add_argument(
        "--source", required=True, help="the feed, as Parquet"
    )
    add_command("follow-feed", follow_feed).add_argument(
        "--source", required=True, help="the feed, as Parquet"
    )
    add_command("unused", unused)
    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )
    query_parser = add_command("query", query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("--source", required=True, help="the data folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a refresh's load was rejected, otherwise 0."""
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("orderloom").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or build_session()
    result = options.action(
        Workspace(spark, options.base_dir, options.warehouse_dir), options
    )
    print(json.dumps(result, indent=2, ensure_ascii=False, default=str))
    return 0 if result.get("loaded", True) else 1


def _get_database(workspace: Workspace, options: argparse.Namespace) -> Database | None:
    return options.database_url and Database(
        workspace.spark, options.database_url, connections=options.connections
    )


def _get_table_source(
    workspace: Workspace, options: argparse.Namespace
) -> Database | Snapshot:
    """Return the table source for read-only commands: the database if configured, else a warehouse snapshot."""
    return _get_database(workspace, options) or workspace.warehouse.snapshot()


def _build_selection(options: argparse.Namespace) -> Selection:
    return Selection(
        **{
            name: getattr(options, name)
            for name in ("start_date", "end_date", "top_n", *FILTERS)
        }
    )


def _collect_records(small_df: DataFrame) -> list[dict]:
    return [row.asDict() for row in sorted(small_df.collect())]
