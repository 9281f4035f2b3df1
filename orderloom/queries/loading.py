"""Queries that run an end-to-end load and report on the stored output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.marts import sales_totals, table_counts
from orderloom.plans import ingesting, loading, publishing, refresh
from orderloom.plans.merging import quarantine_name
from orderloom.queries.support import (
    compute_control_totals,
    file_lines,
    raw_lines,
    create_scratch_store,
)
from orderloom.schemas import ITEMS, MODEL_TABLES, ORDERS, WAREHOUSE_TABLES
from orderloom.scratch import materialize, create_scratch_folder
from orderloom.session import is_local
from orderloom.sources.database import CONNECTIONS, Database
from orderloom.sources.dataset import read_star
from orderloom.sources.exports import MODEL_EXPORTS, ExportFolder
from orderloom.sources.landing import RawZone
from orderloom.sources.order_files import read_sales_tsv

DATABASE_URL_SETTING = "spark.orderloom.database.url"
CONNECTIONS_SETTING = "spark.orderloom.database.connections"


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the source files and return the stored run summary as one flattened row."""
    workspace = refresh.Workspace(spark, create_scratch_folder(spark, "refresh"))
    summary = refresh.run_refresh(file_lines(spark, data_dir), workspace).read(spark)
    return summary.selectExpr(
        "files_refused",
        *(
            f"counts['{name}'] AS {name}"
            for name in ("customers", "products", "orders", "order_items")
        ),
        "loaded",
        "metrics.revenue",
        "metrics.profit",
        "metrics.top_category.category AS top_category",
        "metrics.best_day.order_date AS best_day",
        "metrics.top_state.state AS top_state",
        "metrics.best_customer.customer_name AS best_customer",
        "array_join(quality_issues.check_name, ',') AS quality_issues",
    )


def clean_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines, export the star schema as four CSV tables and return control totals for the exports."""
    exports = ExportFolder(spark, create_scratch_folder(spark, "exports"))
    loading.clean_and_export(raw_lines(spark, data_dir), exports)
    totals = compute_control_totals(
        {name: exports.read(name, table) for name, table in MODEL_EXPORTS.items()}
    )
    return totals.selectExpr(
        "table_name AS export_name",
        "row_count",
        "distinct_keys",
        "text_chars",
        "revenue",
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven tables from the source files twice to exercise idempotency, and return control totals."""
    store = create_scratch_store(spark)
    files = read_sales_tsv(spark, file_lines(spark, data_dir))
    for _ in range(2):
        refresh.rebuild_warehouse(files, store)
    warehouse = store.snapshot()
    totals = compute_control_totals(
        {table.name: warehouse.read(table) for table in WAREHOUSE_TABLES}
    )
    return totals.select("table_name", "row_count", "revenue", "profit")


def guarded_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to reload an existing warehouse from the raw lines; return violations, load status and resulting totals."""
    store = create_scratch_store(spark, dict(read_star(spark, data_dir).tables()))
    load_result = loading.build_warehouse(raw_lines(spark, data_dir), store)
    current_star = store.snapshot().star()
    rules = ("bad_row_ids", "repeated_item_ids", "repeated_order_ids")
    return table_counts(current_star).select(
        *(
            F.lit(load_result.violations.get(rule, 0)).cast("long").alias(rule)
            for rule in rules
        ),
        F.lit(load_result.loaded).alias("loaded"),
        "*",
        sales_totals(current_star.orders).select("revenue").scalar().alias("revenue"),
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines, quarantining invalid ones, and return the stored orders fact table."""
    store = create_scratch_store(spark)
    loading.load_with_quarantine(raw_lines(spark, data_dir), store)
    return store.read(ORDERS)


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files into an empty warehouse in two runs and return the file ledger.

    The last file by name is not landed until the second run.
    """
    raw_zone = RawZone(spark, create_scratch_folder(spark, "raw"))
    store = create_scratch_store(spark)
    lines = file_lines(spark, data_dir)
    (last_file_name,) = lines.agg(F.max("file_name")).first()
    for batch in (lines.filter(F.col("file_name") < last_file_name), lines):
        raw_zone.land(batch)
        ingesting.ingest_new_files(raw_zone, store)
    return store.read_or_empty(ingesting.FILE_LEDGER)


def publish_to_sql_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Publish the star schema to a SQL database twice to exercise idempotency, and return its control totals.

    Totals are computed on the tables read back from the database. ``url`` and ``connections`` default to the
    matching settings under ``spark.orderloom.database``. If no URL is set, a local session falls back to a
    temporary embedded Derby database.
    """
    with _open_database(spark, url, connections) as database:
        for _ in range(2):
            database.replace_all(dict(read_star(spark, data_dir).tables()))
        totals = compute_control_totals(
            {table.name: database.read(table) for table in MODEL_TABLES}
        )
        return materialize(
            totals.select("table_name", "row_count", "text_chars", "revenue", "profit"),
            "totals",
        )


def publish_checked_warehouse(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Publish all seven tables with enforced foreign keys and return control totals and quarantined row counts.

    Publishing runs twice to exercise idempotency. The database is resolved as in :func:`publish_to_sql_database`.
    """
    quarantine = create_scratch_store(spark)
    with _open_database(spark, url, connections) as database:
        for _ in range(2):
            publishing.publish_checked(read_star(spark, data_dir), database, quarantine)
        quarantined_counts = {
            fact: quarantine.read(quarantine_name(fact)).count()
            for fact in (ORDERS, ITEMS)
        }
        totals = union_all(
            compute_control_totals({table.name: database.read(table)}).selectExpr(
                *("table_name", "row_count"),
                f"{quarantined_counts.get(table, 0)}L AS held_back",
                f"{database.foreign_key_count(table)} AS foreign_keys",
                "revenue",
            )
            for table in WAREHOUSE_TABLES
        )
        return materialize(totals, "totals")


@contextmanager
def _open_database(
    spark: SparkSession, url: str | None, connections: int | None
) -> Iterator[Database]:
    connections = connections or int(
        spark.conf.get(CONNECTIONS_SETTING, str(CONNECTIONS))
    )
    if url := url or spark.conf.get(DATABASE_URL_SETTING, None):
        yield Database(spark, url, connections=connections)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors can reach."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    derby_url = f"jdbc:derby:memory:orderloom_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{derby_url};create=true", connections=connections)
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{derby_url};drop=true")
