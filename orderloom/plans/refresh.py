"""Full refresh pipeline: build the exports, warehouse, quality checks, report and run summary from source files."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import marts
from orderloom.operators.frames import as_scalar_subquery, single_row_frame
from orderloom.operators.quality import quality_report
from orderloom.plans.loading import LoadOutcome, build_warehouse, create_tables
from orderloom.plans.reporting import (
    Report,
    collect_metrics,
    collect_sorted_structs,
    publish_report,
)
from orderloom.schemas import (
    CUSTOMER_SUMMARY,
    DAILY_SALES,
    FOREIGN_KEYS,
    WAREHOUSE_TABLES,
)
from orderloom.scratch import checkpoint
from orderloom.session import run_concurrently
from orderloom.sources.database import Database
from orderloom.sources.documents import JsonDocument, write_metrics_json
from orderloom.sources.exports import MODEL_EXPORTS, ExportFolder
from orderloom.sources.landing import RawZone
from orderloom.sources.order_files import RECORD_POSITION, OrderFiles, read_order_files
from orderloom.sources.store import Snapshot, TableStore

FILE_CHECKS = "file_checks"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """Storage locations for a refresh, all under ``base_dir`` unless ``warehouse_dir`` overrides the warehouse path."""

    spark: SparkSession
    base_dir: str
    warehouse_dir: str | None = None

    @property
    def raw_zone(self) -> RawZone:
        return RawZone(self.spark, self._folder("raw"))

    @property
    def warehouse(self) -> TableStore:
        return TableStore(self.spark, self.warehouse_dir or self._folder("warehouse"))

    @property
    def dashboard(self) -> TableStore:
        return TableStore(self.spark, self._folder("dashboard"))

    @property
    def held_back(self) -> TableStore:
        return TableStore(self.spark, self._folder("held_back"))

    @property
    def exports(self) -> ExportFolder:
        return ExportFolder(self.spark, self._folder("exports"))

    @property
    def report_dir(self) -> str:
        return self._folder("reports")

    def _folder(self, name: str) -> str:
        return posixpath.join(self.base_dir, name)


def rebuild_warehouse(
    files: OrderFiles, store: TableStore, exports: ExportFolder | None = None
) -> LoadOutcome:
    """Overwrite the seven tables from order files. If the load is rejected, a new warehouse stays empty."""
    create_tables(store)
    return build_warehouse(files.records, store, RECORD_POSITION, exports)


def run_refresh(
    source: str | DataFrame | None,
    workspace: Workspace,
    database: Database | None = None,
) -> JsonDocument:
    """Run the full refresh and return the run summary, which is written last as a completion marker.

    If ``source`` is None, previously landed files are used. If ``database`` is given, the new tables are
    also published there with their foreign keys. Rejected files and quality issues are reported but do not
    fail the run. A rejected load leaves the existing warehouse and report in place. Each step overwrites
    its own output, so an interrupted run can simply be rerun.
    """
    if source is not None:
        log.info("Landing delivered files in %s", workspace.raw_zone.root)
        workspace.raw_zone.land(source)
    elif workspace.raw_zone.files().isEmpty():
        raise FileNotFoundError(
            f"No source is given, and nothing has landed in {workspace.raw_zone.root}."
        )

    log.info("Loading %s", workspace.warehouse.root)
    files = read_order_files(workspace.raw_zone)
    outcome, _ = run_concurrently(
        workspace.spark,
        partial(rebuild_warehouse, files, workspace.warehouse, workspace.exports),
        partial(workspace.exports.replace_all, {FILE_CHECKS: files.checks}),
    )
    warehouse = workspace.warehouse.snapshot()
    if not outcome.loaded:
        null_customer = F.lit(None).cast(
            marts.best_customer(warehouse.read(CUSTOMER_SUMMARY)).schema
        )
        return _write_summary(
            workspace,
            files,
            outcome,
            _with_best_customer(
                _collect_metrics_and_issues(warehouse), null_customer
            ).limit(0),
        )

    log.info("Checking quality and writing the report")
    steps = [
        partial(checkpoint, _collect_metrics_and_issues(warehouse)),
        partial(publish_report, warehouse, workspace.report_dir),
    ]
    if database is not None:
        tables = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
        steps.append(partial(database.replace_all, tables, FOREIGN_KEYS))
    findings, report, *_ = run_concurrently(workspace.spark, *steps)
    findings = _with_best_customer(
        findings, report.metrics.as_column()["best_customer"]
    )
    return _write_summary(workspace, files, outcome, findings, report)


def _write_summary(
    workspace: Workspace,
    files: OrderFiles,
    outcome: LoadOutcome,
    findings: DataFrame,
    report: Report | None = None,
) -> JsonDocument:
    paths = {
        "raw": workspace.raw_zone.root,
        **{
            name: workspace.exports.path(name) for name in (FILE_CHECKS, *MODEL_EXPORTS)
        },
        "warehouse": workspace.warehouse.root,
        "report": report and report.report_path,
        "metrics": report and report.metrics.path,
    }
    summary = single_row_frame(
        workspace.spark, findings=as_scalar_subquery(findings)
    ).select(
        F.lit(files.files_refused).cast("long").alias("files_refused"),
        _to_map_literal(outcome.counts, "bigint").alias("counts"),
        F.lit(outcome.loaded).alias("loaded"),
        _to_map_literal(outcome.violations, "bigint").alias("violations"),
        "findings.*",
        _to_map_literal(paths, "string").alias("paths"),
    )
    return write_metrics_json(summary, f"{workspace.report_dir}/run_summary.json")


def _collect_metrics_and_issues(warehouse: Snapshot) -> DataFrame:
    """Return one row with the warehouse ``metrics`` and its ``quality_issues`` sorted by check number."""
    star = warehouse.star()
    failed_checks = quality_report(star).filter("NOT passed")
    return collect_metrics(star, warehouse.read(DAILY_SALES)).select(
        F.struct("*").alias("metrics"),
        collect_sorted_structs(
            failed_checks, "check_no", ["check_name", "violations", "message"]
        ).alias("quality_issues"),
    )


def _with_best_customer(findings: DataFrame, customer: Column) -> DataFrame:
    return findings.withColumn(
        "metrics", F.col("metrics").withField("best_customer", customer)
    )


def _to_map_literal(mapping: dict, value_type: str) -> Column:
    return F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    ).cast(f"map<string,{value_type}>")
