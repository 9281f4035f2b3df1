"""Lossless CSV exports.

Each export is a named folder of part files that any CSV reader can open. A run writes all its
exports to staging folders and moves them to their final paths only after every write succeeds.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, StarSchema, Table
from orderloom.session import run_concurrently
from orderloom.sources.files import Location, TemporaryFolder

MODEL_EXPORTS = {
    "customers_clean": CUSTOMERS,
    "products_clean": PRODUCTS,
    "orders_clean": ORDERS,
    "order_items_clean": ITEMS,
}
# Dimensions are sorted for readability. Sorting the fact tables is not worth a shuffle.
EXPORT_SORT_COLUMNS = {
    CUSTOMERS: ("customer_name", "customer_id"),
    PRODUCTS: ("category", "product_name", "product_id"),
}

# Use RFC 4180 quoting instead of Spark's backslash escapes, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Exports created by this application, keyed by URI. Only these are ever deleted.
_temp_export_folders: dict[str, TemporaryFolder] = {}


class ExportFolder:
    """A folder of named CSV exports. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def replace_all(self, exports: Mapping[str, DataFrame]) -> None:
        """Write ``exports``, replacing any existing versions. Sort order is preserved across part files.

        A replaced export is deleted if this application created it, and archived under ``_superseded`` otherwise.
        """
        staging_dirs = {
            name: TemporaryFolder(self.spark, self.root, "_draft") for name in exports
        }
        writers = {
            name: df.write.mode("append").options(**_CSV_OPTIONS)
            for name, df in exports.items()
        }
        run_concurrently(
            self.spark,
            *(
                partial(writers[name].csv, staging.path)
                for name, staging in staging_dirs.items()
            ),
        )
        for name, staging in staging_dirs.items():
            target = Location(self.spark, self.path(name))
            owned_export = _temp_export_folders.get(target.uri())
            if owned_export and owned_export.is_in_place():
                owned_export.remove()
            elif target.exists():
                suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
                target.move(f"{self.root}/_superseded/{name}-{suffix}")
            staging.put_in_place(target.path)
            _temp_export_folders[target.uri()] = staging

    def path(self, name: str) -> str:
        """Return the path of the folder containing an export's part files."""
        return f"{self.root}/{name}"

    def unused_folders(self) -> list[str]:
        """List superseded exports from previous applications, for a retention job to expire."""
        return Location(self.spark, f"{self.root}/_superseded/*").matches()

    def read(self, name: str, table: Table) -> DataFrame:
        """Read an export, treating empty fields as empty strings. Assumes the table has no nulls."""
        reader = self.spark.read.options(**_CSV_OPTIONS)
        return reader.csv(
            self.path(name), schema=table.ddl, multiLine=True, mode="FAILFAST"
        ).fillna("")


def export_clean_csv(star: StarSchema, folder: ExportFolder) -> None:
    """Export the four star schema tables as CSV."""
    exports = {}
    for name, table in MODEL_EXPORTS.items():
        df = star.rows_of(table).select(*table.columns)
        exports[name] = (
            df.orderBy(*EXPORT_SORT_COLUMNS[table])
            if table in EXPORT_SORT_COLUMNS
            else df
        )
    folder.replace_all(exports)
