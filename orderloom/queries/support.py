"""Input readers and scratch storage helpers shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.measures import cast_money, sum_counts, total
from orderloom.operators.cleaning import clean_sales
from orderloom.operators.frames import union_all
from orderloom.operators.sizing import repartition_if_small
from orderloom.plans.updating import store_warehouse
from orderloom.schemas import FILE_LINES, RAW_LINES, Table
from orderloom.scratch import create_scratch_folder
from orderloom.sources.dataset import read_star, read_table, table_path
from orderloom.sources.store import TableStore

# Candidate column names for revenue and profit, which vary by table.
_MONEY_COLUMNS = {
    "revenue": ("sales_total", "sales_amount", "revenue", "lifetime_value"),
    "profit": ("profit_total", "profit"),
}


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILE_LINES.name)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extract with its own schema, since a declared schema would hide missing columns."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, RAW_LINES.name)),
        F.expr("line_no DIV 256"),
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(raw_lines(spark, data_dir))


def create_scratch_store(
    spark: SparkSession, tables: Mapping[Table, DataFrame] | None = None
) -> TableStore:
    """Create a temporary store that does not outlive the application, optionally seeded with ``tables``."""
    store = TableStore(spark, create_scratch_folder(spark, "store"))
    if tables:
        store.replace_all(tables)
    return store


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch store with the existing star schema, partitioned as after a load, and its summary tables."""
    store = create_scratch_store(spark)
    store_warehouse(read_star(spark, data_dir), store)
    return store


def stored(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table`` in a scratch store and read it back."""
    return create_scratch_store(df.sparkSession, {table: df}).read(table)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for each table, used to reconcile a copy with its source.

    The totals are ``row_count``, ``distinct_keys``, ``text_chars``, ``revenue`` and ``profit``. The last two
    are null for tables without monetary columns. Spark computes only the totals that the caller selects.
    """
    return union_all(
        _compute_table_control_totals(name, df) for name, df in tables.items()
    )


def _compute_table_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    length_exprs = [
        f"length({column})" for column, dtype in df.dtypes if dtype == "string"
    ]
    money_aggs = []
    for measure, candidates in _MONEY_COLUMNS.items():
        column = next((column for column in candidates if column in df.columns), None)
        money_aggs.append(
            (total(column) if column else cast_money("NULL")).alias(measure)
        )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {df.columns[0]}) AS distinct_keys"),
        sum_counts(" + ".join(["0L", *length_exprs])).alias("text_chars"),
        *money_aggs,
    )
