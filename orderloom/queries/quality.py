"""Data quality queries for the existing warehouse and the staged batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import constraints, drift, quality
from orderloom.operators.frames import union_all
from orderloom.schemas import StarSchema
from orderloom.sources.dataset import STAGED, WAREHOUSE, read_star


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six quality checks on each layer, with a message for each failed check."""
    return _check_both_layers(spark, data_dir, quality.quality_report)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each of the three foreign keys in each layer."""
    return _check_both_layers(spark, data_dir, constraints.check_foreign_keys)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in each staged table."""
    return constraints.check_primary_keys(_read_staged_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the staged batch."""
    return constraints.check_not_null(_read_staged_tables(spark, data_dir))


def check_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pre-load constraint checks for each layer: duplicate keys, nulls and orphan rows."""
    return _check_both_layers(spark, data_dir, constraints.constraint_summary)


def staged_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the warehouse and the staged batch for ten columns."""
    return drift.compute_column_drift(
        read_star(spark, data_dir), read_star(spark, data_dir, STAGED)
    )


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose totals do not match the sum of their lines."""
    star = read_star(spark, data_dir)
    return quality.order_total_mismatches(star.orders, star.order_items)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report revenue with dashboard revenue by month."""
    return quality.revenue_reconciliation(read_star(spark, data_dir))


def _check_both_layers(
    spark: SparkSession, data_dir: str, check: Callable[[StarSchema], DataFrame]
) -> DataFrame:
    layers = {"warehouse": WAREHOUSE, "staged": STAGED}
    return union_all(
        check(read_star(spark, data_dir, layer)).selectExpr(f"'{name}' AS layer", "*")
        for name, layer in layers.items()
    )


def _read_staged_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"{STAGED}_{name}": df
        for name, df in read_star(spark, data_dir, STAGED)._asdict().items()
    }
