"""Checks for primary key, foreign key and not-null constraints, which Parquet does not enforce.

All checks are plain aggregations, so skewed keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import sum_counts
from orderloom.operators.frames import union_all
from orderloom.schemas import FOREIGN_KEYS, MODEL_TABLES, StarSchema


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and duplicate keys in each table, treating its first column as the primary key.

    ``conflicting_keys`` counts the duplicate keys whose rows are not all identical.
    """
    return union_all(
        _check_primary_key(table_name, df) for table_name, df in tables.items()
    )


def _check_primary_key(table_name: str, df: DataFrame) -> DataFrame:
    key_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(df.columns[0]).alias("id"))
        .agg(F.sum("_copies").alias("uses"), F.count("*").alias("versions"))
    )
    metrics = key_counts.agg(
        sum_counts("uses").alias("row_count"),
        sum_counts("IF(id IS NULL, uses, 0)").alias("null_keys"),
        F.expr("count_if(id IS NOT NULL AND uses > 1) AS repeated_keys"),
        sum_counts("IF(id IS NULL, 0, uses - 1)").alias("surplus_rows"),
        F.expr("count_if(id IS NOT NULL AND versions > 1) AS conflicting_keys"),
    )
    return metrics.select(
        F.lit(table_name).alias("table_name"),
        "*",
        F.expr("null_keys + repeated_keys = 0 AS passed"),
    )


def check_foreign_keys(star: StarSchema) -> DataFrame:
    """Count orphaned child rows for each foreign key. Null references do not count as orphans."""
    reports = []
    for fk in FOREIGN_KEYS:
        children = star.rows_of(fk.child).selectExpr(
            f"{fk.column} AS id", "1 AS children", "0 AS parents"
        )
        parents = star.rows_of(fk.parent).selectExpr(
            f"{fk.column} AS id", "0 AS children", "1 AS parents"
        )
        grouped_by_id = children.union(parents).groupBy("id")
        metrics = grouped_by_id.agg(
            F.sum("children").alias("children"),
            F.expr("id IS NOT NULL AND sum(parents) = 0 AS is_absent"),
        ).agg(
            sum_counts("children").alias("child_rows"),
            sum_counts("IF(id IS NULL, children, 0)").alias("null_refs"),
            sum_counts("IF(is_absent, children, 0)").alias("orphan_rows"),
            F.expr("count_if(is_absent) AS missing_parents"),
        )
        reports.append(
            metrics.selectExpr(
                f"'{fk.name}' AS foreign_key", "*", "orphan_rows = 0 AS passed"
            )
        )
    return union_all(reports)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column of each table, using one scan per table."""
    reports = []
    for table_name, df in tables.items():
        null_counts_sql = ", ".join(
            f"'{column}', count(*) - count(`{column}`)" for column in df.columns
        )
        metrics = df.selectExpr(
            "count(*) AS row_count", f"map({null_counts_sql}) AS nulls"
        )
        reports.append(metrics.withColumn("table_name", F.lit(table_name)))
    column_metrics = union_all(reports).selectExpr(
        "*", "explode(nulls) AS (column_name, null_rows)"
    )
    return column_metrics.selectExpr(
        "table_name", "column_name", "row_count", "null_rows", "null_rows = 0 AS passed"
    )


def constraint_summary(star: StarSchema) -> DataFrame:
    """Check all three constraint types in one shuffle of the keys, for pre-load validation.

    For each of the four tables, report ``row_count``, ``repeated_keys``, ``incomplete_rows`` (rows with a null)
    and ``orphan_rows`` (rows without a parent; a line missing both its parents counts twice).
    """
    reference_dfs = []
    for table, df in star.tables():
        any_null_sql = " OR ".join(f"{name} IS NULL" for name in table.columns)
        pk_expr = _key_reference_sql(
            table.name, table.key[0], holders=1, incomplete=any_null_sql
        )
        fk_exprs = [
            _key_reference_sql(fk.parent.name, fk.column, holders=0)
            for fk in FOREIGN_KEYS
            if fk.child is table
        ]
        reference_dfs.append(
            df.selectExpr(f"inline(array({', '.join([pk_expr, *fk_exprs])}))")
        )
    # Add a null-key placeholder per table so that empty tables still appear in the summary.
    placeholders_sql = ", ".join(
        _key_reference_sql(table.name, "NULL", holders=0) for table in MODEL_TABLES
    )
    key_counts = (
        union_all(
            [
                *reference_dfs,
                star.orders.sparkSession.sql(
                    f"SELECT inline(array({placeholders_sql}))"
                ),
            ]
        )
        .groupBy("table_name", "id")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("sum(holders) AS holders"),
            F.expr("count_if(incomplete) AS gaps"),
        )
    )
    parent_to_child_sql = " ".join(
        f"WHEN '{fk.parent.name}' THEN '{fk.child.name}'" for fk in FOREIGN_KEYS
    )
    return (
        key_counts.withColumn("absent", F.expr("id IS NOT NULL AND holders = 0"))
        .groupBy(
            F.expr(
                f"IF(absent, CASE table_name {parent_to_child_sql} END, table_name) AS table_name"
            )
        )
        .agg(
            F.expr("sum(holders) AS row_count"),
            F.expr("count_if(id IS NOT NULL AND holders > 1) AS repeated_keys"),
            F.expr("sum(gaps) AS incomplete_rows"),
            F.expr("sum(IF(absent, uses, 0)) AS orphan_rows"),
        )
    )


def _key_reference_sql(
    table_name: str, column: str, holders: int, incomplete: str = "false"
) -> str:
    return f"struct('{table_name}' table_name, CAST({column} AS string) id, {holders} holders, {incomplete} incomplete)"
