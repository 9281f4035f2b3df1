"""Validate a staged batch against the warehouse constraints and compare it with the target table.

Classified rows are deduplicated. They carry ``copies``, the number of times they were staged;
``stored``, the existing row with the same key; the upsert ``action``; and the ``reason`` if they are
rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.fields import any_null
from orderloom.functions.measures import cast_money, sum_counts
from orderloom.operators.joins import (
    lookup_join,
    materialized_lookup_join,
    filter_by_batch_keys,
)
from orderloom.schemas import ORDERS, Table


def classify_staged_rows(
    staged: DataFrame,
    target: DataFrame,
    table: Table,
    parents: Sequence[tuple[str, DataFrame]] = (),
) -> DataFrame:
    """Assign each distinct row of ``staged`` its action for an upsert into ``target``.

    Rows with a null are rejected first, then all rows of a key that still has conflicting versions, then
    rows that violate a foreign key. ``parents`` lists the foreign keys as (column, parent table) pairs.
    """
    df = _flag_invalid_rows(staged, table)
    for column, parent in parents:
        parent_keys = filter_by_batch_keys(
            parent.select(column), staged, column
        ).withColumn("_known", F.lit(True))
        reason = F.expr(f"coalesce(reason, IF(_known, NULL, 'unknown_{column}'))")
        df = (
            lookup_join(df, parent_keys, column, "left", staged)
            .withColumn("reason", reason)
            .drop("_known")
        )

    (key,) = table.key
    values = f"struct({', '.join(table.attributes)})"
    existing = filter_by_batch_keys(target, staged, key).selectExpr(
        key, f"{values} AS stored"
    )
    action = f"""CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN stored IS NULL THEN 'inserted'
                      WHEN stored = {values} THEN 'unchanged' ELSE 'updated' END"""
    return lookup_join(df, existing, key, "left", staged).withColumn(
        "action", F.expr(action)
    )


def _flag_invalid_rows(staged: DataFrame, table: Table) -> DataFrame:
    (key,) = table.key
    deduped = staged.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    has_null = any_null(table.columns)
    conflicts = (
        deduped.filter(~has_null)
        .groupBy(key)
        .agg(F.count("*").alias("_versions"))
        .filter("_versions > 1")
    )
    reason = F.when(has_null, "null_value").when(
        F.col("_versions").isNotNull(), "conflicting_key"
    )
    return (
        materialized_lookup_join(deduped, conflicts, key, "left", staged)
        .withColumn("reason", reason)
        .drop("_versions")
    )


def changed_rows(classified: DataFrame) -> DataFrame:
    return classified.filter("action IN ('inserted', 'updated')")


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter("action = 'rejected'").drop("stored", "action")


def count_upsert_actions(classified: DataFrame) -> DataFrame:
    """Return one row with the counts of inserted, updated and unchanged keys, and of rejected staged rows."""
    counts = (
        F.expr(f"count_if(action = '{action}') AS {action}")
        for action in ("inserted", "updated", "unchanged")
    )
    return classified.agg(
        *counts, sum_counts("IF(action = 'rejected', copies, 0)").alias("rejected")
    )


def order_diff(classified: DataFrame) -> DataFrame:
    """Return inserted and updated orders with their changed columns and their sales and profit deltas."""
    changed_cols_sql = ", ".join(
        f"IF({name} != stored.{name}, '{name}', NULL)" for name in ORDERS.attributes
    )
    return changed_rows(classified).select(
        "order_id",
        F.expr("IF(action = 'inserted', 'insert', 'update') AS action"),
        F.expr(f"concat_ws(',', {changed_cols_sql}) AS changed_columns"),
        cast_money("sales_total - coalesce(stored.sales_total, 0)").alias(
            "sales_delta"
        ),
        cast_money("profit_total - coalesce(stored.profit_total, 0)").alias(
            "profit_delta"
        ),
    )


def get_affected_dates(classified: DataFrame) -> DataFrame:
    """Return the distinct dates of the accepted orders and of the orders they replace."""
    dates = classified.filter("action != 'rejected'").selectExpr(
        "stack(2, order_date, stored.order_date) AS order_date"
    )
    return dates.dropna().distinct()
