"""Distribution drift between a staged batch and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import sum_counts
from orderloom.operators.frames import union_all
from orderloom.operators.ranking import running_sums
from orderloom.schemas import ITEMS, LINE_MONEY, ORDERS, StarSchema, Table
from orderloom.scratch import materialize

NUMERIC_COLUMNS = {ITEMS: ("sales_amount", "quantity", "discount", "profit")}
LABELS = {
    ITEMS: ("product_id",),
    ORDERS: ("ship_mode", "segment", "region", "state", "city"),
}


def compute_column_drift(warehouse: StarSchema, staged: StarSchema) -> DataFrame:
    """Compute the exact distribution ``distance`` and the count of unseen staged values for each column.

    Numeric columns use the Kolmogorov-Smirnov distance; values outside the warehouse's range are unseen.
    Categorical columns use the total variation distance; values absent from the warehouse are unseen.
    Nulls are ignored, and the distance is null if either side has no values.
    """
    cumulative_cols = {"old_so_far": F.col("old"), "new_so_far": F.col("new")}
    numeric_drift = _summarize_drift(
        running_sums(
            _value_counts(warehouse, staged, NUMERIC_COLUMNS, LINE_MONEY),
            ["value"],
            cumulative_cols,
            ["column_name"],
        ),
        distance="max(abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total)))",
        unseen="old = 0 AND old_so_far IN (0, old_total)",
    )
    # Sum integer values so that the result is independent of summation order and never exceeds 1.
    abs_diff_sum = "sum(abs(old * 1BD * new_total - new * 1BD * old_total))"
    categorical_drift = _summarize_drift(
        _value_counts(warehouse, staged, LABELS, "string"),
        distance=f"try_divide(double({abs_diff_sum}), double(2BD * sum(old) * sum(new)))",
        unseen="old = 0",
    )
    return numeric_drift.union(categorical_drift)


def _value_counts(
    warehouse: StarSchema,
    staged: StarSchema,
    columns: dict[Table, tuple[str, ...]],
    data_type: str,
) -> DataFrame:
    """Count each ``value`` in the warehouse (``old``) and the batch (``new``), with per-column totals for both."""
    names = ", ".join(repr(name) for names in columns.values() for name in names)
    # Seed each column with a zero-count null row so that columns with no values still appear in the result.
    dfs = [
        staged.orders.sparkSession.sql(
            f"SELECT explode(array({names})) AS column_name, 0 AS old, 0 AS new"
        )
    ]
    for table, names in columns.items():
        stack_args = ", ".join(
            f"'{name}', CAST({name} AS {data_type})" for name in names
        )
        for star, is_staged in ((warehouse, 0), (staged, 1)):
            values = (
                star.rows_of(table)
                .selectExpr(
                    f"stack({len(names)}, {stack_args}) AS (column_name, value)"
                )
                .dropna()
            )
            dfs.append(
                values.selectExpr("*", f"{1 - is_staged} AS old", f"{is_staged} AS new")
            )
    counts = (
        union_all(dfs)
        .groupBy("column_name", "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    counts = materialize(counts, "values")
    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("old_total"), F.sum("new").alias("new_total")
    )
    # The totals have only one row per column, so they are safe to broadcast.
    return counts.join(F.broadcast(totals), "column_name")


def _summarize_drift(counts: DataFrame, distance: str, unseen: str) -> DataFrame:
    return counts.groupBy("column_name").agg(
        F.sum("old").alias("warehouse_values"),
        F.sum("new").alias("staged_values"),
        F.expr(distance).alias("distance"),
        sum_counts(f"IF({unseen}, new, 0)").alias("unseen_values"),
    )
