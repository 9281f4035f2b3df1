"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, table: Table) -> DataFrame:
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in table.types.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def single_row_frame(spark: SparkSession, **columns: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in columns.items())
    )


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the first row per key, ordered by ``order_by``.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    return (
        df.groupBy(*key_cols)
        .agg(_pick_by_order("min_by", order_by, columns))
        .select(*key_cols, "picked.*")
    )


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from the last row per key, ordered by ``order_by``, plus any extra ``aggregates``."""
    return (
        df.groupBy(*key_cols)
        .agg(_pick_by_order("max_by", order_by, columns), *aggregates)
        .select("*", "picked.*")
        .drop("picked")
    )


def _pick_by_order(
    agg_func: str, order_by: Sequence[str], columns: Sequence[str]
) -> Column:
    return F.expr(
        f"{agg_func}(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS picked"
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not re-evaluate expensive ``columns``.

    Catalyst inlines a column's expression into any filter that it pushes below the projection.
    Filters on a generator's output cannot be pushed down, so the values go through a single-row generator.
    """
    column_list = ", ".join(columns)
    with_barrier = df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
    return with_barrier.selectExpr(*(f"`{name}`" for name in df.columns))


def as_scalar_subquery(df: DataFrame) -> Column:
    """Convert a DataFrame of at most one row to a struct-valued scalar subquery, which is null if it is empty."""
    return df.select(F.struct("*")).scalar()
