"""Ranking and running aggregates over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.scratch import checkpoint

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``position``.

    Up to ``windowGroupLimitThreshold``, Spark applies the per-group limit in each task before the
    shuffle. For larger limits, rows are ranked with a range-partitioned running count instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked = running_sums(df, order_by, {"position": F.lit(1)}, by)
    return ranked.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("int")
    )


def running_sums(
    df: DataFrame, order_by: Order, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named expression in ``values``."""
    return _running_aggregate(
        df,
        order_by,
        values,
        by,
        F.sum,
        lambda local_sum, offset: F.coalesce(local_sum + offset, local_sum, offset),
    )


def running_maxima(
    df: DataFrame, order_by: Order, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running maximum, including the current row, for each named expression in ``values``."""
    return _running_aggregate(df, order_by, values, by, F.max, F.greatest)


def _running_aggregate(
    df: DataFrame,
    order_by: Order,
    values: Mapping[str, Column],
    by: Sequence[str],
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate in each range partition and combine it with the aggregate of preceding partitions."""
    # Range boundaries vary between evaluations, so checkpoint to give both consumers the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct(*by, "_slice")

    # This window processes one row per group and partition. At most one group spans each partition
    # boundary, so there are fewer prefix aggregate rows than shuffle partitions.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            join_key.alias("_piece"),
            F.count("*").over(preceding_window).alias("_earlier_slices"),
            F.struct(
                *(
                    agg_func(F.col(name)).over(preceding_window).alias(name)
                    for name in values
                )
            ).alias("_carried"),
        )
        .filter("_earlier_slices > 0")
    )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_cols = {
        name: combine_func(
            agg_func(value).over(running_window), F.col("_carried")[name]
        )
        for name, value in values.items()
    }
    joined = partitioned.join(
        F.broadcast(prefix_aggregates), join_key == F.col("_piece"), "left"
    )
    return joined.withColumns(result_cols).drop("_slice", *prefix_aggregates.columns)
