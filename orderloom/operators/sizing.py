"""Estimate DataFrame input sizes to guide broadcast and parallelism decisions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

# Minimum on-disk input size that justifies a separate task.
MIN_TASK_BYTES = 128 << 10

_SCAN_NODES = {"Project", "Filter", "Union", "LogicalRelation", "LocalRelation"}


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the leaf relations of ``rows``, or None if Spark has no estimate."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return size if size < rows.sparkSession._jconf.defaultSizeInBytes() else None


def is_simple_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is deterministic and cheap to recompute: only scans, projections, filters and unions."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return plan.deterministic() and all(
        name in _SCAN_NODES for name in _iter_plan_node_names(plan)
    )


def has_join(rows: DataFrame) -> bool:
    return "Join" in _iter_plan_node_names(rows._jdf.queryExecution().analyzed())


def _iter_plan_node_names(plan) -> Iterator[str]:
    yield plan.nodeName()
    children = plan.children()
    for i in range(children.size()):
        yield from _iter_plan_node_names(children.apply(i))


def fits_broadcast(rows: DataFrame, copies: int = 1) -> bool:
    """Return whether the input size of ``rows`` times ``copies`` is within the session's broadcast threshold."""
    size = estimate_input_bytes(rows)
    return (
        size is not None
        and copies * size <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input size of ``rows`` is within ``spark.sql.files.maxPartitionBytes``."""
    size = estimate_input_bytes(rows)
    return (
        size is not None and size <= rows.sparkSession._jconf.filesMaxPartitionBytes()
    )


def is_smaller(rows: DataFrame, other: DataFrame) -> bool:
    """Return whether the inputs of ``rows`` are known to be smaller than those of ``other``."""
    size = estimate_input_bytes(rows)
    other_size = estimate_input_bytes(other)
    return size is not None and other_size is not None and size < other_size


def repartition_if_small(rows: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a small table before expensive per-row work, to use cores its scan would leave idle.

    Larger tables are returned unchanged, so this never shuffles more than one task's worth of rows.
    """
    if not fits_one_task(rows):
        return rows
    spark = rows.sparkSession
    size = estimate_input_bytes(rows)
    scan_tasks = len(rows.inputFiles()) + size // max(
        1, spark._jconf.filesOpenCostInBytes()
    )
    num_partitions = min(spark.sparkContext.defaultParallelism, size // MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions, key)
        if 0 < 2 * scan_tasks < num_partitions
        else rows
    )
