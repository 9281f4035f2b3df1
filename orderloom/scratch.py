"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import is_local
from orderloom.sources.files import TemporaryFolder

# A thread-local Spark property, so that a job's concurrent actions inherit its scope.
_SCOPE_KEY = "orderloom.scratch.scope"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = TemporaryFolder(spark, tempfile.gettempdir(), "orderloom").path
    if active_dir is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the current scope ends, or at application exit if unscoped."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or checkpoint_root(spark)
    return TemporaryFolder(spark, parent, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Intended for jobs that write out all their results."""
    sc = spark.sparkContext
    folder = TemporaryFolder(spark, checkpoint_root(spark), "job")
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, enabling pruning and size statistics downstream."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage; cheaper than :func:`materialize` if all columns are reread."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
