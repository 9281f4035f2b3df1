"""Spark helpers for the corpus operators: Arrow UDFs, checkpointing, and derived columns."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import SLICE_ROWS, text_slices
from orderloom.operators.sizing import (
    is_simple_scan,
    repartition_if_small,
    estimate_input_bytes,
)
from orderloom.scratch import checkpoint_root, materialize
from orderloom.session import session_settings
from orderloom.sources.files import Location, TemporaryFolder

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was submitted as an archive via ``--py-files``."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    temp_dir = TemporaryFolder(spark, checkpoint_root(spark), "code")
    target = Location(spark, f"{temp_dir.path}/{temp_dir.name}.zip")
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri())
    _shipped_app_ids.add(sc.applicationId)


def checkpoint_and_release(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def checkpoint_aggregate(df: DataFrame, label: str) -> DataFrame:
    """Run :func:`checkpoint_and_release` on an aggregate, coalesced to one task per input split or per core.

    Otherwise, a session with far more shuffle partitions would produce a write task and a small file for each.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes is not None:
        n_splits = math.ceil(input_bytes / spark._jconf.filesMaxPartitionBytes())
        df = df.coalesce(max(n_splits, spark.sparkContext.defaultParallelism))
    return checkpoint_and_release(df, label)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless it is a simple scan, so rereads are cheap and retries see the same rows and order."""
    return df if is_simple_scan(df) else checkpoint_and_release(df, "input")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning small inputs across cores in a deterministic order."""
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "CAST(text AS STRING)")
    repartitioned = repartition_if_small(texts, "doc_id")
    return (
        texts
        if repartitioned is texts
        else repartitioned.sortWithinPartitions("doc_id", "text")
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches(batches: Batches, max_rows: int = SLICE_ROWS) -> Batches:
    """Split batches into slices that each contain a bounded amount of ``text``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_rows):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession,
    return_type: str,
    func_factory: Callable[[], Callable[..., pa.Array]],
    max_rows: int = SLICE_ROWS,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns.

    Each task calls ``func_factory`` once and applies the returned function to size-bounded slices.
    """

    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in text_slices(columns[0], max_rows):
                yield func(*(column[row_slice] for column in columns))

    ship_library(spark)
    # Mark the UDF as nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(apply_to_texts, return_type).asNondeterministic()
    return lambda text, *extra_cols: text_udf(
        F.struct(text.cast("string"), *extra_cols)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``value`` once per row, then add or replace the columns that ``build_columns`` derives from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df``, then add or replace the columns that ``build_columns`` derives from the matched row.

    The matched row is passed as a struct, which is null if there is no match. The first column of
    ``lookup_df`` must be unique and is joined to ``join_key``.
    """
    key_col = unique_column_name(df, "finding_key")
    match_col = unique_column_name(df, "finding")
    keyed_lookup = lookup_df.select(
        lookup_df[0].alias(key_col), F.struct("*").alias(match_col)
    )
    joined = df.withColumn(key_col, join_key).join(keyed_lookup, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )
