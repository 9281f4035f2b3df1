"""Tests for task retries and scratch storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderloom.plans.loading import build_warehouse, load_with_quarantine
from orderloom.queries import ingestion_sql, loading_sql
from orderloom.schemas import FILE_LINES, ORDERS, RAW_LINES
from orderloom.scratch import (
    checkpoint_root,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from orderloom.session import run_concurrently
from orderloom.sources.dataset import read_table
from orderloom.sources.files import Location
from orderloom.sources.order_files import read_sales_tsv
from orderloom.sources.store import TableStore
from tests.comparison import assert_matches_sql
from tests.samples import make_raw_df


def fail_first_task_attempt(df: DataFrame, marker_path: Path) -> DataFrame:
    """Return the same rows, but make each task touch ``marker_path`` and fail at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise OSError("The executor is gone.")

    return df.mapInArrow(inject_failure, df.schema)


def test_landing_recovers_from_task_failures(spark, odd_data, tmp_path):
    files = read_sales_tsv(
        spark,
        fail_first_task_attempt(
            read_table(spark, odd_data, FILE_LINES.name), tmp_path / "failed"
        ),
    )
    assert (tmp_path / "failed").exists()
    assert_matches_sql(files.records, ingestion_sql.READ_SOURCE_FILES, odd_data)


def test_loading_recovers_from_task_failures(spark, odd_data, tmp_path):
    store = TableStore(spark, tmp_path / "warehouse")
    load_with_quarantine(
        fail_first_task_attempt(
            read_table(spark, odd_data, RAW_LINES.name), tmp_path / "failed"
        ),
        store,
    )
    assert (tmp_path / "failed").exists()
    assert_matches_sql(store.read(ORDERS), loading_sql.LOAD_WITH_QUARANTINE, odd_data)


def test_task_retry_does_not_double_count_bad_row_ids(spark, tmp_path):
    raw_df = fail_first_task_attempt(
        make_raw_df(spark, {}, {"row_id": "x"}), tmp_path / "failed"
    )
    assert build_warehouse(
        raw_df, TableStore(spark, tmp_path / "warehouse")
    ).violations == {"bad_row_ids": 1}
    assert (tmp_path / "failed").exists()


def test_materialize_writes_under_checkpoint_root(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert checkpoint_root(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = Location(spark, create_scratch_folder(spark, "before"))
    with scratch_scope(spark):
        scoped_paths = [
            create_scratch_folder(spark, "own"),
            *run_concurrently(spark, lambda: create_scratch_folder(spark, "beside")),
        ]
    assert (
        unscoped_folder.exists()
        and Location(spark, create_scratch_folder(spark, "after")).exists()
    )
    assert not any(Location(spark, path).exists() for path in scoped_paths)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
