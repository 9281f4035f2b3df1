"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.session import build_session, session_settings
from tests import samples

FAST_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = f"{FAST_JVM_OPTIONS} -Dderby.system.home={base_dir}"
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), samples.make_empty_tables()
    )


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Record the path of every file scan in the query plan of each subsequent write, count and collect."""
    scanned_paths = []

    def patch_action(cls: type, method_name: str) -> None:
        original_action = getattr(cls, method_name)

        def record_scans(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_paths.append(
                        leaf.relation().location().rootPaths().head().toString()
                    )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_scans)

    patch_action(DataFrameWriter, "parquet")
    for method_name in ("collect", "count"):
        patch_action(type(spark.range(0)), method_name)
    return scanned_paths


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables: use small input splits and disable auto-broadcast and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "2048",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
