from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import linking
from orderloom.llm.arrays import SLICE_BYTES, text_slices, to_bytes, rebatch_by_group
from orderloom.llm.runtime import (
    map_batches,
    ensure_materialized,
    checkpoint_and_release,
    checkpoint_aggregate,
)
from orderloom.session import session_settings
from tests.llm.corpora import smallest_reachable


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 8), max_size=60),
    st.integers(1, 9),
    st.integers(1, 7),
    st.booleans(),
)
def test_rebatch_keeps_groups_intact_or_flags_partial_chunks(
    keys, batch_size, max_rows, split_large
):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    chunks = [
        (chunk["key"].to_pylist(), is_partial)
        for chunk, is_partial in rebatch_by_group(batches, "key", max_rows, split_large)
    ]
    assert [key for chunk, _ in chunks for key in chunk] == keys
    for chunk, is_partial in chunks:
        assert is_partial == any(chunk.count(key) < keys.count(key) for key in chunk)
        assert len(chunk) <= max_rows or (not split_large and len(set(chunk)) == 1)
        assert split_large or not is_partial


def test_oversized_text_gets_its_own_slice():
    texts = pa.array(["a", None, "b" * (SLICE_BYTES + 1), "c", "d", "e"])
    assert [(span.start, span.stop) for span in text_slices(texts, max_rows=2)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_to_bytes_handles_sliced_array_with_nulls():
    data, offsets = to_bytes(pa.array(["skip", "é", None, "xy"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éxy".encode(), [0, 2, 2, 4])


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_union_components_labels_nodes_with_min_id(edges):
    component_ids = np.arange(30)
    linking.union_components(component_ids, *np.array(edges).T)
    assert dict(enumerate(component_ids)) == smallest_reachable(range(30), edges)


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_single_task_and_distributed_components_match(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", links_per_task)
    edges = (
        [(n + 1, n) for n in range(-3, 6)]
        + [(100, n) for n in range(90, 99)]
        + [(7, 8), (8, 7), (50, 50)]
    )
    expected = smallest_reachable(
        {node for edge in edges for node in edge} - {50}, edges[:-1]
    )
    assert (
        dict(
            linking.find_connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_edges_are_distributed_across_partitions(spark, monkeypatch, as_if_large):
    partition_sizes = []

    def spy_map_batches(df, *args):
        partition_sizes.extend(
            row["count"]
            for row in df.selectExpr("spark_partition_id() p")
            .groupBy("p")
            .count()
            .collect()
        )
        return map_batches(df, *args)

    monkeypatch.setattr(linking, "map_batches", spy_map_batches)
    components_df = linking.find_connected_components(
        spark.range(0, 200, 2).selectExpr("id + 1 AS a", "id AS b")
    )
    assert dict(components_df.collect()) == {n: n - n % 2 for n in range(200)}
    assert sum(partition_sizes) == 100 and max(partition_sizes) <= 50


def test_cross_partition_chain_converges_in_few_jobs(spark, as_if_large):
    chain_df = spark.createDataFrame(
        list(pairwise(np.random.default_rng(1).permutation(300).tolist())),
        "a long, b long",
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "chain")
    try:
        components_df = linking.find_connected_components(chain_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert dict(components_df.collect()) == dict.fromkeys(range(300), 0)
    assert len(sc.statusTracker().getJobIdsForGroup("chain")) <= 15


def test_cross_partition_edges_over_task_limit_use_distributed_algorithm(
    spark, monkeypatch, as_if_large
):
    calls = []
    original_fn = linking.connected_components
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 3)
    monkeypatch.setattr(
        linking,
        "connected_components",
        lambda edges: calls.append(edges) or original_fn(edges),
    )
    edge_rows = [(n, n + 1) for n in range(-20, 40) if n % 5 != 4] + [(100, 101)]
    components_df = linking.find_connected_components(
        spark.createDataFrame(edge_rows, "a long, b long")
    )
    assert sorted(components_df.collect()) == [
        *((n, n - n % 5) for n in range(-20, 40)),
        (100, 100),
        (101, 100),
    ]
    assert len(calls) == 1


def test_checkpoint_aggregate_file_count_depends_on_input_not_shuffle_partitions(spark):
    n_cores = spark.sparkContext.defaultParallelism
    counts_df = (
        checkpoint_and_release(spark.range(5000), "numbers").groupBy("id").count()
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(4 * n_cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for split_bytes, expected_files in (("1m", n_cores), ("100", 4 * n_cores)):
        with session_settings(
            spark, {**shuffle_conf, "spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            checkpointed_df = checkpoint_aggregate(counts_df, "counts")
        assert (len(checkpointed_df.inputFiles()), checkpointed_df.count()) == (
            expected_files,
            5000,
        )


def test_ensure_materialized_skips_plain_file_scans(spark, small_data):
    scan_df = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .filter("doc_id < 5")
        .select("doc_id")
    )
    assert ensure_materialized(scan_df) is scan_df
    assert ensure_materialized(scan_df.distinct()).inputFiles() != scan_df.inputFiles()
