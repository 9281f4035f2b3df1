"""Group linked near-duplicates into connected components, each identified by its smallest id."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.runtime import (
    Batches,
    map_batches,
    checkpoint_and_release,
    checkpoint_aggregate,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join

# Approximate number of edges that a task buffers at a time (16 MB).
LINKS_PER_TASK = 1 << 20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``member`` connected to another by an edge (``a``, ``b``) to its ``leader``, the smallest reachable id.

    Each partition first contracts its edges into star graphs centred on their smallest id, the hub. A member of
    several stars creates bridge edges between their hubs. Only these edges are resolved globally, and each member
    then inherits its hub's component.
    """
    edges = checkpoint_aggregate(edges.filter("a != b").distinct(), "links")
    # Regardless of its degree, a member gets at most one hub from each buffer of edges that a task contracts.
    stars = checkpoint_aggregate(
        _contract_partitions(edges).groupBy("a").agg(F.collect_set("b").alias("hubs")),
        "stars",
    )
    members = stars.selectExpr("a AS member", "array_min(hubs) AS hub")
    hub_edges = stars.selectExpr("explode(hubs) AS a", "array_min(hubs) AS b").filter(
        "a != b"
    )
    if not (n_hub_edges := hub_edges.count()):
        return members.withColumnRenamed("hub", "leader")
    with_roots = lookup_join(
        members,
        checkpoint_and_release(_resolve_hub_roots(hub_edges, n_hub_edges), "hubs"),
        "hub",
        "left",
    )
    return checkpoint_and_release(
        with_roots.selectExpr("member", "coalesce(leader, hub) AS leader"), "classes"
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each index pair in place in the union-find array ``roots``, which maps an index to its component's smallest."""
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _resolve_hub_roots(hub_edges: DataFrame, n_hub_edges: int) -> DataFrame:
    """Return the ``leader`` of each connected ``hub``. Edges that fit in one task skip the multi-pass distributed algorithm."""
    if n_hub_edges <= LINKS_PER_TASK:
        return _contract_partitions(hub_edges.repartition(1)).toDF("hub", "leader")
    components = checkpoint_and_release(
        connected_components(_contract_partitions(hub_edges)), "components"
    )
    roots = components.groupBy("component").agg(F.min("node").alias("leader"))
    return lookup_join(components, roots, "component").selectExpr(
        "node AS hub", "leader"
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return map_batches(
        edges, partial(_contract_batches, max_links=LINKS_PER_TASK), "a long, b long"
    )


def _contract_batches(batches: Batches, max_links: int) -> Batches:
    edge_buffer, n_buffered = [], 0
    for batch in batches:
        edge_buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_buffered += batch.num_rows
        if n_buffered >= max_links:
            yield _build_star_edges(edge_buffer)
            edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield _build_star_edges(edge_buffer)


def _build_star_edges(edge_buffer: list[np.ndarray]) -> pa.RecordBatch:
    """Return an edge from each id to the smallest id reachable through the buffered edges."""
    node_ids, endpoint_indices = np.unique(np.hstack(edge_buffer), return_inverse=True)
    roots = np.arange(len(node_ids))
    union_components(roots, *endpoint_indices.reshape(2, -1))
    return pa.record_batch({"a": node_ids, "b": node_ids[roots]})
