"""Candidate generation for the Chosen Path set similarity join (CPSJoin).

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each node
randomly selects MinHash tokens and routes sets with matching values to the same child. It uses the fewest
selections that meet the target recall for pairs at the threshold, at any recursion depth, while less
similar pairs are gradually separated. Small nodes are compared by brute force. Sets that are similar to much
of a large node would never be separated, so they are compared against that node and removed from the recursion.

Comparisons here use sketches and only produce candidate groups, which must be verified against the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import matrix_to_binary, mix64, to_bytes, rebatch_by_group
from orderloom.llm.linking import union_components
from orderloom.llm.runtime import (
    Batches,
    map_batches,
    checkpoint_and_release,
    checkpoint_aggregate,
)
from orderloom.llm.shingles import ShingleSets
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join

# Number of MinHash tokens per sketch. The sketch stores one byte of each.
TOKENS = 128

_CHUNK_ROWS = 1 << 15


@dataclass(frozen=True)
class ChosenPathForest:
    """Chosen Path trees that find pairs at or above ``threshold`` with probability at least ``recall``.

    The guarantee holds regardless of how many levels a pair needs to reach nodes of at most ``leaf_size`` sets.
    Most pairs need only one, in which case the miss rate is 50 times lower with the default settings.
    Increasing ``depth`` builds more trees, which then need fewer selections per node.
    """

    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 512
    depth: int = 3

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and self.leaf_size >= 2):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, and a leaf must hold a pair."
            )

    @cached_property
    def step(self) -> int:
        """Number of tokens per selection, chosen so that a pair at the threshold collides about half the time."""
        return min(max(1, int(math.log(0.5, self.threshold))), TOKENS // 16)

    @cached_property
    def selections(self) -> int:
        return math.ceil(self.threshold**-self.step)

    @cached_property
    def trees(self) -> int:
        collision_prob = survival_prob = self.threshold**self.step
        for _ in range(self.depth - 1):
            survival_prob = collision_prob * (
                1 - (1 - survival_prob) ** self.selections
            )
        return math.ceil(math.log(1 - self.recall, 1 - survival_prob))

    @cached_property
    def tolerance(self) -> int:
        """Maximum Hamming distance between candidate sketches, in bytes. Misses at most 1% of ``1 - recall``."""
        match_prob = self.threshold
        pmf = (
            math.comb(TOKENS, n) * (1 - match_prob) ** n * match_prob ** (TOKENS - n)
            for n in range(TOKENS)
        )
        return sum(cdf < 1 - (1 - self.recall) / 100 for cdf in accumulate(pmf))

    def selections_by_level(self) -> Iterator[int]:
        """Yield the minimum number of selections that preserves recall at each level below the roots, indefinitely.

        Level n gets 1 / (n (n + 1)) of the false-negative budget left by the roots. These fractions sum to one.
        """
        miss_budget = 1 - self.recall - (1 - self.threshold**self.step) ** self.trees
        level_selections, max_miss_prob = [], self._miss_chance([])
        for level in count(1):
            max_miss_prob += miss_budget / (level * (level + 1))
            level_selections.append(
                next(
                    n
                    for n in count(self.selections)
                    if self._miss_chance([*level_selections, n]) <= max_miss_prob
                )
            )
            yield level_selections[-1]

    def describe(self, sets: ShingleSets) -> dict[str, pa.Array]:
        """Compute each set's ``sketch`` and its first-level ``nodes``, one per tree."""
        tokens = sets.minwise_tokens(TOKENS)
        rng = np.random.default_rng(0)
        n_positions = self.trees * self.step
        sampled_positions = np.concatenate(
            [rng.permutation(TOKENS) for _ in range(math.ceil(n_positions / TOKENS))]
        )
        nodes = mix64(np.arange(self.trees))
        for positions in sampled_positions[:n_positions].reshape(self.step, self.trees):
            nodes = mix64(nodes ^ tokens[:, positions])
        node_lists = pa.ListArray.from_arrays(
            np.arange(len(tokens) + 1) * self.trees, nodes.astype(np.int64).ravel()
        )
        return {
            "sketch": matrix_to_binary(tokens.astype(np.uint8)),
            "nodes": node_lists,
        }

    def candidate_groups(self, sets: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``n_bytes`` of each candidate ``group`` member, given distinct sketched sets.

        A pair within a group needs verification if at least one of its members is ``core``.
        """
        nodes = sets.selectExpr("explode(nodes) AS node", "doc_id", "n_bytes", "sketch")
        leaves = []
        groups = []
        selections = self.selections_by_level()
        while not (large_nodes := _nodes_above(nodes, self.leaf_size)).isEmpty():
            leaves.append(lookup_join(nodes, large_nodes, "node", "left_anti"))
            dense_groups, remaining = self._take_dense(
                checkpoint_and_release(
                    lookup_join(nodes, large_nodes, "node", "left_semi"), "members"
                )
            )
            groups.append(dense_groups)
            nodes = checkpoint_and_release(
                self._branch(remaining, next(selections)), "nodes"
            )
        leaves = (
            union_all([*leaves, nodes]).repartition("node").sortWithinPartitions("node")
        )
        # A group's id is a hash of its members, so distinct() deduplicates groups found by several trees.
        leaf_groups = map_batches(
            leaves, self._compare_leaves, "group long, doc_id long, n_bytes long"
        ).distinct()
        return union_all(
            [
                checkpoint_aggregate(leaf_groups, "compared").withColumn(
                    "core", F.lit(True)
                ),
                *groups,
            ]
        )

    def _miss_chance(self, level_selections: list[int]) -> float:
        """Return the probability that a pair at the threshold shares no node, given the selections at each level.

        All selections sample the same sketch, so this is an expectation over the number of tokens the pair shares.
        """
        match_prob = self.threshold
        pmf = [
            math.comb(TOKENS, n) * match_prob**n * (1 - match_prob) ** (TOKENS - n)
            for n in range(TOKENS + 1)
        ]
        collision_prob = survival_prob = np.linspace(0, 1, TOKENS + 1) ** self.step
        for selections in reversed(level_selections):
            survival_prob = collision_prob * (1 - (1 - survival_prob) ** selections)
        return float(np.dot(pmf, (1 - survival_prob) ** self.trees))

    def _take_dense(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate groups for dense clusters around each node's random pivot, and the remaining members.

        Members within the tolerance of the pivot form the core. By the triangle inequality, any set similar
        to a core set is within twice the tolerance of the pivot.
        """

        @F.arrow_udf("long")
        def hamming_distance(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                np.count_nonzero(
                    _sketches_to_matrix(left) != _sketches_to_matrix(right), axis=1
                )
            )

        pivots = members.groupBy("node").agg(
            F.min_by("sketch", F.xxhash64("node", "sketch")).alias("pivot")
        )
        with_pivot = lookup_join(
            members, checkpoint_aggregate(pivots, "pivots"), "node"
        )
        with_distance = checkpoint_and_release(
            with_pivot.withColumn("distance", hamming_distance("sketch", "pivot")).drop(
                "pivot"
            ),
            "distances",
        )
        is_core = F.col("distance") <= self.tolerance
        dense_nodes = _nodes_above(
            with_distance.filter(is_core), self.leaf_size // 2
        ).withColumn("dense", F.lit(True))
        flagged = lookup_join(with_distance, dense_nodes, "node", "left")
        near_pivot = flagged.filter(
            F.col("dense") & (F.col("distance") <= 2 * self.tolerance)
        )
        groups = near_pivot.select(
            F.col("node").alias("group"), "doc_id", "n_bytes", is_core.alias("core")
        )
        return groups, flagged.filter(F.col("dense").isNull() | ~is_core)

    def _branch(self, members: DataFrame, selections: int) -> DataFrame:
        def child_node_sql(selection: int) -> str:
            positions = (
                f"pmod(hash(node, {selection}, {n}), {TOKENS}) + 1"
                for n in range(self.step)
            )
            return f"xxhash64(node, {selection}, {', '.join(f'substring(sketch, {pos}, 1)' for pos in positions)})"

        children = ", ".join(map(child_node_sql, range(selections)))
        return members.selectExpr(
            f"explode(array({children})) AS node", "doc_id", "n_bytes", "sketch"
        )

    def _compare_leaves(self, batches: Batches) -> Batches:
        """Compare sketches pairwise within each node and yield the connected components of similar sketches."""
        for chunk, _ in rebatch_by_group(batches, "node", _CHUNK_ROWS):
            nodes = chunk["node"].to_numpy()
            sketches = _sketches_to_matrix(chunk["sketch"])
            roots = np.arange(len(nodes))
            rows = np.arange(len(nodes))
            for offset in range(1, self.leaf_size):
                rows = rows[rows + offset < len(nodes)]
                rows = rows[nodes[rows] == nodes[rows + offset]]
                if not len(rows):
                    break
                unmerged = rows[roots[rows] != roots[rows + offset]]
                similar = unmerged[
                    np.count_nonzero(
                        sketches[unmerged] != sketches[unmerged + offset], axis=1
                    )
                    <= self.tolerance
                ]
                union_components(roots, similar, similar + offset)
            group_ids = np.zeros(len(nodes), np.uint64)
            np.add.at(group_ids, roots, mix64(chunk["doc_id"].to_numpy()))
            with_group = chunk.select(["doc_id", "n_bytes"]).add_column(
                0, "group", pa.array(group_ids[roots].view(np.int64))
            )
            yield with_group.filter(np.bincount(roots)[roots] > 1)


def _nodes_above(members: DataFrame, size: int) -> DataFrame:
    return checkpoint_aggregate(
        members.groupBy("node").count().filter(F.col("count") > size).select("node"),
        "large",
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return to_bytes(sketches)[0].reshape(-1, TOKENS)
