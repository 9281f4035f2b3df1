"""Exact near-duplicate search over embeddings, using tiled comparison with pruning along the principal axes.

Unit vectors are rotated so that their leading coordinates carry the most energy. Each tile of pairs
accumulates dot products over those coordinates first. The remaining coordinates can contribute at most the
product of the two suffix norms, so a vector is pruned as soon as none of its pairs can reach the threshold.

Vectors are range-partitioned into equal-sized blocks along the first axis, and each is replicated only to
the blocks within its search radius on that axis. If no axis dominates, that includes most blocks and the cost
is quadratic in the number of distinct vectors, although the load stays balanced.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.linking import find_connected_components, union_components
from orderloom.llm.runtime import (
    checkpoint_and_release,
    ship_library,
    with_lookup_columns,
)
from orderloom.operators.frames import with_pushdown_barrier, union_all
from orderloom.operators.joins import lookup_join

# Maximum number of vectors used to fit the axes. The axes affect performance only, never the result.
PCA_SAMPLE_SIZE = 4096
# The axes are broadcast, so the number of dimensions is capped.
MAX_DIMENSIONS = 8192
# Block pairs are compared in multiple passes, so that no shuffle contains more than this many copies of a vector.
COPIES_PER_PASS = 4

TILE_SIZE = 1024
_FIRST_DIMENSIONS = 16
# Margin for rounding error, since bounds are computed in single precision.
_TOLERANCE = 1e-3

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_DEDUP_KEY = "struct(xxhash64(embedding) AS low, xxhash64(1, embedding) AS high)"


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_numbers: int = 1 << 21
) -> DataFrame:
    """Link all rows whose ``embedding`` values have a double-precision cosine similarity of at least ``threshold``.

    Adds ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest reachable ``vec_id``) and
    ``kept``, replacing any columns with these names. Each task holds two blocks of about ``block_numbers`` values.

    Identical vectors are compared once, and duplicate rows are linked to each other like any other rows. A row
    is never linked if its id is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different lengths are never linked. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    valid_vectors = vectors.selectExpr("CAST(vec_id AS BIGINT)", "embedding").filter(
        _IS_VALID_VECTOR
    )
    grouped = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_vectors = checkpoint_and_release(
        grouped.withColumn("copy_key", F.expr(_DEDUP_KEY)), "vectors"
    )
    matches = _compare_all_blocks(distinct_vectors, threshold, block_numbers)

    duplicate_counts = distinct_vectors.selectExpr(
        "copy_key", "first_id", "copies - 1 AS n_links"
    ).filter("n_links > 0")
    degrees = (
        duplicate_counts.union(matches.drop("leader"))
        .groupBy("copy_key", "first_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    linked = lookup_join(
        valid_vectors.selectExpr("vec_id", f"{_DEDUP_KEY} AS copy_key"),
        degrees,
        "copy_key",
    )
    linked = checkpoint_and_release(linked.distinct(), "linked")
    edges = matches.selectExpr("first_id AS a", "leader AS b").union(
        linked.select("vec_id", "first_id")
    )
    components = find_connected_components(edges).withColumnRenamed("member", "vec_id")
    link_summary = linked.join(components, "vec_id", "left").selectExpr(
        "struct(vec_id, copy_key)", "n_links", "leader"
    )

    def derive_columns(summary):
        component_id = F.coalesce(summary["leader"], F.col("vec_id").cast("long"))
        n_links = F.coalesce(summary["n_links"], F.lit(0))
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }

    join_key = F.expr(
        f"struct(CAST(vec_id AS BIGINT) AS vec_id, {_DEDUP_KEY} AS copy_key)"
    )
    return with_lookup_columns(vectors, join_key, link_summary, derive_columns)


def _compare_all_blocks(
    distinct_vectors: DataFrame, threshold: float, block_numbers: int
) -> DataFrame:
    """Return each vector's link count and local component root for every block pair in which it has links."""
    spark = distinct_vectors.sparkSession
    ship_library(spark)
    n_vectors, dimensions = distinct_vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Embeddings may have at most {MAX_DIMENSIONS} dimensions, not {dimensions}."
        )
    sample = (
        distinct_vectors.select("embedding")
        .sample(min(1.0, PCA_SAMPLE_SIZE / (n_vectors or 1)), seed=1)
        .limit(PCA_SAMPLE_SIZE)
    )
    axes = principal_axes(
        _as_matrix(sample.toArrow()["embedding"].combine_chunks(), dimensions)
    )
    broadcast_axes = spark.sparkContext.broadcast(axes)

    @F.arrow_udf("double")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _l2_normalize(_as_matrix(embeddings, dimensions))
            @ broadcast_axes.value[:, 0]
        )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, broadcast_axes.value, threshold)

    # Add a small hash-based jitter to break ties on the axis, which would otherwise skew one block.
    projected = distinct_vectors.withColumn(
        "place",
        project_onto_first_axis("embedding")
        + F.col("copy_key.low") * (_TOLERANCE / 2**64),
    )
    min_parallel_blocks = min(
        math.isqrt(4 * spark.sparkContext.defaultParallelism), n_vectors // TILE_SIZE
    )
    n_blocks = max(
        math.ceil(n_vectors * dimensions / block_numbers), min_parallel_blocks, 1
    )
    quantiles = [block / n_blocks for block in range(1, n_blocks)]
    boundaries = np.array(
        projected.approxQuantile("place", quantiles, 0.1 / n_blocks)
        if quantiles
        else []
    )

    @F.arrow_udf("long")
    def assign_block(projections: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, projections.to_numpy(), "right"))

    radius = math.sqrt(2 - 2 * threshold) + 2 * _TOLERANCE
    offsets = {"lowest": -radius, "block": 0, "highest": radius}
    with_blocks = projected.withColumns(
        {
            name: assign_block(F.col("place") + offset)
            for name, offset in offsets.items()
        }
    )
    with_blocks = with_pushdown_barrier(with_blocks, *offsets)
    schema = "copy_key struct<low: long, high: long>, first_id long, n_links long, leader long"
    n_passes = math.ceil(n_blocks / COPIES_PER_PASS)
    pairs_by_pass = (
        _assign_block_pairs(with_blocks, pass_index, n_passes).groupBy("low", "high")
        for pass_index in range(n_passes)
    )
    return union_all(
        checkpoint_and_release(pairs.applyInArrow(compare_blocks, schema), "neighbours")
        for pairs in pairs_by_pass
    )


def _assign_block_pairs(
    vectors: DataFrame, pass_index: int, n_passes: int
) -> DataFrame:
    """Replicate each vector to its in-range block pairs (``low``, ``high``) whose sum is ``pass_index`` mod ``n_passes``."""
    first_partner_sql = f"lowest + pmod({pass_index} - block - lowest, {n_passes})"
    partners = F.expr(
        f"explode(if({first_partner_sql} <= highest, sequence({first_partner_sql}, highest, {n_passes}), NULL))"
    )
    replicated = vectors.withColumn("partner", partners).drop(
        "place", "lowest", "highest"
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Return the principal axes of the normalized sample as orthonormal columns, ordered by decreasing energy."""
    unit_vectors = _l2_normalize(sample)
    return np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, ::-1].copy()


def contenders(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in two tiles of rotated unit vectors that belong to a pair that may reach ``threshold``.

    If both tiles are the same object, self-pairs are excluded.
    """
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)), np.float32)
    if left is right:
        np.fill_diagonal(dot_products, -2)
    start = 0
    while start < left.shape[1] and len(rows):
        stop = max(2 * start, _FIRST_DIMENSIONS)
        dot_products += left[rows, start:stop] @ right[columns, start:stop].T
        upper_bounds = np.outer(
            np.linalg.norm(left[rows, stop:], axis=1),
            np.linalg.norm(right[columns, stop:], axis=1),
        )
        upper_bounds += dot_products
        is_candidate = upper_bounds >= threshold - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        dot_products = dot_products[row_mask][:, column_mask]
        start = stop
    return rows, columns


def _compare_blocks(
    block_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    block_pair = block_pair.sort_by([("block", "ascending"), ("first_id", "ascending")])
    embeddings = block_pair["embedding"].combine_chunks()
    copies = block_pair["copies"].to_numpy()
    matrix = _as_matrix(embeddings, len(axes))
    lengths = embeddings.value_lengths().to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    rotated = (_l2_normalize(matrix) @ axes).astype(np.float32)

    def split_into_tiles(start: int, stop: int) -> list[tuple[int, np.ndarray]]:
        return [
            (offset, rotated[offset : min(offset + TILE_SIZE, stop)])
            for offset in range(start, stop, TILE_SIZE)
        ]

    low = block_pair["low"][0].as_py()
    high = block_pair["high"][0].as_py()
    boundary = int(np.searchsorted(block_pair["block"].to_numpy(), low, "right"))
    low_tiles = split_into_tiles(0, boundary)
    high_tiles = split_into_tiles(boundary, len(block_pair))
    n_links = np.zeros(len(block_pair), np.int64)
    roots = np.arange(len(block_pair))
    for tile_index, (left_start, left) in enumerate(low_tiles):
        for right_start, right in low_tiles[tile_index:] if low == high else high_tiles:
            rows, columns = contenders(left, right, threshold)
            rows = rows + left_start
            columns = columns + right_start
            is_linked = (
                matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
                >= threshold
            )
            is_linked &= (rows[:, None] < columns) & (
                lengths[rows, None] == lengths[columns]
            )
            n_links[rows] += is_linked @ copies[columns]
            n_links[columns] += copies[rows] @ is_linked
            linked_rows, linked_columns = np.nonzero(is_linked)
            union_components(roots, rows[linked_rows], columns[linked_columns])
    matches = block_pair.select(["copy_key", "first_id"]).append_column(
        "n_links", pa.array(n_links)
    )
    return matches.append_column("leader", block_pair["first_id"].take(roots)).filter(
        n_links > 0
    )


def _as_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two to avoid overflow or underflow when squaring."""
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
