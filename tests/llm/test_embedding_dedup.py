import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.embedding_dedup import (
    contenders,
    find_similar_vectors,
    principal_axes,
)
from tests.llm.corpora import smallest_reachable, read_table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(ids, embeddings, threshold=0.95):
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    component_ids = smallest_reachable(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency, 1))]
    )
    return {
        vec_id: (
            int(row.sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, row in zip(ids, adjacency)
    }


def collect_results(result_df):
    return {
        row.vec_id: (row.n_links, row.component_id, row.kept)
        for row in result_df.collect()
    }


@pytest.mark.parametrize("block_numbers", [1 << 21, 40 * 150])
def test_matches_brute_force_with_single_and_multiple_blocks(spark, block_numbers):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 40)) * np.linspace(3, 0.3, 40)
    near_threshold = centroids[rng.integers(60, size=1100)] + rng.normal(
        scale=0.42, size=(1100, 40)
    )
    dense_cluster = centroids[0] + rng.normal(scale=0.01, size=(200, 40))
    embeddings = np.vstack(
        [
            near_threshold,
            dense_cluster,
            np.repeat(centroids[1:2], 300, axis=0),
            centroids[2] * np.arange(1, 30)[:, None],
        ]
    )
    ids = (rng.permutation(len(embeddings)) - 5).tolist()
    vectors_df = spark.createDataFrame(list(zip(ids, embeddings.tolist())), SCHEMA)
    assert collect_results(
        find_similar_vectors(vectors_df, block_numbers=block_numbers)
    ) == brute_force_dedup(ids, embeddings)


def test_dissimilar_vectors_are_pruned_from_tile():
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(500, 64))
    embeddings[7] = embeddings[3] + rng.normal(scale=0.1, size=64)
    rotated = (
        embeddings
        / np.linalg.norm(embeddings, axis=1, keepdims=True)
        @ principal_axes(embeddings)
    ).astype(np.float32)
    assert [indices.tolist() for indices in contenders(rotated, rotated, 0.95)] == [
        [3, 7],
        [3, 7],
    ]


def test_handles_edge_case_vectors_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (23, [-1.0, -1.0])]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS kept", "1 AS finding", "2 AS copy_key"
    )
    result_df = find_similar_vectors(vectors_df)
    singletons = {vec_id: (0, vec_id, True) for vec_id in [*range(12), None, 22]}
    assert collect_results(result_df) == {
        **singletons,
        20: (1, 20, True),
        21: (1, 20, False),
        23: (1, 23, True),
    }
    assert result_df.filter("finding = 1 AND copy_key = 2").count() == len(rows)


def test_handles_empty_input(spark):
    assert find_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, small_data):
    rows = read_table(small_data, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_results(queries.embedding_duplicates(spark, small_data)) == expected
