import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import chosen_paths, queries
from orderloom.llm.chosen_paths import ChosenPathForest
from orderloom.llm.near_dedup import NearDuplicateDetector
from orderloom.llm.shingles import ShingleSets
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    smallest_reachable,
    read_table,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right):
    return (
        bool(left)
        and 5 * min(len(left), len(right)) >= 4 * len(right)
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    )


def brute_force_dedup(rows, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = smallest_reachable(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    )
    return sorted(
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \n\x0b \x1c", max_size=14), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
def test_shingle_sets_and_similar_pairs_match_reference(texts, width):
    shingle_sets = ShingleSets.of(pa.array(texts, pa.string()), width)
    expected = [shingles(text, width) for text in texts]
    pairs = list(combinations(range(len(texts)), 2))
    fingerprints = shingle_sets.fingerprints()
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert [fingerprints[a] == fingerprints[b] for a, b in pairs] == [
        expected[a] == expected[b] for a, b in pairs
    ]
    assert list(zip(*shingle_sets.similar_pairs(Fraction(4, 5)))) == [
        (a, b) for a, b in pairs if is_similar(expected[a], expected[b])
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        " ".join(f"w{pair_id}x{n}" for n in range(start, start + 90))
        for pair_id in range(100)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).minwise_tokens(128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(
        0.8, abs=0.015
    ) and estimates.std() < 1.25 * np.sqrt(0.8 * 0.2 / 128)


def test_detects_pairs_at_threshold_but_not_below(spark):
    def make_text(pair_id, n_words):
        return " ".join(f"w{pair_id}x{n}" for n in range(n_words))

    rows = [
        (
            2 * pair_id + is_longer,
            make_text(pair_id, 101 if is_longer else 81 - pair_id % 2),
        )
        for pair_id in range(1000)
        for is_longer in (0, 1)
    ]
    dropped_ids = {
        row.doc_id
        for row in NearDuplicateDetector(width=2)
        .classes(documents(spark, rows))
        .filter("NOT kept")
        .collect()
    }
    assert dropped_ids <= set(range(1, 2000, 4)) and len(dropped_ids) >= 0.99 * 500


def test_deep_recursion_preserves_recall_at_threshold(spark, monkeypatch):
    """Simulate a very large cluster: for four levels, treat every node containing a pair as oversized and not dense."""
    forest = ChosenPathForest()
    size_limits = iter([1, 1, 1, 1, ChosenPathForest.leaf_size])
    nodes_above = chosen_paths._nodes_above
    empty_groups_df = spark.createDataFrame(
        [], "group long, doc_id long, n_bytes long, core boolean"
    ).limit(0)
    monkeypatch.setattr(
        chosen_paths,
        "_nodes_above",
        lambda members_df, _: nodes_above(members_df, next(size_limits)),
    )
    monkeypatch.setattr(
        ChosenPathForest,
        "_take_dense",
        lambda _, members_df: (empty_groups_df, members_df),
    )
    texts = [
        " ".join(f"w{pair_id}x{n}" for n in range(start, start + 90))
        for pair_id in range(2000)
        for start in (0, 10)
    ]
    features = forest.describe(ShingleSets.of(pa.array(texts), 1))
    features_df = spark.createDataFrame(
        pa.table(
            {"doc_id": np.arange(4000), "n_bytes": list(map(len, texts)), **features}
        )
    )
    grouped_pairs = (
        forest.candidate_groups(features_df)
        .selectExpr("group", "doc_id DIV 2 AS pair")
        .groupBy("group", "pair")
    )
    assert (
        grouped_pairs.count().filter("count = 2").select("pair").distinct().count()
        >= forest.recall * 2000
    )


def test_splitting_large_nodes_and_groups_preserves_clusters(spark):
    """Use small limits to force a dense cluster, a loose cluster and templated texts through recursion and blocking."""
    texts = [
        replace_random_words(generate_text(1, 200), seed, 1) for seed in range(120)
    ] + [generate_text(1, 200)] * 50
    texts += [
        replace_random_words(generate_text(2, 200), seed, 3 + seed % 7)
        for seed in range(150)
    ]
    templated_texts = [
        f"{generate_text(3, 100)} {generate_text(seed, 70)}" for seed in range(10, 310)
    ]
    texts += templated_texts + [
        replace_random_words(text, 5, 2) for text in templated_texts[:20]
    ]
    rows = list(zip(np.random.default_rng(3).permutation(len(texts)).tolist(), texts))
    detector = NearDuplicateDetector(
        width=2, forest=ChosenPathForest(leaf_size=32, recall=0.999), block_documents=16
    )
    assert sorted(
        detector.classes(documents(spark, rows)).collect()
    ) == brute_force_dedup(rows, 2)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(4, 170_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "X",
                long_text,
                replace_random_words(long_text, 1, 900),
            ],
            start=-3,
        ),
        (40, "twice"),
        (40, "twice"),
    ]
    docs_df = documents(spark, [*rows, (None, "x")]).selectExpr(
        "*", "1 AS member", "2 AS leader", "3 AS position", "4 AS doc"
    )
    expected = [*brute_force_dedup(rows, 5), (None, 1, None, True)]
    assert_same_rows(NearDuplicateDetector().classes(docs_df).collect(), expected)
    deduplicated_df = NearDuplicateDetector().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.drop("text").collect(),
        {(row[0], 1, 2, 3, 4) for row in expected if row[3]},
    )


def test_handles_empty_input(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_data, "documents")]
    assert sorted(
        queries.near_duplicate_classes(spark, small_data).collect()
    ) == brute_force_dedup(rows, 2)
