import zlib

import numpy as np
import pytest

from orderloom.llm import quality_ranking as ranking
from orderloom.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table

LABELS = "doc_id long, label int"


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = ranking.fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_preference_pairs_are_bounded_and_prefer_positive_labels(spark):
    rows = [(n, int(n >= 100)) for n in range(500)] + [
        (None, 1),
        (600, None),
        (601, 5),
        (0, 0),
    ]
    pairs = ranking.build_preference_pairs(
        spark.createDataFrame(rows, LABELS), opponents=4
    ).collect()
    assert all(500 > preferred >= 100 > other for preferred, other in pairs)
    assert (
        len(pairs) <= 4 * 500
        and len({doc_id for pair in pairs for doc_id in pair}) > 490
    )


def test_low_quality_text_ranks_below_prose_and_edge_cases_are_scored(spark):
    # Generate synthetic low-quality text by repeating one word or inserting symbols.
    texts = [generate_text(n, 80) for n in range(30)] + [
        f"{generate_text(n, 1)} " * 80 for n in range(8)
    ]
    texts += [generate_text(n, 80).replace(" ", "#$ ") for n in range(8)]
    labels = spark.createDataFrame(
        [(n, int(n < 30)) for n in range(2, 44) if n != 30] + [(99, 0)], LABELS
    )
    ranker = ranking.fit_ranker(
        documents(spark, [*enumerate(texts), (2, texts[2])]),
        ranking.build_preference_pairs(labels),
        max_pairs=60,
    )

    held_out = [
        texts[0],
        texts[0],
        texts[1],
        texts[30],
        texts[44],
        *EDGE_CASE_TEXTS,
        generate_text(1, 160_000),
    ]
    docs = documents(spark, [(None, text) for text in held_out]).selectExpr(
        "*", "'x' AS merit", "'y' AS score"
    )
    scores = [
        row.score
        for row in ranking.apply_threshold(ranker.rank(docs), cut=0.0)
        .drop("text")
        .collect()
    ]
    assert scores[0] == scores[1] and min(scores[:3]) > max(scores[3:5])
    assert scores[5] == scores[6] and all(0 <= score <= 1 for score in scores)


def test_quantile_threshold_does_not_split_ties(spark):
    ranked_df = spark.createDataFrame(
        list(enumerate([-3.0, -1.0, 0.5, 0.5, 0.5, 2.0, 3.0, 4.0])),
        "doc_id long, merit double",
    )

    def count_rejected(rate):
        return (
            ranking.apply_threshold(
                ranked_df, ranking.find_quantile_threshold(ranked_df, rate), 0.3
            )
            .filter("predicted = 0")
            .count()
        )

    assert [count_rejected(rate) for rate in (0, 0.25, 0.5, 0.625, 1)] == [
        0,
        2,
        2,
        5,
        8,
    ]
    assert (
        count_rejected(
            ranking.find_best_rejection_rate(
                ranked_df,
                spark.createDataFrame([(0, 0), (1, 0), (2, 1), (6, 1), (7, 0)], LABELS),
            )
        )
        == 2
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_all_documents_pass_without_preference_pairs(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(doc_id, 1) for doc_id, _ in rows], LABELS)
    ranked_df = ranking.fit_ranker(docs, ranking.build_preference_pairs(labels)).rank(
        docs
    )
    threshold = ranking.find_quantile_threshold(
        ranked_df, ranking.find_best_rejection_rate(ranked_df, labels)
    )
    assert ranking.apply_threshold(ranked_df, threshold).select(
        "merit", "predicted"
    ).collect() == [(0, 1)] * len(rows)


def test_held_out_accuracy(spark, small_data):
    labels = {row["doc_id"]: row["quality"] for row in read_table(small_data, "labels")}
    scored = queries.quality_scores(spark, small_data).collect()
    assert len(scored) == len(read_table(small_data, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scored
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )
