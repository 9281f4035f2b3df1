"""A document quality filter trained on pairwise preferences with the Bradley-Terry model.

A document's raw score (``merit``) is a weighted sum of its text features. The probability that one document
is preferred to another is the sigmoid of their score difference, so the weights are fitted with logistic
loss on feature differences. Raw scores are only relative, so the threshold is set at a corpus quantile.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import matrix_to_binary, to_bytes
from orderloom.llm.runtime import checkpoint_and_release, make_text_udf, select_texts

# Byte classes: vowels, consonants, uppercase, digits, space, line breaks, sentence punctuation, clause punctuation,
# quotes and brackets, other symbols, and non-ASCII bytes. Control characters form a twelfth class.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n\r",
    b".!?",
    b",;:-",
    b"'\"()[]",
    b"#$%&*+/<=>@\\^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            _N_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Ratio and length features are piecewise linear with these knots, so the model can penalize both extremes.
_KNOTS = np.array([0, 0.1, 0.25, 0.5, 0.75])
_N_SHAPE_FEATURES = 7
N_FEATURES = _N_BYTE_CLASSES**2 + _N_SHAPE_FEATURES * len(_KNOTS)

# Quantiles are exact over bucketed raw scores. The grid has fewer than 100,000 buckets in total.
_GRID_STEPS = 1000


@dataclass(frozen=True)
class QualityRanker:
    weights: np.ndarray

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add or replace the raw score ``merit``, computed only from the full, untruncated ``text``.

        Null text is treated as empty, and empty text is scored normally. Identical texts get equal scores.
        Other columns are preserved. Empty input yields empty output.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array((extract_text_features(texts) * self.weights).sum(axis=1))

        return docs.withColumn(
            "merit",
            make_text_udf(docs.sparkSession, "double", lambda: score_texts)(
                F.col("text")
            ),
        )


def build_preference_pairs(labels: DataFrame, opponents: int = 4) -> DataFrame:
    """Build pairs of ``preferred`` (label 1) and ``other`` (label 0) ids from (``doc_id``, ``label``) rows.

    In each of ``opponents`` rounds, documents are hashed into small buckets and paired with one document of
    the opposite label from the same bucket, so the pair count is linear in the number of labels. Nulls and
    other label values are ignored, and duplicate rows count once.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    distinct_labels = checkpoint_and_release(
        valid_labels.select("doc_id", "label").distinct(), "labels"
    )
    minority_count = min(
        distinct_labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    bucketed = distinct_labels.withColumn(
        "deal", F.expr(f"explode(sequence(1, {opponents}))")
    ).selectExpr(
        "doc_id",
        "label",
        "xxhash64(doc_id, deal) AS draw",
        f"struct(deal, pmod(draw, {max(1, minority_count // 2)})) AS heat",
    )
    representatives = bucketed.groupBy("heat", F.expr("1 - label AS label")).agg(
        F.min_by("doc_id", "draw").alias("champion")
    )
    pairs = bucketed.join(representatives, ["heat", "label"])
    return pairs.selectExpr(
        "if(label = 1, doc_id, champion) AS preferred",
        "if(label = 1, champion, doc_id) AS other",
    )


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 20_000, penalty: float = 0.01
) -> QualityRanker:
    """Fit a ranker on a random sample of at most ``max_pairs`` (``preferred``, ``other``) id pairs.

    Sampling is deterministic given the pairs. Pairs with a null or unknown id are ignored. If an id has several
    texts, the smallest serialized feature vector is used. With no pairs, every raw score is 0.
    """
    pairs = checkpoint_and_release(
        pairs.selectExpr("CAST(preferred AS BIGINT)", "CAST(other AS BIGINT)")
        .dropna()
        .distinct(),
        "pairs",
    )
    sample_key = F.pmod(F.xxhash64("preferred", "other"), F.lit(max(1, pairs.count())))
    sample = (
        pairs.filter(sample_key < 2 * max_pairs)
        .orderBy(sample_key, "preferred", "other")
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.stack([sample["preferred"].to_numpy(), sample["other"].to_numpy()])
    if not sample.num_rows:
        return QualityRanker(np.zeros(N_FEATURES))

    spark = docs.sparkSession
    sampled_ids = spark.createDataFrame(pa.table({"doc_id": np.unique(pair_ids)}))
    features_udf = make_text_udf(
        spark,
        "binary",
        lambda: lambda texts: matrix_to_binary(
            extract_text_features(texts).astype(np.float32)
        ),
    )
    examples = select_texts(docs).join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    featurized = examples.select(
        "doc_id", features_udf(F.col("text")).alias("features")
    )
    feature_table = (
        featurized.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        to_bytes(feature_table["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_FEATURES)
    )
    doc_ids = feature_table["doc_id"].to_numpy()
    preferred_indices, other_indices = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    return QualityRanker(
        fit_bradley_terry(
            features[preferred_indices] - features[other_indices], penalty
        )
    )


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights that minimize mean logistic loss over the rows of ``differences`` plus an L2 ``penalty``."""
    differences, weights = differences.astype(np.float64), np.zeros(
        differences.shape[1]
    )
    n_pairs = max(1, len(differences))

    def compute_loss(trial_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ trial_weights).sum() / n_pairs
            + penalty / 2 * trial_weights @ trial_weights
        )

    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_probs @ differences / n_pairs
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences / n_pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step


def find_quantile_threshold(scored_docs: DataFrame, quantile: float) -> float:
    """Return the highest threshold that rejects at most a ``quantile`` fraction of documents without splitting ties."""
    thresholds, counts = _build_threshold_grid(scored_docs, F.count("*"))
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    return float(
        thresholds[
            np.searchsorted(
                cumulative_counts, quantile * cumulative_counts[-1], "right"
            )
            - 1
        ]
    )


def find_best_rejection_rate(scored_docs: DataFrame, labels: DataFrame) -> float:
    """Return the rejection rate over all ``scored_docs`` that minimizes classification errors on ``labels``.

    Ties are broken by the widest gap between raw scores. Returns 0 if there are no labels.
    """
    votes = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("1 - min(label) - max(label) AS against"))
    )
    scores_with_votes = scored_docs.select("doc_id", "merit").join(
        votes, "doc_id", "left"
    )
    thresholds, counts, net_reject_votes = _build_threshold_grid(
        scores_with_votes, F.count("*"), F.coalesce(F.sum("against"), F.lit(0))
    )
    if not net_reject_votes.any():
        return 0.0
    gains = np.concatenate([[0], np.cumsum(net_reject_votes)])
    best_index = np.argmax(np.where(gains == gains.max(), np.gradient(thresholds), -1))
    # Add 0.5 to the count so that floating-point rounding of the rate cannot shift the threshold.
    return float((counts[:best_index].sum() + 0.5) / counts.sum())


def apply_threshold(
    scored_docs: DataFrame, cut: float, pass_mark: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` (0 to 1, equal to ``pass_mark`` at ``cut``) and ``predicted`` (1 at or above it)."""
    score = 1 / (
        1 + F.exp(cut - F.col("merit") - math.log(pass_mark / (1 - pass_mark)))
    )
    return scored_docs.withColumns(
        {"score": score, "predicted": (score >= pass_mark).cast("int")}
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract byte-class bigram frequencies, plus length and repetition features for words and lines."""
    buffer, offsets = to_bytes(texts)
    byte_classes = _BYTE_TO_CLASS[buffer]
    raw_bytes = buffer.tobytes()
    bigram_ids = byte_classes[:-1] * _N_BYTE_CLASSES + byte_classes[1:]
    bigram_freqs = np.zeros((len(texts), _N_BYTE_CLASSES**2))
    shape_features = np.zeros((len(texts), _N_SHAPE_FEATURES))
    for row, (start, stop) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        if stop > start:
            bigram_freqs[row] = np.bincount(
                bigram_ids[start : stop - 1], minlength=_N_BYTE_CLASSES**2
            ) / (stop - start)
        shape_features[row] = _extract_shape_features(raw_bytes[start:stop])
    hinge_features = np.maximum(shape_features[:, :, None] - _KNOTS, 0).reshape(
        len(texts), _N_SHAPE_FEATURES * len(_KNOTS)
    )
    return np.hstack([4 * np.sqrt(bigram_freqs), 2 * hinge_features])


def _extract_shape_features(text: bytes) -> tuple[float, ...]:
    words, lines = text.split(), text.splitlines()
    if not words:
        return 1, 0, 0, 0, 0, 0, 0
    word_counts = Counter(words)
    return (
        1 / math.sqrt(1 + len(words)),
        math.tanh(math.log(len(words)) / 8),
        math.tanh(len(text) / len(words) / 16),
        math.tanh(len(lines) / len(words)),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        1 - len(set(lines)) / len(lines),
    )


def _build_threshold_grid(
    scored_docs: DataFrame, *aggregates: Column
) -> tuple[np.ndarray, ...]:
    """Return thresholds below, between and above the non-empty score buckets, and each bucket's ``aggregates``."""
    bucket = F.floor(F.asinh("merit") * _GRID_STEPS).alias("cell")
    aliased_aggregates = (
        aggregate.alias(f"value_{index}") for index, aggregate in enumerate(aggregates)
    )
    histogram = (
        scored_docs.groupBy(bucket).agg(*aliased_aggregates).toArrow().sort_by("cell")
    )
    buckets, *values = (column.to_numpy() for column in histogram.columns)
    if not len(buckets):
        return np.zeros(1), *values
    lower_bounds = np.sinh(buckets / _GRID_STEPS)
    upper_bounds = np.sinh((buckets + 1) / _GRID_STEPS)
    return (
        np.concatenate(
            [
                lower_bounds[:1] - 1,
                (upper_bounds[:-1] + lower_bounds[1:]) / 2,
                upper_bounds[-1:] + 1,
            ]
        ),
        *values,
    )
