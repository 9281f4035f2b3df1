"""Predefined corpus queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import packing, quality_ranking
from orderloom.llm.decontamination import Decontaminator
from orderloom.llm.embedding_dedup import find_similar_vectors
from orderloom.llm.language_id import identify_languages, fit_language_profiles
from orderloom.llm.near_dedup import NearDuplicateDetector
from orderloom.llm.runtime import checkpoint_and_release
from orderloom.llm.substring_dedup import RepeatedPassageDetector
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.vocabulary import Vocabulary
from orderloom.operators.sizing import repartition_if_small
from orderloom.sources.dataset import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the 80% training split."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~_is_holdout()))
    )
    return predictions.select("doc_id", _is_holdout(), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95 and its near-duplicate component."""
    components = find_similar_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), Vocabulary.read(COUNTING_TOKENIZER), limit=512
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, matching on word-bigram Jaccard similarity >= 0.8."""
    return NearDuplicateDetector(width=2).classes(read_corpus(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the strongest match for each."""
    flagged = Decontaminator().flag(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "matched_words", "verbatim"
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    docs = _read_documents(spark, data_dir)
    chunks = packing.chunk_documents(
        docs, Vocabulary.read(PACKING_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(
        checksummed_chunks, docs.count(), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes seen in an earlier document, and hash the remaining text."""
    deduplicated = RepeatedPassageDetector(length=50).find(read_corpus(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "CAST(coalesce(octet_length(text), 0) - length(kept) AS BIGINT) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker fitted on the training labels. Scores of 0.3 or higher pass."""
    labels = (
        read_corpus(spark, data_dir, "labels")
        .selectExpr("doc_id", "quality AS label")
        .filter(~_is_holdout())
    )
    ranker = quality_ranking.fit_ranker(
        read_corpus(spark, data_dir), quality_ranking.build_preference_pairs(labels)
    )
    scored_docs = checkpoint_and_release(
        ranker.rank(_read_documents(spark, data_dir)).select("doc_id", "merit"),
        "merits",
    )
    threshold = quality_ranking.find_quantile_threshold(
        scored_docs, quality_ranking.find_best_rejection_rate(scored_docs, labels)
    )
    return quality_ranking.apply_threshold(
        scored_docs, threshold, pass_mark=0.3
    ).select("doc_id", _is_holdout(), "score", "predicted")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir), "doc_id")


def _is_holdout() -> Column:
    """Flag a deterministic 20% holdout split, excluded from training. Documents with a null id are also held out."""
    return F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, true)").alias(
        "held_out"
    )
