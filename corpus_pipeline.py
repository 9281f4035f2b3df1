"""Convert raw documents into packed training sequences in five checkpointed stages."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import Decontaminator
from orderloom.llm.language_id import keep_known_languages, fit_language_profiles
from orderloom.llm.near_dedup import NearDuplicateDetector
from orderloom.llm.packing import assemble_sequences, pack_documents
from orderloom.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_corpus,
)
from orderloom.llm.runtime import checkpoint_and_release
from orderloom.llm.substring_dedup import RepeatedPassageDetector
from orderloom.llm.vocabulary import Vocabulary
from orderloom.operators.sizing import repartition_if_small
from orderloom.session import build_session

# Cosine similarity to the matching language profile is about 0.3 for a sentence and about 0.8 for a page.
MIN_LANGUAGE_SCORE = 0.15


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles from the ``lang`` labels and drop documents that match no profile.

    Texts that are null, empty or contain no letters are dropped. The threshold is lower for very short texts,
    so length alone never rejects one. Documents without a ``lang`` label are scored like any other.
    """
    docs = repartition_if_small(docs, "doc_id")
    return keep_known_languages(docs, fit_language_profiles(docs), MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster.

    Rows with the same id are reduced to one. Rows with no id or no words never match and are kept.
    """
    return NearDuplicateDetector(width=5).drop(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents that become empty are dropped. Texts that were already null or empty pass through unchanged.
    """
    trimmed = RepeatedPassageDetector(length=50).remove(docs)
    return trimmed.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return Decontaminator().drop(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position. A null or empty text yields one end token."""
    return pack_documents(
        repartition_if_small(docs, "doc_id"),
        Vocabulary.read(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, checkpointing each result to Parquet.

    Every stage processes full texts of any length, breaks ties by smallest id, and accepts empty input.
    All stages except the last preserve arbitrary input columns; the last ignores extra columns.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_and_release(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder or URI with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the padded sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(), args.data_dir), SEQUENCE_TOKENS
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
