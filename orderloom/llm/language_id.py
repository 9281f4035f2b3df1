"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter maps to a
random +1/-1 vector. A trigram is encoded as the element-wise product of its letter vectors, each rotated by its
distance from the end. A text's profile is the sum of its trigram vectors, and a language's prototype is the sum
over its training texts. Each text is assigned the language whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_list,
)
from orderloom.llm.runtime import (
    Batches,
    map_batches,
    slice_batches,
    make_text_udf,
    with_derived_columns,
)

UNDETERMINED = "und"

# The prototypes are broadcast, so the number of languages is capped.
MAX_LANGUAGES = 2048

# Typical sentence length. Texts at least this long must meet the filter's full score threshold.
SENTENCE_CHARS = 80

_LETTER_BITS = 21
_BLOCK_TRIGRAMS = 1024
_BLOCK_TEXTS = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Integer-valued prototype vectors, one row per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the nearest language for each text and the cosine similarity to its prototype."""
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        rows, trigrams, counts = count_trigrams(texts)
        if self.languages and len(rows):
            rows_with_letters = np.unique(rows)
            profiles = sum_trigram_vectors(
                rows, trigrams, counts, len(texts), self.prototypes.shape[1]
            )[rows_with_letters]
            norms = np.outer(
                np.linalg.norm(profiles, axis=1),
                np.linalg.norm(self.prototypes, axis=1),
            )
            similarities = profiles @ self.prototypes.T / np.maximum(norms, 1)
            labels[rows_with_letters] = np.array(self.languages, dtype=object)[
                similarities.argmax(axis=1)
            ]
            scores[rows_with_letters] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "score"]
        )


def fit_language_profiles(
    examples: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Fit a prototype for each ``lang`` from the full ``text`` of all its examples.

    Prototypes are sums, so tasks only count trigrams, and each distinct trigram is encoded once per language.
    Examples with no language or no letters are ignored. Duplicate examples count each time they occur.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The number of dimensions must be a positive multiple of 64.")

    def build_partial_prototypes(batches: Batches) -> Batches:
        for batch in batches:
            languages, order = batch["lang"].dictionary_encode(), np.argsort(
                batch["trigram"].to_numpy()
            )
            columns = (
                column.to_numpy()[order]
                for column in (languages.indices, batch["trigram"], batch["uses"])
            )
            partial_sums = sum_trigram_vectors(
                *columns, len(languages.dictionary), dimensions
            )
            yield pa.record_batch(
                {"lang": languages.dictionary, "part": list(partial_sums)}
            )

    labelled = examples.selectExpr(
        "CAST(lang AS STRING)", "CAST(text AS STRING)"
    ).dropna()
    trigram_counts = map_batches(
        labelled, _count_by_language, "lang string, trigram long, uses long"
    )
    totals = trigram_counts.groupBy("lang", "trigram").agg(F.sum("uses").alias("uses"))
    # Sort so that each batch spans few languages and therefore emits few partial prototypes.
    partial_sums = map_batches(
        totals.sortWithinPartitions("lang"),
        build_partial_prototypes,
        "lang string, part array<double>",
    )
    summed = (
        partial_sums.select("lang", F.posexplode("part"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    entries = summed.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
    if entries.num_rows > MAX_LANGUAGES * dimensions:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")
    entries = entries.sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = entries["value"].to_numpy().reshape(-1, dimensions)
    scale = np.iinfo(np.int16).max / np.abs(prototypes).max(
        axis=1, keepdims=True, initial=1
    )
    return LanguageProfiles(
        tuple(entries["lang"].unique().to_pylist()), np.rint(prototypes * scale)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to that language's prototype, clipped at 0.

    Both depend only on the full ``text``, so identical texts get identical results. Texts that are null or have
    no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty. Ties go to the language name
    that sorts first. Existing columns with these two names are replaced and all others are preserved. Empty
    input produces empty output.
    """
    return with_derived_columns(
        docs,
        _predict_language(docs, profiles),
        lambda prediction: {
            "lang_pred": prediction["language"],
            "score": prediction["score"],
        },
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Filter out documents that match none of the fitted languages, leaving the columns unchanged.

    The cosine similarity of unrelated profiles has a standard deviation of 1 / sqrt(dimensions), and the default
    threshold is three times that. An explicit ``min_score`` applies in full to texts of at least ``SENTENCE_CHARS``.
    For shorter texts it scales with the square root of the length, as scores in known languages do, so a single
    foreign word may pass. If ``profiles`` is empty, only documents with no letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    if min_score is None:
        threshold = F.lit(3 / profiles.prototypes.shape[1] ** 0.5)
    else:
        threshold = min_score * F.sqrt(
            F.least(F.length("doc.text") / SENTENCE_CHARS, F.lit(1))
        )
    scored_docs = docs.select(
        F.struct("*").alias("doc"), _predict_language(docs, profiles).alias("found")
    )
    return scored_docs.filter(
        (F.col("found.score") > 0) & (F.col("found.score") >= threshold)
    ).select("doc.*")


def _predict_language(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    spark = docs.sparkSession
    broadcast_profiles = spark.sparkContext.broadcast(profiles)
    classify_udf = make_text_udf(
        spark,
        "language string, score double",
        lambda: broadcast_profiles.value.classify,
        _BLOCK_TEXTS,
    )
    return classify_udf(F.col("text"))


def count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices, trigrams and counts, with identical trigrams adjacent.

    One trigram is centred on each letter. Case is ignored, and non-letters are treated as spaces.
    """
    strings = [
        text.decode("utf-8", "replace")
        for text in to_list(texts.cast(pa.binary()).fill_null(b""))
    ]
    letters = _letter_codes()[
        np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32)
    ]
    centres = np.flatnonzero(letters[1:-1])
    packed = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )[centres]
    rows = offsets_to_segment_ids(
        np.searchsorted(
            centres, lengths_to_offsets([len(string) + 1 for string in strings])
        )
    )
    encoded = pa.array(packed).dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(texts) + rows
    pair_keys = np.sort(
        pair_keys.astype(np.min_scalar_type(len(encoded.dictionary) * len(texts)))
    )
    runs = run_offsets(pair_keys)
    codes, rows = np.divmod(pair_keys[runs[:-1]].astype(np.int64), len(texts))
    return rows, encoded.dictionary.to_numpy()[codes], np.diff(runs)


def encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a +1/-1 vector. Internally a set bit represents -1, so XOR acts as multiplication."""
    word_indices = np.arange(dimensions // 64)
    sign_bits = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for distance in range(3):
        letters = trigrams >> distance * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        sign_bits ^= np.roll(
            mix64(letters[:, None] << 32 | word_indices), distance, axis=1
        )
    return 1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)


def sum_trigram_vectors(
    rows: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    n_rows: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of each row's trigram vectors. Adjacent identical trigrams are encoded only once."""
    profiles = np.zeros((n_rows, dimensions))
    runs = run_offsets(trigrams)
    for start in range(0, len(runs) - 1, _BLOCK_TRIGRAMS):
        block_offsets = runs[start : start + _BLOCK_TRIGRAMS + 1]
        block_slice = slice(block_offsets[0], block_offsets[-1])
        weights = np.zeros((n_rows, len(block_offsets) - 1), np.float32)
        weights[rows[block_slice], offsets_to_segment_ids(block_offsets)] = (
            dampen_counts(counts[block_slice])
        )
        nonzero_rows = np.flatnonzero(weights.any(axis=1))
        profiles[nonzero_rows] += weights[nonzero_rows] @ encode_trigrams(
            trigrams[block_offsets[:-1]], dimensions
        ).astype(np.float32)
    return profiles


def dampen_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts sublinearly so that repeated words do not dominate. Integer weights keep sums order-independent."""
    return np.rint(2 * np.sqrt(counts)).astype(np.int64)


def _count_by_language(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        rows, trigrams, counts = count_trigrams(batch["text"])
        trigram_weights = pa.table(
            {
                "lang": batch["lang"].take(rows),
                "trigram": trigrams,
                "uses": dampen_counts(counts),
            }
        )
        summed = trigram_weights.group_by(
            ["lang", "trigram"], use_threads=False
        ).aggregate([("uses", "sum")])
        yield from summed.rename_columns(trigram_weights.column_names).to_batches()


@cache
def _letter_codes() -> np.ndarray:
    """Build a lookup table that maps each code point to its lowercase code point, or to 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ),
        np.int64,
    )
