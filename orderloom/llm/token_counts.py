"""Exact token counts for a byte-level BPE, with a fast path for single-token strings.

Most pre-tokens are vocabulary entries, but the BPE merges do not necessarily reduce an entry to one token.
Each entry is therefore encoded once before the job, to find those that do encode as a single token.
A pre-token matching one of them counts as 1; BPE merges run only on the rest.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.decoders import ByteLevel

from orderloom.llm.arrays import segment_sums
from orderloom.llm.runtime import make_text_udf, with_derived_columns
from orderloom.llm.vocabulary import Vocabulary
from orderloom.llm.words import WordCache, WordSplitter


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the decoded vocabulary entries that encode to exactly one token on their own."""
    if not vocabulary.byte_level:
        raise ValueError(
            "The whole-token shortcut needs a byte-level BPE without a normalizer or prefix space."
        )
    tokenizer = vocabulary.tokenizer()
    decoder = ByteLevel()
    strings = [
        decoder.decode([entry])
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    ]
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(
        string for string, encoding in zip(strings, encodings) if len(encoding) == 1
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for each untruncated ``text``, without a shuffle.

    No special tokens are added, but one that appears literally in a text counts as 1. Null text is treated as
    empty and has no tokens. Rows are counted independently, so duplicates are kept and empty input gives empty
    output. Existing columns with these three names are replaced; all others pass through.
    """
    spark = docs.sparkSession
    vocab_broadcast = spark.sparkContext.broadcast(
        (vocabulary, find_single_token_strings(vocabulary))
    )
    count_udf = make_text_udf(
        spark, "long", lambda: TokenCounter(*vocab_broadcast.value)
    )
    n_bytes = F.expr("CAST(coalesce(octet_length(text), 0) AS BIGINT)")

    def derive_columns(n_tokens: Column) -> dict[str, Column]:
        return {
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }

    return with_derived_columns(docs, count_udf(F.col("text")), derive_columns)


class TokenCounter:
    """Counts the tokens in each text within a single task."""

    def __init__(self, vocabulary: Vocabulary, single_token_strings: frozenset[str]):
        tokenizer = vocabulary.tokenizer()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = single_token_strings
        longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._cutter = WordSplitter(vocabulary.added_tokens)
        self._counts = WordCache(self._count_words, pa.int64())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._cutter.cut(texts)
        return pa.array(
            segment_sums(self._counts(words).to_numpy(), offsets).astype(np.int64)
        )

    def _count_words(self, words: list[str]) -> list[int]:
        return [
            1 if word in self._whole else self._count_pre_tokens(word) for word in words
        ]

    def _count_pre_tokens(self, word: str) -> int:
        parts = self._added.split(word)
        count = len(parts) - 1
        for part in parts:
            for pre_token, (start, stop) in self._split(part):
                count += (
                    1
                    if part[start:stop] in self._whole
                    else len(self._merge(pre_token))
                )
        return count
