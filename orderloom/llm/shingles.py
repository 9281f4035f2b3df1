"""Word shingle sets, MinHash signatures, and exact Jaccard comparison."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    matrix_to_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_offsets,
)
from orderloom.llm.words import hash_words

_BLOCK_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, stored as a flat array of 64-bit hashes with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingle sets after lowercasing ASCII letters and splitting on ASCII whitespace.

        A non-blank text with fewer than ``width`` words yields a single shingle.
        """
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        tokens = token_lists.flatten().cast(pa.binary())
        is_word = pc.binary_length(tokens).to_numpy() > 0
        word_offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        encoded_words = tokens.filter(is_word).dictionary_encode()
        word_hashes = hash_words(encoded_words.dictionary)

        # Pad each text with zeros so that a short text's only shingle does not include words from the next text.
        n_words = np.diff(word_offsets)
        starts = word_offsets[:-1] + width * np.arange(len(texts))
        padded = np.zeros(word_offsets[-1] + width * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, n_words)] = word_hashes[
            encoded_words.indices.to_numpy()
        ]
        rolling_hashes = padded[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift - width]

        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        hashes = mix64(rolling_hashes[concat_ranges(starts, n_shingles)])
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_first = np.zeros(len(hashes) + 1, dtype=bool)
        is_first[run_offsets(hashes)] = is_first[offsets] = True
        return cls(hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint for each set. Identical sets have the same fingerprint."""
        hash_sums = [
            segment_sums(values, self.offsets)
            for values in (self.hashes, mix64(self.hashes))
        ]
        return matrix_to_binary(np.column_stack(hash_sums))

    def minwise_tokens(self, n_permutations: int) -> np.ndarray:
        """Return ``n_permutations`` MinHash values per set.

        Two sets agree on a given value with probability equal to their Jaccard similarity.
        """
        minhashes = np.zeros((n_permutations, len(self.sizes)), np.uint32)
        is_nonempty = self.sizes > 0
        values = self.hashes.astype(np.uint32)
        starts = self.offsets[:-1][is_nonempty]
        for permutation, multiplier in enumerate(
            mix64(np.arange(n_permutations)).astype(np.uint32) | 1
        ):
            minhashes[permutation, is_nonempty] = np.minimum.reduceat(
                values * multiplier, starts
            )
        return mix64(minhashes.T)

    def similar_pairs(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of non-empty sets whose Jaccard similarity is at least ``threshold``."""
        sizes, order = self.sizes, np.argsort(self.hashes)
        doc_freqs = np.diff(run_offsets(self.hashes[order]))
        postings = offsets_to_segment_ids(self.offsets)[order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        posting_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
        intersection = np.zeros((len(sizes), len(sizes)), np.int64)
        block_size = max(1, _BLOCK_CELLS // len(sizes))
        for start in range(0, len(posting_offsets) - 1, block_size):
            block_offsets = posting_offsets[start : start + block_size + 1]
            incidence = np.zeros((len(sizes), len(block_offsets) - 1), np.float32)
            incidence[
                postings[block_offsets[0] : block_offsets[-1]],
                offsets_to_segment_ids(block_offsets),
            ] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = sizes[:, None] + sizes - intersection
        return np.nonzero(
            np.triu(
                (intersection > 0)
                & (intersection * threshold.denominator >= union * threshold.numerator),
                1,
            )
        )
