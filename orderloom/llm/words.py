"""Word splitting and per-word caching, since words repeat far more often than whole texts in a corpus."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderloom.llm.arrays import from_bytes, to_bytes, to_list

# Enough for about a million words.
CACHE_BYTES = 16 << 20
_CACHE_SLOTS = 1 << 22

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class WordSplitter:
    """Splits texts losslessly, without breaking up a word, number or run of punctuation.

    Splits occur before the last space or newline preceding a word, and between an ASCII letter and a
    punctuation mark. No split occurs inside or next to a ``protected`` string.
    """

    def __init__(self, protected: Sequence[str] = ()):
        protected_bytes = set("".join(protected).encode())
        protected_first_bytes = {token.encode()[0] for token in protected}
        self._blanks = _byte_table(set(b" \n") - protected_bytes)
        self._word_openers = _byte_table(
            set(range(0x21, 0x100))
            - set(_WHITESPACE_LEAD_BYTES)
            - protected_first_bytes
        )
        self._letters = _byte_table(set(string.ascii_letters.encode()))
        self._marks = _byte_table(set(string.punctuation.encode()) - protected_bytes)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the words in ``texts``, and per-text offsets into it."""
        content, offsets = to_bytes(texts)
        left, right = content[:-1], content[1:]
        is_boundary = np.zeros(len(content) + 1, dtype=bool)
        is_boundary[: len(left)] = self._blanks[left] & self._word_openers[right]
        # Discard matches at the last byte of a text, since the following byte belongs to the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[1 : len(left) + 1] |= self._letters[left] & self._marks[right]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return from_bytes(content, starts), np.searchsorted(starts, offsets)


class WordCache:
    """Memoizes an expensive per-word function. The cache is cleared when it is full."""

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence | pa.Array],
        result_type: pa.DataType,
    ):
        self._compute = compute
        self._result_type = result_type
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > CACHE_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        # A slot points to the last word that hashed to it, so compare the words to rule out a collision.
        slots = (hash_words(distinct) % _CACHE_SLOTS).astype(np.int32)
        entries = self._slots[slots]
        is_miss = (
            pc.not_equal(self._words.take(entries), distinct)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        new_words = distinct.filter(is_miss)
        entries[is_miss] = self._slots[slots[is_miss]] = len(self._words) + np.arange(
            len(new_words)
        )
        results = pa.array(
            self._compute(
                [word.decode("utf-8", "replace") for word in to_list(new_words)]
            ),
            self._result_type,
        )
        self._words, self._results = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._results, results])
        return self._results.take(entries).take(encoded.indices)

    def _forget(self) -> None:
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._words, self._results = pa.nulls(1, pa.binary()), pa.nulls(
            1, self._result_type
        )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(words)), np.uint64, len(words)
    )


def _byte_table(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
