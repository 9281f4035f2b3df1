"""Template tokenization: split text into words, with typed placeholders for numbers, names and units."""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash

from orderloom.llm.arrays import GOLDEN_RATIO_64, mix64, to_bytes
from orderloom.llm.words import WordCache, WordSplitter

# A token is the hash of its case-folded text, with its kind in the lowest bits.
WORD, PRONOUN, NUMBER, NAME, UNIT = range(5)
KIND_BITS = 3
KIND_MASK = (1 << KIND_BITS) - 1

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, area, volume, mass, time, speed, temperature, money and proportion. Plurals in -s are added below.
UNIT_WORDS = """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet ft yard mile acre hectare ml l milliliter millilitre liter litre cup pint quart gallon mg g kg milligram gram
    kilogram ton tonne ounce oz pound lb second sec minute min hour hr day week month year mph kph knot degree celsius
    fahrenheit kelvin cent dollar euro yen rupee usd eur gbp percent""".split()
# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Common English sentence-initial words, which must not be classified as names when capitalised.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute did do does each every find for
    from given how i if in is it of on suppose that the then there these they this to was we what when where which while
    who why with you""".split()

_WORD_LOOKUP = {
    **{word: (NUMBER, word) for word in NUMBER_WORDS},
    **{word + suffix: (UNIT, word) for word in UNIT_WORDS for suffix in ("", "s")},
    **{word: (PRONOUN, word) for word in PRONOUNS},
    **{word: (WORD, word) for word in SENTENCE_OPENERS},
}
# Scripts without spaces between words are tokenized character by character.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TOKEN = regex.compile(
    rf"\d+(?:[.,]\d+)*|[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+",
    regex.VERSION1,
)


class TemplateTokenizer:
    """Tokenizes texts into a flat token array and per-text offsets. Punctuation and whitespace are skipped."""

    def __init__(self):
        self._cutter = WordSplitter()
        self._tokens = WordCache(
            lambda words: list(map(_tokenize_word, words)), pa.binary()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = self._cutter.cut(texts)
        content, offsets = to_bytes(self._tokens(words))
        return content.view(np.uint64), offsets[word_offsets] // 8


def hash_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield ``(is_template, starts, hashes)`` for all windows of ``width`` tokens within a text, in two modes.

    Literal mode ignores token kinds, so it is case-insensitive. Template mode replaces every token other
    than a plain word with a placeholder for its kind.
    """
    num_windows = len(tokens) - width + 1
    if num_windows < 1:
        return
    kinds = tokens & KIND_MASK
    in_bounds = (
        np.repeat(offsets[1:], np.diff(offsets))[:num_windows] - np.arange(num_windows)
    ) >= width
    starts = np.flatnonzero(in_bounds)
    placeholders = mix64(np.arange(KIND_MASK + 1))[kinds.astype(np.uint8)]
    for is_template, symbols in (
        (False, tokens >> KIND_BITS),
        (True, np.where(kinds == WORD, tokens, placeholders)),
    ):
        hashes = symbols[:num_windows] * GOLDEN_RATIO_64
        for step in range(1, width):
            hashes += symbols[step : step + num_windows]
            hashes *= GOLDEN_RATIO_64
        yield is_template, starts, hashes[in_bounds].view(np.int64)


def _tokenize_word(word: str) -> bytes:
    tokens = array("Q")
    for text in _TOKEN.findall(
        word if word.isascii() else unicodedata.normalize("NFKC", word)
    ):
        normalized = text.casefold()
        kind = NUMBER if text[0].isdigit() else NAME if text[0].isupper() else WORD
        kind, normalized = _WORD_LOOKUP.get(normalized, (kind, normalized))
        tokens.append(xxhash.xxh3_64_intdigest(normalized.encode()) & ~KIND_MASK | kind)
    return tokens.tobytes()
