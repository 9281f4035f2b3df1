"""Fixed-depth suffix sorting: partition suffixes by anchor, then apply bucket-pointer refinement in each task."""

from __future__ import annotations

import numpy as np

from orderloom.llm.arrays import GOLDEN_RATIO_64, mix64, run_offsets

GRAM_BYTES = 8

# A 64-bit sort key packs either two bucket pointers and a position, or five bytes and a position.
_POSITION_BITS = 21
_INITIAL_DEPTH = 5
MAX_BYTES = 1 << _POSITION_BITS

# Anchors are selected for this many windows at a time, so the working set fits in the CPU cache.
_BLOCK = 1 << 15


def refine_buckets(
    content: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share a ``depth``-byte prefix with another, and their bucket offsets.

    Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2005). Suffixes
    are first bucketed by their leading q-gram, and each points to the start of its bucket in the suffix array.
    A bucket is refined by sorting on the pointers of the suffixes a fixed offset ahead. The pointers are
    updated in place, so each pass builds on the last and doubles the depth. A suffix ends at the end of its
    segment of ``content``, and is no longer refined once it is too short or is in a singleton bucket.
    """
    suffix_lengths = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(content))
    ).astype(np.int32)
    suffixes = np.flatnonzero(suffix_lengths >= _INITIAL_DEPTH)
    keys = (
        _pack_grams(content, ">u8")[suffixes] >> 8 * (GRAM_BYTES - _INITIAL_DEPTH)
    ).astype(np.int64)
    pointers = np.zeros(len(content), np.int32)
    sorted_depth = _INITIAL_DEPTH
    slots = np.arange(len(suffixes), dtype=np.int32)
    while True:
        sorted_keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = sorted_keys & MAX_BYTES - 1
        bucket_offsets = run_offsets(sorted_keys >> _POSITION_BITS)
        sizes = np.diff(bucket_offsets)
        bucket_starts = np.repeat(slots[bucket_offsets[:-1]], sizes)
        pointers[suffixes] = bucket_starts
        step = min(sorted_depth, depth - sorted_depth)
        is_active = np.repeat(sizes > 1, sizes) & (
            suffix_lengths[suffixes] >= sorted_depth + step
        )
        suffixes = suffixes[is_active]
        slots = slots[is_active]
        bucket_starts = bucket_starts[is_active]
        if not step:
            return suffixes, run_offsets(bucket_starts)
        keys = (
            bucket_starts.astype(np.int64) << _POSITION_BITS | pointers[suffixes + step]
        )
        sorted_depth += step


def max_windows_per_anchor(length: int) -> int:
    """Return the maximum number of consecutive ``length``-byte windows that can share an anchor."""
    return (length - GRAM_BYTES) // 2 + 1


def find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the ``length``-byte windows in each segment of ``content`` into runs that share an anchor.

    Returns each run's start, window count and anchor hash. An anchor is a q-gram that covers over half the
    window and depends only on the window's content, so identical windows have identical anchors. It is the
    mod-minimizer of Groot Koerkamp and Pibiri (2024), which is stable across long runs of windows.
    """
    if len(content) < length:
        return np.zeros((3, 0), np.int64)
    grams = _pack_grams(content, "<u8")
    num_candidates = max_windows_per_anchor(length)
    span = length - GRAM_BYTES + 1
    full_grams = grams[: len(content) - GRAM_BYTES + 1]
    blocks = (
        full_grams[start : start + _BLOCK + span - 1]
        for start in range(0, len(content) - length + 1, _BLOCK)
    )
    anchor_offsets = np.concatenate(
        [_find_anchor_positions(block, span, num_candidates) for block in blocks]
    )

    last_starts = offsets[1:] - length
    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    is_boundary[1 : len(anchor_offsets)] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_boundary[offsets] = is_boundary[np.maximum(last_starts + 1, offsets[:-1])] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = boundaries[:-1] <= np.repeat(
        last_starts, np.diff(np.searchsorted(boundaries, offsets))
    )
    starts = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]

    anchors = starts + anchor_offsets[starts]
    hashes = np.uint64(0)
    for shift in (*range(0, span - num_candidates, GRAM_BYTES), span - num_candidates):
        hashes = mix64(hashes ^ grams[anchors + shift])
    return starts, window_counts, hashes.view(np.int64)


def _find_anchor_positions(
    grams: np.ndarray, span: int, num_candidates: int
) -> np.ndarray:
    """Return the offset of the minimum-hash gram in each window of ``span`` grams, modulo ``num_candidates``."""
    # The low bits of a rank hold the gram's offset in the window, so ties go to the leftmost gram.
    bits = span.bit_length()
    ranks = ((grams * GOLDEN_RATIO_64) >> 32 + bits).astype(np.uint32) << bits
    covered = 1
    while step := min(covered, span - covered):
        ranks = np.minimum(ranks[:-step], ranks[step:] + np.uint32(step))
        covered += step
    positions = ranks.astype(np.uint16) & (1 << bits) - 1
    # Unsigned subtraction wraps on underflow, so this computes the modulo without a division.
    return np.minimum(positions, positions - np.uint16(num_candidates))


def _pack_grams(content: np.ndarray, dtype: str) -> np.ndarray:
    """Return the eight bytes starting at each position as a 64-bit integer, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(content), dtype, padded, strides=(1,))
