"""NumPy and Arrow idioms for the work inside a task, where memory must stay bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of this size, because each byte takes several machine words meanwhile.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several pieces starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours in ``keys``."""
    opens = np.ones(len(keys) + 1, dtype=bool)
    opens[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(opens)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of ``values``; 0 for an empty one."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[offsets])


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and their offsets. A null is empty."""
    filled = values.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, byte_buffer = filled.buffers()
    if not len(filled) or byte_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(filled) + 1, 4 * filled.offset
    ).astype(np.int64)
    return (
        np.frombuffer(byte_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each piece of ``values`` as one binary string."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Each row of ``matrix`` as one binary string."""
    return from_bytes(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list(values: pa.Array) -> list:
    """Like ``to_pylist``, and several times faster for strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


def text_slices(texts: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    """Cut ``texts`` into runs of at most ``SLICE_BYTES``. A longer text is never cut, but stands alone."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int, cut_large: bool = False
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Regroup rows sorted by ``key`` into chunks of at most ``max_rows`` that end where a group ends.

    A larger group is a chunk of its own, or with ``cut_large`` several. Each chunk comes with
    whether it is only a part of its group.
    """
    held, continued = None, False
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        while held.num_rows > max_rows:
            keys = held[key].to_numpy()
            first_end = int(np.searchsorted(keys, keys[0], "right"))
            cut = cut_large and first_end > max_rows
            if cut:
                stop = max_rows
            elif first_end == len(keys):
                break
            else:
                stop = (
                    first_end
                    if continued
                    else max(first_end, int(np.searchsorted(keys, keys[max_rows])))
                )
            yield held[:stop], cut or continued
            held, continued = held[stop:], cut
    if held is not None and held.num_rows:
        yield held, continued
