"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Each chunk starts as a partial partition with that chunk in one bin and all other bins empty. The two
partitions with the largest imbalance are merged, pairing the fullest bin of one with the emptiest of
the other, until one partition remains. Its bins have nearly equal loads; if any exceeds the capacity,
the algorithm is rerun with more bins.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    run_offsets,
    to_bytes,
    rebatch_by_group,
)
from orderloom.llm.runtime import Batches, map_batches, slice_batches
from orderloom.llm.vocabulary import Vocabulary
from orderloom.llm.words import WordCache, WordSplitter

# Chunks are packed in independent groups of about this many documents. Each group wastes about half a sequence.
GROUP_DOCUMENTS = 2048
# Maximum number of chunks a task holds at once, even with very long or duplicated documents.
MAX_GROUP_CHUNKS = 8192

_MIN_FILLER_TOKENS = 16
_JOINED_WORDS = 256


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    filler_fraction: float = 0.125,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    Differencing needs small chunks to balance bins closely, so for ``filler_fraction`` of the documents
    the last chunk is repeatedly halved. With a fraction of 0, only documents over capacity are split.

    Null text is treated as empty and yields only ``end_id``. Every row is a separate document, even with
    a null or duplicate id. Other columns are ignored. Empty input yields no chunks.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encode = _get_worker_encoder(broadcast_vocabulary.value)
        for batch in slice_batches(batches):
            token_ids, offsets = encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            lengths_per_doc = [
                compute_chunk_lengths(*doc, capacity)
                for doc in zip(token_counts.tolist(), batch["filler"].to_pylist())
            ]
            doc_indices = np.repeat(
                np.arange(len(lengths_per_doc)), list(map(len, lengths_per_doc))
            )
            lengths = np.concatenate(lengths_per_doc)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(token_counts)[doc_indices],
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": from_bytes(
                        np.insert(token_ids, offsets[1:], end_id), chunk_offsets
                    ),
                }
            )

    is_filler = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < filler_fraction * (
        1 << 20
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        is_filler.alias("filler"),
    )
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, n_documents: int, capacity: int = 2048
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``n_documents`` only determines the number of groups. Sequence ids are unique but not consecutive. Ties
    are broken by ``doc_id`` and ``start``, so the result is independent of partitioning. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_groups(batches: Batches) -> Batches:
        current_group, next_id = None, 0
        for batch, _ in rebatch_by_group(
            batches, "group", MAX_GROUP_CHUNKS, cut_large=True
        ):
            keys = batch["group"].to_numpy()
            group_offsets = run_offsets(keys)
            for start, stop in zip(group_offsets[:-1], group_offsets[1:]):
                if keys[start] != current_group:
                    current_group = keys[start]
                    next_id = keys[start] << 32
                group_chunks = batch["piece"][start:stop]
                bin_ids, offsets = bin_pack_chunks(
                    group_chunks.field("length").to_numpy(), capacity
                )
                yield pa.record_batch(
                    {
                        "piece": group_chunks,
                        "sequence_id": next_id + bin_ids,
                        "offset": offsets,
                    }
                )
                next_id += bin_ids.max() + 1

    group_key = F.pmod(
        F.xxhash64("doc_id", "start"),
        F.lit(max(1, math.ceil(n_documents / GROUP_DOCUMENTS))),
    )
    grouped = chunks.select(
        group_key.alias("group"), F.struct("*").alias("piece")
    ).repartition("group")
    schema = f"piece struct<{chunks.schema.toNullable().toDDL()}>, sequence_id long, offset long"
    assigned_chunks = map_batches(
        grouped.sortWithinPartitions("group", "piece"), pack_groups, schema
    )
    return assigned_chunks.select("piece.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize and split with :func:`chunk_documents`, then pack with :func:`assign_chunks_to_sequences`."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, vocabulary, end_id, capacity), docs.count(), capacity
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and chunk ``lengths`` for masking."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def compute_chunk_lengths(n_tokens: int, is_filler: bool, capacity: int) -> list[int]:
    n_full_chunks, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full_chunks
    while is_filler and remainder > _MIN_FILLER_TOKENS:
        lengths.append(remainder - remainder // 2)
        remainder //= 2
    return [*lengths, remainder] if remainder else lengths


def bin_pack_chunks(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin id and offset within that bin. A full-capacity chunk gets its own bin."""
    if lengths.max() > capacity:
        raise ValueError(
            f"A piece of {lengths.max()} tokens exceeds the capacity of {capacity}."
        )
    partial_indices = np.flatnonzero(lengths < capacity)
    sizes = lengths[partial_indices].tolist()
    n_bins = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes), 1
    )
    while True:
        partition = difference(sizes, n_bins)
        overflow = sum(load - capacity for load, _ in partition if load > capacity)
        if not overflow:
            break
        n_bins += max(math.ceil(overflow / capacity), n_bins // 512)

    bins = [partial_indices[list(indices)] for _, indices in partition] + list(
        np.argwhere(lengths == capacity)
    )
    order = np.concatenate(bins)
    sorted_bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
    starts = lengths_to_offsets(lengths[order])[:-1]
    bin_ids = np.empty_like(sorted_bin_ids)
    offsets = np.empty_like(starts)
    bin_ids[order], offsets[order] = (
        sorted_bin_ids,
        starts - starts[run_offsets(sorted_bin_ids)[:-1]][sorted_bin_ids],
    )
    return bin_ids, offsets


def difference(sizes: Sequence[int], n_bins: int) -> list[tuple[int, tuple[int, ...]]]:
    """Partition ``sizes`` into ``n_bins`` bins and return the load and item indices of each non-empty bin."""
    # A partition stores only its non-empty bins, sorted by ascending load. Its heap key is its negated imbalance.
    heap = [(-size, index, [(size, (index,))]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, partition = heapq.heappop(heap)
        smaller, larger = sorted((partition, heapq.heappop(heap)[2]), key=len)
        # Pair each side's fullest bins with the other side's empty bins, and merge the rest in opposite load order.
        overlap = max(0, len(smaller) + len(larger) - n_bins)
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(larger[:overlap], reversed(smaller[:overlap]))
        ]
        del larger[:overlap]
        for bin_entry in merged + smaller[overlap:]:
            insort(larger, bin_entry)
        heapq.heappush(
            heap,
            (
                (larger[0][0] if len(larger) == n_bins else 0) - larger[-1][0],
                tiebreaker,
                larger,
            ),
        )
    return heap[0][2] if heap else []


class Encoder:
    """Encodes texts into a flat array of token ids with per-text offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        self._cutter = (
            WordSplitter(vocabulary.added_tokens) if vocabulary.word_by_word else None
        )
        self._ids = WordCache(self._encode, pa.binary())
        self._word_ends = None
        if vocabulary.word_end:
            token_to_id = self._tokenizer.get_vocab()
            self._word_ends = np.zeros(max(token_to_id.values()) + 1, bool)
            self._word_ends[
                [
                    token_id
                    for token, token_id in token_to_id.items()
                    if token.endswith(vocabulary.word_end)
                ]
            ] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cutter:
            words, word_offsets = self._cutter.cut(texts)
        else:
            words = from_bytes(*to_bytes(texts))
            word_offsets = np.arange(len(texts) + 1)
        buffer, byte_offsets = to_bytes(self._ids(words))
        return buffer.view("<u4"), byte_offsets[word_offsets] // 4

    def _encode(self, words: list[str]) -> pa.Array:
        """Encode words, joining alphabetic ones because tokenizer call overhead exceeds the per-word cost."""
        is_joinable = np.array(
            [
                self._word_ends is not None and word.lstrip(" \n").isalpha()
                for word in words
            ],
            bool,
        )
        order = np.argsort(~is_joinable, kind="stable")
        n_joinable = int(is_joinable.sum())
        words = [words[index] for index in order.tolist()]
        batches = (
            words[start : min(start + _JOINED_WORDS, n_joinable)]
            for start in range(0, n_joinable, _JOINED_WORDS)
        )
        encoded_batches = [
            *map(self._encode_together, batches),
            self._encode_apart(words[n_joinable:]),
        ]
        return pa.concat_arrays(encoded_batches).take(np.argsort(order))

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode words as one string and split the result at end-of-word tokens.

        Each word yields at least one such token, so the split is valid when the counts match. Otherwise,
        fall back to encoding the words separately.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, "<u4")
        offsets = np.flatnonzero(np.append(True, self._word_ends[token_ids]))
        return (
            from_bytes(token_ids, offsets)
            if len(offsets) == len(words) + 1
            else self._encode_apart(words)
        )

    def _encode_apart(self, words: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array(
            [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return a cached encoder. Spark reuses Python workers, so its word cache persists across tasks."""
    return Encoder(vocabulary)
