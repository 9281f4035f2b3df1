import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import packing, queries
from orderloom.llm.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table
from tests.llm.test_token_counts import TRICKY_TEXTS


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    tokenizer = vocabulary.tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return packing.Encoder(vocabulary)


def sequence_lengths(chunks, capacity):
    """Return each sequence's unpadded length, asserting that its chunks are contiguous and within capacity."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return lengths


def test_differencing_matches_hand_computed_loads():
    """The differences 8 - 7 and 6 - 5 are both 1, and each is then differenced against the 4."""
    assert [load for load, _ in packing.difference([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in packing.difference([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    counts = [
        len(set(packing.bin_pack_chunks(np.array([8, 7, 6, 5, 4]), capacity)[0]))
        for capacity in (30, 16, 15, 10, 8)
    ]
    assert counts == [1, 2, 3, 4, 5]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=50))
def test_windows_are_contiguous_and_within_capacity(sizes):
    lengths = Counter()
    for window, offset, size in sorted(
        zip(*packing.bin_pack_chunks(np.array(sizes), 20), sizes)
    ):
        assert offset == lengths[window]
        lengths[window] += size
    assert max(lengths.values()) <= 20


@settings(max_examples=500, deadline=None)
@given(TRICKY_TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, library_ids):
    """The long document alone produces more chunks than a task packs in one group."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, generate_text(1, 60_000)),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'x' AS start", "'y' AS filler", "'z' AS sequence_id"
    )
    packed_df = packing.pack_documents(docs, vocabulary, end_id=1, capacity=16)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df, 16, 7).collect()
    }
    assert len(chunks) > packing.MAX_GROUP_CHUNKS
    assert all(
        sequences[seq_id][used:].tolist() == [7] * (16 - used)
        for seq_id, used in sequence_lengths(chunks, 16).items()
    )
    actual = Counter(
        (chunk.doc_id, chunk.start + n, int(token))
        for chunk in chunks
        for n, token in enumerate(
            sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        )
    )
    assert actual == Counter(
        (doc_id, *entry)
        for doc_id, text in rows
        for entry in enumerate([*library_ids(text), 1])
    )


def test_pack_documents_handles_empty_input(spark, vocabulary):
    assert (
        packing.pack_documents(documents(spark, []), vocabulary, end_id=1).collect()
        == []
    )


def test_query_packs_every_token_once_with_low_padding(spark, small_data, library_ids):
    expected = {
        row["doc_id"]: np.array([*library_ids(row["text"]), 1], "<u4")
        for row in read_table(small_data, "documents")
    }
    chunks = sorted(queries.packed_chunks(spark, small_data).collect())
    tokens_seen = defaultdict(int)
    for chunk in chunks:
        ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (tokens_seen[chunk.doc_id], len(ids))
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        tokens_seen[chunk.doc_id] += chunk.length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(chunks, 2048)
    assert lengths.total() > 0.99 * 2048 * len(lengths)
