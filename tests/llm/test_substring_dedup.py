import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.arrays import to_bytes
from orderloom.llm.substring_dedup import RepeatedPassageDetector
from orderloom.llm.suffix_buckets import (
    find_anchor_runs,
    max_windows_per_anchor,
    refine_buckets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_table,
)

REPETITIVE_CONTENTS = st.lists(
    st.lists(
        st.sampled_from([b"ab", b"a", b"\0", b"abcdefghijk\xff"]), max_size=25
    ).map(b"".join),
    max_size=6,
)


def brute_force_dedup(rows, length):
    """Return (doc_id, removed spans, kept bytes) per row, removing windows that also occur under a lower doc_id."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, content in sorted(contents, reverse=True):
        min_doc_ids.update(
            (content[pos : pos + length], doc_id)
            for pos in range(len(content) - length + 1)
        )
    results = []
    for doc_id, content in contents:
        removal_mask = bytearray(len(content))
        for pos in range(len(content) - length + 1):
            if min_doc_ids[content[pos : pos + length]] < doc_id:
                removal_mask[pos : pos + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return sorted(results)


def get_window_starts(content, offsets, length):
    starts = defaultdict(list)
    for start, stop in zip(offsets, offsets[1:]):
        for pos in range(start, stop - length + 1):
            starts[content[pos : pos + length].tobytes()].append(pos)
    return starts


def found(detector, docs):
    return sorted(
        detector.find(docs)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", "removed", "kept")
        .collect()
    )


@settings(deadline=None)
@given(REPETITIVE_CONTENTS, st.integers(8, 30))
def test_refine_buckets_groups_repeated_prefixes_in_sorted_order(byte_strings, depth):
    content, offsets = to_bytes(pa.array(byte_strings, pa.binary()))
    suffixes, buckets = refine_buckets(content, offsets, depth)
    expected = [
        starts
        for _, starts in sorted(get_window_starts(content, offsets, depth).items())
        if len(starts) > 1
    ]
    assert [
        suffixes[start:stop].tolist() for start, stop in zip(buckets, buckets[1:])
    ] == expected


@settings(deadline=None)
@given(REPETITIVE_CONTENTS, st.integers(8, 30))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    byte_strings, length
):
    content, offsets = to_bytes(pa.array(byte_strings, pa.binary()))
    runs = list(zip(*find_anchor_runs(content, offsets, length)))
    windows = get_window_starts(content, offsets, length)
    anchors = [
        (pos, anchor)
        for start, count, anchor in runs
        for pos in range(start, start + count)
    ]
    assert [pos for pos, _ in anchors] == sorted(
        pos for starts in windows.values() for pos in starts
    )
    assert all(
        len({dict(anchors)[pos] for pos in starts}) == 1 for starts in windows.values()
    )
    assert all(count <= max_windows_per_anchor(length) for _, count, _ in runs)


def test_find_matches_hand_computed_spans(spark):
    rows = [
        (1, "0123456789-0123456789"),
        (2, "ab0123456789cd012345678ef"),
        (3, "789cd01234"),
        (4, "xxxx01234"),
        (5, "56789"),
    ]
    assert found(RepeatedPassageDetector(length=10), documents(spark, rows)) == [
        (1, [], b"0123456789-0123456789"),
        (2, [(2, 12)], b"abcd012345678ef"),
        (3, [(0, 10)], b""),
        (4, [], b"xxxx01234"),
        (5, [], b"56789"),
    ]


@pytest.mark.parametrize("length", [12, 50])
def test_skewed_and_oversized_buckets_match_brute_force(spark, as_if_large, length):
    """One line is a hot key in some slices and rare in others, and a single-letter run exceeds a task's chunk size."""
    rng = random.Random(length)
    line = generate_text(1, 12, "de")
    texts = [
        f"{generate_text(seed, 6)} {line} {generate_text(-seed, 3)}"
        for seed in range(100)
    ] + [generate_text(2, 40)] * 30
    texts += [
        (
            line
            if seed % 40 == 0
            else replace_random_words(generate_text(seed % 50, 60), seed, 3)
        )
        for seed in range(300)
    ]
    texts += ["".join(rng.choices("ab", weights=[9, 1], k=300)) for _ in range(40)] + [
        "z" * 80_000
    ] * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert found(
        RepeatedPassageDetector(length, waves=3), documents(spark, rows)
    ) == brute_force_dedup(rows, length)


def test_find_handles_edge_cases_and_column_name_collisions(spark):
    shared = generate_text(3, 20)
    long_text = generate_text(4, 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, shared),
        (30, shared),
        (31, f"one {shared}"),
        (31, f"{shared} another"),
    ]
    rows += [(40, long_text), (41, long_text[-70:])]
    docs = documents(spark, [(None, shared), *rows]).selectExpr(
        "*", "1 AS kept", "2 AS cut", "3 AS variant"
    )
    assert found(RepeatedPassageDetector(), docs) == brute_force_dedup(rows, 50)


def test_remove_drops_partial_characters_and_fully_duplicated_documents(spark):
    """In UTF-8, é and è share their first byte, and ĩ and é share their last byte."""
    rows = [
        (1, "ĩ0123456789é"),
        (2, "aé0123456789èb"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
        (None, "0123456789"),
    ]
    deduplicated_df = RepeatedPassageDetector(length=10).remove(
        documents(spark, rows).selectExpr("*", "7 AS cut")
    )
    assert set(deduplicated_df.collect()) == {
        (*row, 7) for row in [rows[0], (2, "ab"), *rows[3:]]
    }


def test_find_handles_empty_input(spark):
    assert RepeatedPassageDetector().find(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_data, "documents")]
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(rows, 50):
        n_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, small_data).collect()) == expected
