"""Exact substring deduplication across documents, using a partial suffix array.

Identical windows have identical anchors, so the suffixes of one anchor form an initial bucket that a task
can refine independently. Adjacent windows with the same anchor are shuffled as one text fragment. Within a
fully refined bucket, every suffix outside the document with the lowest id is a duplicate.

Skewed buckets are salted and refined in parts, so each part only knows its local first occurrence of a window.
A final aggregation finds the global first occurrence, so no task ever collects all copies of a passage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import (
    from_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_offsets,
    to_bytes,
    to_list,
    rebatch_by_group,
)
from orderloom.llm.runtime import (
    Batches,
    map_batches,
    ensure_materialized,
    checkpoint_and_release,
    slice_batches,
    make_text_udf,
    select_texts,
    unique_column_name,
    with_lookup_columns,
)
from orderloom.llm.suffix_buckets import (
    GRAM_BYTES,
    MAX_BYTES,
    find_anchor_runs,
    max_windows_per_anchor,
    refine_buckets,
)
from orderloom.operators.frames import union_all
from orderloom.operators.sizing import fits_one_task

# Skew threshold: an anchor with at least this many fragments in one slice is salted. A slice has about 70,000
# fragments, so no bucket holds more than a ten-thousandth of them.
CROWD = 8

_FRAGMENTS = (
    "bucket long, parted boolean, doc_id long, variant int, start int, bytes binary"
)
_MARKS = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("variant", "start", "windows"), pa.int32()),
        "doubted": pa.bool_(),
        "claim": pa.binary(),
    }
)
_SPANS = pa.struct({"start": pa.int64(), "stop": pa.int64()})


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds all bytes covered by a ``length``-byte substring that also occurs in a document with a lower id.

    Texts are compared in full as UTF-8, before any removal. Null text is treated as empty. Duplicates within
    a document, or between rows that share an id, are kept. Rows with a null id are excluded from matching.
    Empty input gives empty output, and other columns pass through unless an output column replaces them.

    Fragments are four times the size of the text. They are shuffled in ``waves`` passes, each of which rereads
    the corpus and releases its shuffle files before the next, so more passes need less disk space.
    """

    length: int = 50
    waves: int = 4

    def __post_init__(self):
        if not (GRAM_BYTES <= self.length <= 4096 and self.waves >= 1):
            raise ValueError(
                f"A passage has {GRAM_BYTES} to 4096 bytes, and there is at least one wave."
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``removed``, the maximal duplicate spans as (``start``, ``stop``) byte offsets, and the ``kept`` bytes."""
        result_col = unique_column_name(docs, "cut")
        annotated = self._cut(docs, result_col, whole_characters=False)
        return annotated.withColumns(
            {field: annotated[result_col][field] for field in ("removed", "kept")}
        ).drop(result_col)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from each ``text``, expanding them to UTF-8 character boundaries.

        Fully duplicated documents are dropped. Documents that were already null or empty are unchanged.
        """
        result_col = unique_column_name(docs, "cut")
        annotated = self._cut(docs, result_col, whole_characters=True)
        is_unchanged = F.size(annotated[result_col]["removed"]) == 0
        kept = annotated[result_col]["kept"]
        retained = annotated.where(is_unchanged | (F.length(kept) > 0))
        return retained.withColumn(
            "text", F.when(is_unchanged, F.col("text")).otherwise(kept.cast("string"))
        ).drop(result_col)

    def _cut(
        self, docs: DataFrame, result_col: str, whole_characters: bool
    ) -> DataFrame:
        docs = ensure_materialized(docs)
        # The variant is a text hash that distinguishes rows sharing an id.
        variant = F.hash(F.col("text").cast("string"))
        texts = (
            select_texts(docs)
            .where("doc_id IS NOT NULL")
            .withColumn("variant", variant)
        )
        num_passes = 1 if fits_one_task(docs) else self.waves
        marks = union_all(
            checkpoint_and_release(self._mark(texts, i, num_passes), "repeats")
            for i in range(num_passes)
        )

        owners = (
            marks.where("claim IS NOT NULL")
            .groupBy("claim")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        runs = marks.where("claim IS NULL").selectExpr(
            "doc_id", "struct(variant, start, windows, doubted) AS run"
        )
        grouped = union_all([runs, owners]).repartition("doc_id").groupBy("doc_id")
        marks_by_doc = grouped.agg(
            F.collect_list("run").alias("runs"), F.collect_list("claim").alias("owned")
        )

        result_type = "removed array<struct<start: long, stop: long>>, kept binary"
        dedup_udf = make_text_udf(
            docs.sparkSession,
            result_type,
            lambda: partial(self._cut_texts, whole_characters),
        )

        def derive_columns(doc_marks: Column) -> dict[str, Column]:
            return {
                result_col: dedup_udf(
                    F.col("text"), variant, doc_marks["runs"], doc_marks["owned"]
                )
            }

        return with_lookup_columns(
            docs, F.col("doc_id").cast("long"), marks_by_doc, derive_columns
        )

    def _mark(self, texts: DataFrame, pass_index: int, num_passes: int) -> DataFrame:
        fragments = map_batches(
            texts, partial(self._fragment, pass_index, num_passes), _FRAGMENTS
        )
        buckets = fragments.repartition("bucket").sortWithinPartitions("bucket")
        return map_batches(buckets, self._refine, from_arrow_schema(_MARKS).toDDL())

    def _fragment(self, pass_index: int, num_passes: int, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            content, offsets = to_bytes(batch["text"])
            starts, window_counts, anchors = find_anchor_runs(
                content, offsets, self.length
            )
            selected = np.flatnonzero(anchors % num_passes == pass_index)
            selected = selected[np.argsort(anchors[selected], kind="stable")]
            anchors = anchors[selected]
            rows = np.searchsorted(offsets, starts[selected], "right") - 1

            # Salt each skewed anchor into a bucket specific to this slice. One of its fragments also goes to
            # the unsalted bucket as a sentinel, to flag that bucket as incomplete.
            runs = run_offsets(anchors)
            is_skewed = np.diff(runs) >= CROWD
            is_split = np.repeat(is_skewed, np.diff(runs))
            sentinels = runs[:-1][is_skewed]
            salt = (
                mix64(np.arange(len(anchors)) ^ anchors).sum().view(np.int64)
                ^ batch["doc_id"][0].as_py()
            )
            buckets = np.concatenate(
                [np.where(is_split, anchors ^ salt, anchors), anchors[sentinels]]
            )
            emitted = np.concatenate([np.arange(len(selected)), sentinels])

            rows = rows[emitted]
            starts = starts[selected][emitted]
            sizes = window_counts[selected][emitted] + self.length - 1
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "parted": is_split[emitted],
                    "doc_id": batch["doc_id"].take(rows),
                    "variant": batch["variant"].take(rows),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "bytes": _extract_substrings(content, starts, sizes),
                }
            )

    def _refine(self, batches: Batches) -> Batches:
        """Mark runs of duplicate or unresolved (``doubted``) windows, and emit a ``claim`` per unresolved window."""
        max_rows = MAX_BYTES // (self.length + max_windows_per_anchor(self.length))
        for chunk, incomplete in rebatch_by_group(
            batches, "bucket", max_rows, cut_large=True
        ):
            runs = run_offsets(chunk["bucket"].to_numpy())
            doc_ids = chunk["doc_id"].to_numpy()
            is_split = incomplete | (
                segment_sums(chunk["parted"].to_numpy(zero_copy_only=False), runs) > 0
            )
            has_multiple_docs = np.minimum.reduceat(
                doc_ids, runs[:-1]
            ) != np.maximum.reduceat(doc_ids, runs[:-1])
            is_candidate = np.repeat(is_split | has_multiple_docs, np.diff(runs))
            if is_candidate.any():
                yield from self._judge(
                    chunk.filter(is_candidate),
                    np.repeat(is_split, np.diff(runs))[is_candidate],
                )

    def _judge(self, fragments: pa.RecordBatch, is_split: np.ndarray) -> Batches:
        # Identical fragments have identical suffixes, so sort only one copy and assign it their lowest doc id.
        encoded = fragments["bytes"].dictionary_encode()
        doc_ids = fragments["doc_id"].to_numpy()
        (content, offsets), codes = (
            to_bytes(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        owner_ids = np.repeat(min_doc_ids, np.diff(offsets))
        suffixes, buckets = refine_buckets(content, offsets, self.length)
        if len(suffixes):
            owner_ids[suffixes] = np.repeat(
                np.minimum.reduceat(owner_ids[suffixes], buckets[:-1]), np.diff(buckets)
            )

        counts = np.diff(offsets)[codes] - self.length + 1
        positions = concat_ranges(offsets[codes], counts)
        rows = offsets_to_segment_ids(lengths_to_offsets(counts))
        is_duplicate = owner_ids[positions] < doc_ids[rows]

        runs = run_offsets(2 * rows + is_duplicate)
        is_marked = (is_duplicate | is_split[rows])[runs[:-1]]
        run_starts = runs[:-1][is_marked]
        source_rows = rows[runs[:-1][is_marked]]
        starts = (
            fragments["start"].to_numpy()[source_rows]
            + positions[run_starts]
            - offsets[codes[source_rows]]
        )
        yield _marks(
            doc_id=doc_ids[source_rows],
            variant=fragments["variant"].take(source_rows),
            start=starts,
            windows=np.diff(runs)[is_marked],
            doubted=~is_duplicate[run_starts],
        )
        unresolved = np.unique(positions[is_split[rows] & ~is_duplicate])
        for chunk in np.array_split(
            unresolved, math.ceil(len(unresolved) * self.length / MAX_BYTES) or 1
        ):
            yield _marks(
                doc_id=owner_ids[chunk],
                claim=_extract_substrings(
                    content, chunk, np.full(len(chunk), self.length)
                ),
            )

    def _repeats(
        self, texts: pa.Array, variants: pa.Array, runs: pa.Array, owned: pa.Array
    ) -> list[np.ndarray]:
        """Return the start and stop offsets of duplicate spans in the concatenated texts, sorted by start."""
        content, offsets = to_bytes(texts)
        rows = runs.value_parent_indices().to_numpy()
        variant, start, window_counts, is_unresolved = (
            field.to_numpy(zero_copy_only=False) for field in runs.flatten().flatten()
        )
        starts, same_variant = (
            offsets[rows] + start,
            variant == variants.to_numpy()[rows],
        )
        stops = starts + window_counts + self.length - 1
        owned_windows = set(
            zip(
                owned.value_parent_indices().to_numpy().tolist(),
                to_list(owned.flatten()),
            )
        )

        @cache
        def find_duplicate_offsets(row: int, run: bytes) -> list[int]:
            return [
                i
                for i in range(len(run) - self.length + 1)
                if (row, run[i : i + self.length]) not in owned_windows
            ]

        raw = content.tobytes()
        unresolved_runs = zip(
            *(
                values[same_variant & is_unresolved].tolist()
                for values in (rows, starts, stops)
            )
        )
        dup_starts = [
            begin + i
            for row, begin, end in unresolved_runs
            for i in find_duplicate_offsets(row, raw[begin:end])
        ]
        dup_starts = np.array(dup_starts, np.int64)
        is_confirmed = same_variant & ~is_unresolved
        starts, stops = np.append(starts[is_confirmed], dup_starts), np.append(
            stops[is_confirmed], dup_starts + self.length
        )
        order = np.argsort(starts)
        return [starts[order], stops[order]]

    def _cut_texts(
        self, whole_characters: bool, texts: pa.Array, *mark_columns: pa.Array
    ) -> pa.Array:
        (content, offsets), (starts, stops) = to_bytes(texts), self._repeats(
            texts, *mark_columns
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        if whole_characters:
            is_continuation = np.append(content & 0xC0 == 0x80, False)
            is_continuation[offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                stops = stops + is_continuation[stops]

        stops = np.maximum.accumulate(stops)
        is_boundary = np.ones(len(starts) + 1, dtype=bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
        rows = rows[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        stops = stops[is_boundary[1:]]
        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], type=_SPANS
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(content)]]
        )
        kept = content[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        kept_offsets = offsets - lengths_to_offsets(stops - starts)[span_offsets]
        columns = [
            pa.ListArray.from_arrays(span_offsets, spans),
            from_bytes(kept, kept_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["removed", "kept"])


def _marks(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch with the ``_MARKS`` schema, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["doc_id"]))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _MARKS.names}
    ).cast(_MARKS)


def _extract_substrings(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping substrings of ``content`` as a binary array."""
    width = sizes.max(initial=1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(content, (0, width)), width
    )[starts]
    return from_bytes(
        windows[np.arange(width, dtype=np.int16) < sizes[:, None].astype(np.int16)],
        lengths_to_offsets(sizes),
    )
