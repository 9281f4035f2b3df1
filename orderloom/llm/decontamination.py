"""Finding documents that hold benchmark items, as they stand or with other numbers, names and units.

Items and documents are read as templates, and their windows are joined by hash. Windows that line up
form an alignment, which counts only if its slots are filled consistently: a value that the item repeats
is repeated in the document, and two names stay two names. Each task first tests its windows against a
Bloom filter of bounded size, so the corpus is never shuffled, whatever the size of the benchmark.

A stock phrase that many items share would pair each of them with every document that uses it. So its
windows are joined only for pairs that also share a rarer window, or enough stock to make a leak.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.runtime import (
    Batches,
    map_batches,
    ensure_materialized,
    checkpoint_and_release,
    slice_batches,
    with_lookup_columns,
)
from orderloom.llm.templates import (
    KIND_MASK,
    NAME,
    PRONOUN,
    TemplateTokenizer,
    hash_windows,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.sizing import repartition_if_small

# The Bloom filter grows with the benchmark up to 2**22 words (32 MB). Beyond that, only its false-positive rate grows.
MAX_FILTER_BITS = 22

_ROW_KEY = "struct(CAST(doc_id AS BIGINT) AS doc_id, xxhash64(CAST(text AS STRING)) AS text_hash)"
_WINDOW = "key long, template boolean, position long, tokens array<long>"
# Item-relative positions of a window's fixed words, i.e. the tokens that the window does not treat as slots.
_FIXED = f"""filter(sequence(position, position + size(tokens) - 1),
    (place, n) -> NOT template OR tokens[n] & {KIND_MASK} <= {PRONOUN})"""


@dataclass(frozen=True)
class Decontaminator:
    """Flag or drop documents whose matching windows cover ``min_words`` of an item, or all of a shorter item.

    The full text is searched, ignoring case, punctuation and whitespace. Items shorter than ``window`` must
    match in full, and items with fewer than ``min_item_words`` words never match. Null document or item text
    is treated as empty. Each row is evaluated on its own text, even if its id is null or duplicated. Identical
    items are deduplicated, keeping the smallest id. If the benchmark is empty, every document is clean.

    Slots count towards coverage regardless of their density, as long as the whole alignment matches at least half
    a window of fixed words. Slots alone are not evidence of a leak: any two lists of numbers would match.

    A window that occurs more than ``stock_uses`` times across the items is treated as boilerplate. This setting
    affects performance only, never the result.
    """

    window: int = 8
    min_words: int = 13
    min_item_words: int = 5
    stock_uses: int = 8

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each contaminated ``row`` (``doc_id``, ``text_hash``) paired with each ``item_id`` it contains.

        ``matched_words`` is the number of item words covered. ``verbatim`` is true if exact matches alone suffice.
        """
        items = benchmark.groupBy(F.col("text").cast("string").alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
        items = items.selectExpr(
            "struct(CAST(item_id AS BIGINT) AS id, xxhash64(text) AS text_hash) AS item",
            "text",
        )
        schema = f"item struct<id: long, text_hash: long>, item_words long, {_WINDOW}"
        item_windows = checkpoint_and_release(
            map_batches(items, self._item_windows, schema), "items"
        )
        doc_windows = checkpoint_and_release(
            self._suspect_windows(docs, item_windows), "suspects"
        )

        slots_sql = f"""filter(zip_with(tokens, found, (given, taken) -> struct(given, taken)),
            slot -> template AND slot.given & {KIND_MASK} > {PRONOUN})"""
        matches = self._match(
            doc_windows.selectExpr("row", "key", "position AS at", "tokens AS found"),
            item_windows,
        )
        span_sql = "sequence(position, position + size(tokens) - 1)"
        mostly_fixed_sql = "2 * size(fixed) >= size(tokens)"
        matches = matches.selectExpr(
            "*", f"{span_sql} AS span", f"{slots_sql} AS slots", f"{_FIXED} AS fixed"
        )
        alignments = matches.groupBy(
            "row", "item", "item_words", "template", F.expr("at - position AS shift")
        ).agg(
            *(
                _collect_array_union(name).alias(name)
                for name in ("span", "slots", "fixed")
            ),
            *(
                _collect_array_union(f"if({mostly_fixed_sql}, {name}, array())").alias(
                    f"wordy_{name}"
                )
                for name in ("span", "slots")
            ),
        )
        anchored = alignments.filter(
            f"2 * size(fixed) >= least({self.window}, item_words)"
        )
        # A conflict inside a long run of slots (e.g. a list that happens to repeat a value) must not hide copied wording.
        covered_sql = f"""CASE WHEN {_slots_consistent_sql("slots")} THEN span
            WHEN {_slots_consistent_sql("wordy_slots")} THEN wordy_span ELSE array() END"""
        with_coverage = anchored.withColumn("covered", F.expr(covered_sql))

        required_words = F.least(F.lit(self.min_words), F.col("item_words"))
        coverage = with_coverage.groupBy("row", "item", "item_words").agg(
            F.size(_collect_array_union("covered")).cast("long").alias("matched_words"),
            (
                F.size(_collect_array_union("if(template, array(), covered)"))
                >= required_words
            ).alias("verbatim"),
        )
        contaminated = coverage.filter(F.col("matched_words") >= required_words)
        return contaminated.selectExpr(
            "row", "item.id AS item_id", "matched_words", "verbatim"
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items``, and the ``item_id``, ``matched_words`` and ``verbatim`` of the worst leak.

        The worst leak has the most matched words, with ties broken by smallest item id. Existing columns with
        these five names are replaced and all others are preserved. Empty input produces empty output.
        """
        docs = ensure_materialized(docs)
        worst_leak = F.expr(
            "min_by(struct(item_id, matched_words, verbatim), struct(-matched_words, item_id, verbatim))"
        )
        leak_summary = (
            self.leaks(docs, benchmark)
            .groupBy("row")
            .agg(F.count("*").alias("n_items"), worst_leak.alias("worst"))
        )

        def derive_columns(summary: Column) -> dict[str, Column]:
            return {
                "contaminated": summary.isNotNull(),
                "n_items": F.coalesce(summary["n_items"], F.lit(0)),
                "item_id": summary["worst"]["item_id"],
                "matched_words": F.coalesce(
                    summary["worst"]["matched_words"], F.lit(0)
                ),
                "verbatim": F.coalesce(summary["worst"]["verbatim"], F.lit(False)),
            }

        return with_lookup_columns(
            docs,
            F.expr(_ROW_KEY),
            checkpoint_and_release(leak_summary, "leaks"),
            derive_columns,
        )

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all their columns."""
        docs = ensure_materialized(docs)
        contaminated_keys = checkpoint_and_release(
            self.leaks(docs, benchmark).select("row").distinct(), "leaks"
        )
        keyed_docs = docs.select(
            F.expr(_ROW_KEY).alias("row"), F.struct("*").alias("doc")
        )
        return keyed_docs.join(contaminated_keys, "row", "left_anti").select("doc.*")

    def _match(self, doc_windows: DataFrame, wanted: DataFrame) -> DataFrame:
        """Join document windows to the item windows in ``wanted``, for every document-item pair that could be a leak."""
        hot_keys = checkpoint_and_release(
            wanted.groupBy("key")
            .count()
            .filter(F.col("count") > self.stock_uses)
            .select("key"),
            "keys",
        )
        if hot_keys.isEmpty():
            return lookup_join(doc_windows, wanted, "key")
        boilerplate, rare_windows = (
            checkpoint_and_release(lookup_join(wanted, hot_keys, "key", how), "windows")
            for how in ("left_semi", "left_anti")
        )
        matches = checkpoint_and_release(
            lookup_join(doc_windows, rare_windows, "key"), "matches"
        )
        candidate_pairs = checkpoint_and_release(
            matches.select("row", "item")
            .union(self._stock_pairs(doc_windows, boilerplate))
            .distinct(),
            "pairs",
        )
        return matches.unionByName(
            lookup_join(candidate_pairs, boilerplate, "item").join(
                doc_windows, ["row", "key"]
            )
        )

    def _stock_pairs(self, doc_windows: DataFrame, boilerplate: DataFrame) -> DataFrame:
        """Return the (``row``, ``item``) pairs that reach the required coverage from boilerplate windows alone.

        Items with the same boilerplate layout form a family, so a document is joined once per family, not per item.
        """
        boilerplate = boilerplate.withColumn("fixed", F.expr(_FIXED))
        windows = F.expr(
            "sort_array(collect_set(struct(position, size(tokens) AS width, key, fixed))) AS windows"
        )
        start_sql = "one.position - windows[0].position"
        layout_sql = f"""transform(windows, one -> struct(one.key, sequence({start_sql}, {start_sql} + one.width - 1) AS words,
            transform(one.fixed, place -> place - windows[0].position) AS fixed))"""
        item_layouts = (
            boilerplate.groupBy("item", "item_words")
            .agg(windows)
            .selectExpr(
                "item",
                f"least({self.min_words}, item_words) AS needed",
                f"{layout_sql} AS layout",
            )
        )
        item_layouts = item_layouts.filter(
            "size(array_distinct(flatten(layout.words))) >= needed"
        )
        item_layouts = checkpoint_and_release(
            item_layouts.withColumn("family", F.xxhash64("needed", "layout")),
            "families",
        )
        family_windows = (
            item_layouts.drop("item")
            .distinct()
            .selectExpr("family", "needed", "inline(layout)")
        )
        doc_keys = checkpoint_and_release(
            doc_windows.select("row", "key").distinct(), "held"
        )
        family_matches = lookup_join(doc_keys, family_windows, "key").groupBy(
            "row", "family", "needed"
        )
        is_anchored = 2 * F.size(_collect_array_union("fixed")) >= F.max(
            F.size("words")
        )
        coverage = family_matches.agg(
            F.size(_collect_array_union("words")).alias("covered"),
            is_anchored.alias("anchored"),
        )
        coverage = coverage.filter("anchored AND covered >= needed")
        return lookup_join(
            coverage, item_layouts.select("family", "item"), "family"
        ).select("row", "item")

    def _item_windows(self, batches: Batches) -> Batches:
        tokenizer = TemplateTokenizer()
        for batch in slice_batches(batches):
            tokens, offsets = tokenizer(batch["text"])
            word_counts = np.diff(offsets)
            widths = np.minimum(word_counts, self.window)
            for width in np.unique(
                widths[word_counts >= max(1, self.min_item_words)]
            ).tolist():
                for template, starts, keys in hash_windows(tokens, offsets, width):
                    rows, windows = _describe(
                        tokens, offsets, width, template, starts, keys
                    )
                    item_columns = {
                        "item": batch["item"].take(rows),
                        "item_words": word_counts[rows],
                    }
                    is_eligible = (widths[rows] == width) & (
                        word_counts[rows] >= self.min_item_words
                    )
                    yield pa.record_batch({**item_columns, **windows}).filter(
                        is_eligible
                    )

    def _suspect_windows(self, docs: DataFrame, wanted: DataFrame) -> DataFrame:
        """Return document windows that pass a Bloom filter of ``wanted``: all true matches and a few false positives."""
        count, widths = wanted.selectExpr(
            "count(*)", "collect_set(size(tokens))"
        ).first()
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            _BloomFilter(wanted, count)
        )

        def probe_filter(batches: Batches) -> Batches:
            tokenizer = TemplateTokenizer()
            for batch in slice_batches(batches):
                tokens, offsets = tokenizer(batch["text"])
                for width in widths:
                    for template, starts, keys in hash_windows(tokens, offsets, width):
                        hits = broadcast_filter.value.may_hold(keys)
                        if template:
                            hits = hits[
                                _may_be_anchored(tokens, offsets, width, starts[hits])
                            ]
                        rows, windows = _describe(
                            tokens, offsets, width, template, starts[hits], keys[hits]
                        )
                        yield pa.record_batch(
                            {"row": batch["row"].take(rows), **windows}
                        )

        texts = repartition_if_small(docs, "doc_id").selectExpr(
            f"{_ROW_KEY} AS row", "CAST(text AS STRING)"
        )
        return map_batches(
            texts, probe_filter, f"row struct<doc_id: long, text_hash: long>, {_WINDOW}"
        )


class _BloomFilter:
    """Blocked Bloom filter: the top bits of a ``key`` select a word, and three lower bit fields each select a bit in it."""

    _FIELDS = (20, 26, 32)

    def __init__(self, keys: DataFrame, count: int):
        self._shift = 64 - min(count.bit_length() + 1, MAX_FILTER_BITS)
        mask_sql = " | ".join(
            f"shiftleft(1L, CAST(shiftright(key, {field}) & 63 AS INT))"
            for field in self._FIELDS
        )
        grouped = keys.groupBy(F.shiftrightunsigned("key", self._shift).alias("word"))
        word_bits = grouped.agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        self._words = np.zeros(1 << 64 - self._shift, np.int64)
        self._words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        words = self._words[keys >> self._shift]
        hits = np.flatnonzero(words)
        for field in self._FIELDS:
            hits = hits[words[hits] >> (keys[hits] >> field & 63) & 1 == 1]
        return hits


def _may_be_anchored(
    tokens: np.ndarray, offsets: np.ndarray, width: int, starts: np.ndarray
) -> np.ndarray:
    """For each template window, check whether its text's windows together cover enough fixed words for an alignment."""
    covered_positions = np.unique(starts[:, None] + np.arange(width))
    fixed_counts = np.diff(
        np.searchsorted(
            covered_positions[tokens[covered_positions] & KIND_MASK <= PRONOUN], offsets
        )
    )
    return 2 * fixed_counts[np.searchsorted(offsets, starts, "right") - 1] >= width


def _describe(
    tokens: np.ndarray,
    offsets: np.ndarray,
    width: int,
    template: bool,
    starts: np.ndarray,
    keys: np.ndarray,
) -> tuple[np.ndarray, dict]:
    """Return the source row index of each window, and the windows as a dict of columns."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    window_tokens = tokens[starts[:, None] + np.arange(width)].view(np.int64).ravel()
    token_lists = pa.ListArray.from_arrays(
        np.arange(len(starts) + 1) * width, window_tokens
    )
    positions = starts - offsets[rows]
    return rows, {
        "key": keys,
        "template": np.full(len(keys), template),
        "position": positions,
        "tokens": token_lists,
    }


def _collect_array_union(array_sql: str) -> Column:
    """Aggregate a group's arrays into their distinct elements. A group never spans more than one document and one item."""
    return F.expr(f"array_distinct(flatten(collect_set({array_sql})))")


def _slots_consistent_sql(slots_column: str) -> str:
    names_sql = f"filter({slots_column}.taken, token -> token & {KIND_MASK} = {NAME})"
    return f"{_all_distinct_sql(f'{slots_column}.given')} AND {_all_distinct_sql(names_sql)}"


def _all_distinct_sql(array_sql: str) -> str:
    return f"size(array_distinct({array_sql})) = size({array_sql})"
