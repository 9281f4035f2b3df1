"""Near-duplicate document detection using a Chosen Path similarity join on word shingle sets.

Documents with identical sets are matched by fingerprint, and one representative per set is passed to the
forest. Its candidate groups are verified against the full sets. A group too large for one task is split
into blocks, which are first compared internally. After that, most of a group of near-duplicates belongs to
one connected component, and only documents outside it still need to be compared with every block. The
cost is therefore linear in the number of duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import run_offsets, rebatch_by_group
from orderloom.llm.chosen_paths import ChosenPathForest
from orderloom.llm.linking import find_connected_components, union_components
from orderloom.llm.runtime import (
    Batches,
    map_batches,
    ensure_materialized,
    checkpoint_and_release,
    checkpoint_aggregate,
    slice_batches,
    select_texts,
    with_lookup_columns,
)
from orderloom.llm.shingles import ShingleSets
from orderloom.operators.joins import lookup_join, materialized_lookup_join
from orderloom.operators.ranking import top_n_per_group

_CHUNK_ROWS = 256


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose ``width``-word shingle sets meet the Jaccard threshold of ``forest``.

    Null, empty and whitespace-only texts never match, nor do rows with a null id. Rows that share an id
    are treated as one document, which can match on any of their texts. Texts are compared in full,
    regardless of length, in blocks of about ``block_documents`` documents or ``block_bytes`` of text.
    """

    width: int = 5
    forest: ChosenPathForest = ChosenPathForest()
    block_documents: int = 1024
    block_bytes: int = 4 << 20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest id in the connected component, and that document is kept. Rows with a
        null id are kept and have no component. Other columns are ignored. Empty input yields empty output.
        """
        signatures, components = self._link(select_texts(ensure_materialized(docs)))

        def build_component_columns(match: Column) -> dict[str, Column]:
            component_id = F.coalesce(match["leader"], F.col("doc_id"))
            return {
                "component_id": component_id,
                "kept": component_id.eqNullSafe(F.col("doc_id")),
            }

        return with_lookup_columns(
            signatures.select("doc_id", "n_shingles"),
            F.col("doc_id"),
            components,
            build_component_columns,
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per component, preserving all columns and all rows with a null id.

        Keeps the row with the smallest id, breaking ties by ascending text.
        """
        docs = ensure_materialized(docs)
        _, components = self._link(select_texts(docs))
        keyed_docs = docs.select(
            F.col("doc_id").cast("long").alias("member"), F.struct("*").alias("doc")
        ).dropna()
        unique_docs = top_n_per_group(
            keyed_docs, ["member"], [F.asc_nulls_last("doc.text")], 1
        )
        representatives = unique_docs.join(
            components.filter("member != leader"), "member", "left_anti"
        )
        return representatives.select("doc.*").union(docs.filter("doc_id IS NULL"))

    def _link(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the signature of each text and the connected components of near-duplicates."""
        schema = "doc_id long, n_shingles long, n_bytes long, fingerprint binary, sketch binary, nodes array<long>"
        signatures = checkpoint_and_release(
            map_batches(texts, self._describe, schema), "sketches"
        )
        valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        first_doc = F.expr(
            "min_by(struct(doc_id, n_bytes, sketch, nodes), doc_id) AS first"
        )
        distinct_sets = valid_signatures.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("copies")
        )
        distinct_sets = checkpoint_aggregate(
            distinct_sets.select("fingerprint", "copies", "first.*"), "sets"
        )
        representatives = distinct_sets.filter("copies > 1").selectExpr(
            "fingerprint", "doc_id AS b"
        )
        exact_matches = materialized_lookup_join(
            valid_signatures.selectExpr("fingerprint", "doc_id AS a"),
            representatives,
            "fingerprint",
        )

        candidates = checkpoint_and_release(
            self.forest.candidate_groups(distinct_sets), "groups"
        )
        block_counts = candidates.groupBy("group").agg(self._blocks().alias("blocks"))
        large_groups = checkpoint_aggregate(block_counts.filter("blocks > 1"), "blocks")
        assignments = lookup_join(candidates, large_groups, "group", "left").selectExpr(
            "xxhash64(group, pmod(xxhash64(group, doc_id), blocks)) AS meeting",
            "doc_id",
        )
        components = find_connected_components(
            exact_matches.select("a", "b").union(self._confirm(texts, assignments))
        )
        if not large_groups.isEmpty():
            assignments = self._seat_outsiders(
                lookup_join(candidates, large_groups, "group", "left_semi"), components
            )
            if not assignments.isEmpty():
                components = find_connected_components(
                    self._confirm(texts, assignments).union(components)
                )
        return signatures, components

    def _describe(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], self.width)
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            stats = {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "n_bytes": n_bytes,
            }
            yield pa.record_batch(
                {
                    **stats,
                    "fingerprint": shingle_sets.fingerprints(),
                    **self.forest.describe(shingle_sets),
                }
            )

    def _blocks(self, condition: str = "true") -> Column:
        """Build an aggregate for the number of blocks needed by a group's rows that match ``condition``."""
        block_fraction = (
            f"greatest(n_bytes / {self.block_bytes}, 1 / {self.block_documents})"
        )
        return F.expr(f"ceil(sum({block_fraction}) FILTER (WHERE {condition}))")

    def _seat_outsiders(
        self, candidates: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Assign documents to block pairs covering every candidate pair not within its group's largest component.

        Core members outside that component are compared with all members; non-core members outside it are
        compared with the core members inside it.
        """
        labelled = with_lookup_columns(
            candidates,
            F.col("doc_id"),
            components,
            lambda match: {"label": F.coalesce(match["leader"], F.col("doc_id"))},
        )
        labelled = checkpoint_and_release(labelled, "labels")
        component_sizes = labelled.filter("core").groupBy("group", "label").count()
        largest_components = component_sizes.groupBy("group").agg(
            F.expr("max_by(label, struct(count, label)) AS largest")
        )
        roles_sql = """filter(array(
            struct(0 AS lot, true AS asks, core AND label != largest AS holds),
            struct(0 AS lot, false AS asks, true AS holds),
            struct(1 AS lot, true AS asks, NOT core AND label != largest AS holds),
            struct(1 AS lot, false AS asks, core AND label = largest AS holds)
        ), role -> role.holds)"""
        join_sides = lookup_join(labelled, largest_components, "group").selectExpr(
            "group", "doc_id", "n_bytes", f"inline({roles_sql})"
        )
        join_sides = checkpoint_and_release(
            join_sides.selectExpr(
                "xxhash64(group, lot) AS lot", "asks", "doc_id", "n_bytes"
            ),
            "sides",
        )
        grid_sizes = join_sides.groupBy("lot").agg(
            self._blocks("asks").alias("rows"),
            self._blocks("NOT asks").alias("columns"),
        )
        replicated = lookup_join(join_sides, grid_sizes.dropna(), "lot").selectExpr(
            *("lot", "asks", "doc_id"),
            "pmod(xxhash64(lot, doc_id), if(asks, rows, columns)) AS own",
            "explode(sequence(0L, if(asks, columns, rows) - 1)) AS other",
        )
        bucket_key_sql = (
            "xxhash64(lot, if(asks, own, other), if(asks, other, own)) AS meeting"
        )
        return checkpoint_and_release(
            replicated.selectExpr(bucket_key_sql, "doc_id"), "seats"
        )

    def _confirm(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Compare full sets per ``meeting`` bucket and link each document to the smallest id in its local component."""
        threshold = Fraction(self.forest.threshold).limit_denominator()

        def verify_candidates(batches: Batches) -> Batches:
            for batch, _ in rebatch_by_group(batches, "meeting", _CHUNK_ROWS):
                bucket_offsets = run_offsets(batch["meeting"].to_numpy())
                roots = np.arange(batch.num_rows)
                for start, stop in zip(bucket_offsets[:-1], bucket_offsets[1:]):
                    left, right = ShingleSets.of(
                        batch["text"][start:stop], self.width
                    ).similar_pairs(threshold)
                    union_components(roots, left + start, right + start)
                yield pa.record_batch(
                    {"a": batch["doc_id"], "b": batch["doc_id"].take(roots)}
                )

        bucketed_texts = (
            texts.join(assignments, "doc_id")
            .distinct()
            .repartition("meeting")
            .sortWithinPartitions("meeting", "doc_id")
        )
        return map_batches(bucketed_texts, verify_candidates, "a long, b long")
