"""Equi-joins that handle data skew caused by hot keys, such as the guest account."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sizing import (
    fits_broadcast,
    has_join,
    is_smaller,
    estimate_input_bytes,
)
from orderloom.scratch import materialize
from orderloom.session import get_shuffle_partitions

# Bytes of fact data to sample per shuffle partition when detecting hot keys.
PROBE_BYTES_PER_PARTITION = 64 << 10

# Maps a salt bucket count to the hashes of the keys that use that many buckets.
HotKeys = Mapping[int, Sequence[int]]

_REMEMBERED_PROBES = 256
_probed: dict[tuple, HotKeys] = {}


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per ``key`` (inner, left, left_semi or left_anti).

    Spark broadcasts a side that fits the broadcast threshold. Otherwise, hot keys in ``facts`` are salted.
    If ``facts`` is expensive to compute, pass its materialized source as ``origin`` to sample that instead.
    Without ``origin``, ``facts`` is materialized first if it contains a join, so sampling never runs a join.
    """
    if not _needs_shuffle(facts, lookup):
        return facts.join(lookup, key, how)
    if origin is None or has_join(origin):
        facts = origin = materialize(facts, "facts") if has_join(facts) else facts
    return salted_join(facts, lookup, key, find_hot_keys(origin, key), how)


def materialized_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` with a lookup that is usually much smaller than its input, such as duplicate keys.

    Materializing the lookup first gives Spark its actual size, which usually avoids shuffling ``facts``.
    """
    if _needs_shuffle(facts, lookup):
        lookup = materialize(lookup, "lookup")
    return lookup_join(facts, lookup, key, how, origin)


def filter_by_batch_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``existing`` rows whose key occurs in ``batch``, to join in place of the full table.

    An outer join cannot broadcast its outer side. This semi join can broadcast the keys of a small
    batch, so a large existing table is scanned without being shuffled.
    """
    return existing.join(batch.select(key).distinct(), key, "left_semi")


def prefilter_if_large(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply :func:`filter_by_batch_keys` before a step that would ignore unmatched ``existing`` rows anyway.

    Extracting the keys scans the batch a second time, so a table smaller than the batch is returned unfiltered.
    """
    return (
        existing
        if is_smaller(existing, batch)
        else filter_by_batch_keys(existing, batch, key)
    )


def find_hot_keys(facts: DataFrame, key: str) -> HotKeys:
    """Find keys in ``facts`` with more rows than an average shuffle partition, grouped by salt bucket count.

    There are always fewer hot keys than partitions. Frequencies are estimated from a sample of the key
    column, which affects only partitioning and never the join result. Results are cached, so the same
    key of the same materialized data is sampled only once.
    """
    partitions = get_shuffle_partitions(facts.sparkSession)
    input_bytes = estimate_input_bytes(facts)
    keys = facts.select(key)
    cache_key = (keys.semanticHash(), input_bytes, partitions)
    if (hot_keys := _probed.get(cache_key)) is None:
        if len(_probed) >= _REMEMBERED_PROBES:
            _probed.clear()
        fraction = min(1.0, partitions * PROBE_BYTES_PER_PARTITION / (input_bytes or 1))
        hot_keys = _probed[cache_key] = _probe(
            keys.sample(fraction, seed=1), partitions
        )
    return hot_keys


def _probe(keys: DataFrame, partitions: int) -> HotKeys:
    hashes = keys.selectExpr("xxhash64(*) AS key_hash")
    counts = dict(
        hashes.rollup("key_hash").count().orderBy(F.desc("count")).take(partitions + 1)
    )
    sample_size = counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key_hash, count in counts.items():
        if (skew_factor := partitions * count / sample_size) > 1:
            hot_keys[2 ** math.ceil(math.log2(4 * skew_factor))].append(key_hash)
    return hot_keys


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join with ``hot_keys`` salted in ``facts`` and their ``lookup`` rows replicated to every salt bucket.

    The salt is derived from the input partition ID, so it is deterministic across task retries.
    Without hot keys this is a plain join, whose partitioning downstream steps can reuse.
    """
    if not hot_keys:
        return facts.join(lookup, key, how)
    key_hash = f"xxhash64(try_cast({key} AS {dict(facts.dtypes)[key]}))"
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(map(str, hashes))}) THEN {num_salts}"
        for num_salts, hashes in hot_keys.items()
    )
    num_salts_expr = f"CASE {cases} ELSE 1 END"
    salted_facts = facts.withColumn(
        "_salt", F.expr(f"spark_partition_id() % {num_salts_expr}")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts_expr} - 1))")
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _needs_shuffle(facts: DataFrame, lookup: DataFrame) -> bool:
    """Return whether both sides are too large to broadcast, in which case a hot key would overload one task."""
    return not fits_broadcast(lookup) and not fits_broadcast(facts)
