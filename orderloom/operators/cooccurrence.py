"""Exact product co-occurrence counts, regardless of the size and number of large baskets.

Regular baskets are exploded into pairs, which are partially aggregated before the shuffle. The number of
pairs is quadratic in basket size, so large baskets are first pruned without affecting the result.
The remaining items are split into tiles of regular basket size, which are paired across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join, materialized_lookup_join
from orderloom.operators.ranking import top_n_per_group
from orderloom.scratch import materialize
from orderloom.session import get_shuffle_partitions

LARGE_BASKET_THRESHOLD = 256


class Baskets:
    """Market basket analysis over the distinct products of each order, stored in ``members``."""

    def __init__(self, items: DataFrame, ordinary_size: int = LARGE_BASKET_THRESHOLD):
        self.members = materialize(
            items.selectExpr("order_id AS basket", "product_id").distinct(), "baskets"
        )
        self._ordinary_size = ordinary_size
        self._large_baskets = materialize(self._large(self.members), "large")
        self._all_ordinary = self._large_baskets.isEmpty()

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the product pairs ``a`` < ``b`` whose ``shared`` basket count is at least ``min_support``.

        Each side is a struct with the ``product_id`` and its own basket count in ``orders``.

        This uses prefix filtering: with baskets sorted by size, the smallest one that a frequent pair shares
        cannot be among the ``min_support - 1`` largest of either product. Those baskets can be skipped when
        generating a product's pairs, and are only checked for candidate pairs found in other baskets.
        """
        # A product below the minimum support cannot be part of a frequent pair.
        products = (
            self.members.groupBy("product_id")
            .agg(F.count("*").alias("orders"))
            .filter(f"orders >= {min_support}")
        )
        if self._all_ordinary:
            pairs = _explode_pairs(_collect_items(self._items(products), "basket"))
            return (
                pairs.groupBy("a", "b")
                .agg(F.count("*").alias("shared"))
                .filter(f"shared >= {min_support}")
            )

        large_members = self._in_large()
        largest_baskets = top_n_per_group(
            large_members, ["product_id"], [F.desc("size"), "basket"], min_support - 1
        )
        skipped = largest_baskets.groupBy("product_id").agg(
            F.expr("sort_array(collect_list(basket)) AS spared")
        )
        products = products.join(skipped, "product_id", "left").withColumn(
            "spared", F.coalesce("spared", F.array())
        )
        prefix_items = materialize(
            self._items(products).filter("NOT array_contains(item.spared, basket)"),
            "pairing",
        )
        pair_counts = (
            self._tiled_pairs(prefix_items)
            .groupBy("a", "b")
            .agg(F.count("*").alias("shared"))
        )
        candidates = materialize(
            pair_counts.filter(
                f"shared + size(array_union(a.spared, b.spared)) >= {min_support}"
            ),
            "hopeful",
        )

        lookups = candidates.selectExpr(
            "a", "b", "explode(array_union(a.spared, b.spared)) AS basket"
        ).selectExpr(
            "*",
            "IF(array_contains(a.spared, basket), b.product_id, a.product_id) AS product_id",
        )
        matches = lookups.join(
            large_members, ["basket", "product_id"], "left_semi"
        ).selectExpr("a", "b", "1L AS shared")
        totals = (
            candidates.union(matches)
            .groupBy("a", "b")
            .agg(F.sum("shared").alias("shared"))
        )
        return totals.filter(f"shared >= {min_support}")

    def neighbour_counts(self) -> DataFrame:
        """Count each product's distinct co-occurring products as ``neighbours``, omitting products with none.

        Products in the same set of large baskets share a signature (``kind``) and co-occur with the same
        products there, so large baskets generate pairs of signatures instead of pairs of products.
        """
        count_exprs = ("explode(array(a, b)) AS product_id", "1L AS met")
        regular_members = lookup_join(
            self.members, self._large_baskets, "basket", "left_anti"
        )
        pairs = _explode_pairs(
            _collect_items(
                regular_members.withColumnRenamed("product_id", "item"), "basket"
            )
        ).distinct()
        if self._all_ordinary:
            return (
                pairs.selectExpr(*count_exprs)
                .groupBy("product_id")
                .agg(F.sum("met").alias("neighbours"))
            )

        large_members = self._in_large()
        signature_expr = "struct(bit_xor(xxhash64(basket)) AS low, bit_xor(xxhash64(1, basket)) AS high) AS kind"
        signatures = materialize(
            large_members.groupBy("product_id").agg(F.expr(signature_expr)), "kinds"
        )
        overlaps = materialize(
            self._overlapping(lookup_join(large_members, signatures, "product_id")),
            "reach",
        )
        group_sizes = signatures.groupBy(F.col("kind").alias("other")).count()
        overlap_counts = (
            lookup_join(overlaps, group_sizes, "other")
            .groupBy("kind")
            .agg(F.expr("sum(count) - 1 AS met"))
        )
        large_basket_neighbours = lookup_join(
            signatures, overlap_counts, "kind"
        ).select("product_id", "met")

        pairs = labelled_pairs = materialize(pairs, "pairs")
        for side, signature_col in (("a", "kind"), ("b", "other")):
            labelled_pairs = lookup_join(
                labelled_pairs,
                signatures.toDF(side, signature_col),
                side,
                "left",
                pairs,
            )
        labelled_pairs = materialize(
            labelled_pairs.selectExpr("a", "b", "struct(kind, other) AS kinds"),
            "labelled",
        )
        regular_only_pairs = lookup_join(
            labelled_pairs,
            overlaps.selectExpr("struct(kind, other) AS kinds"),
            "kinds",
            "left_anti",
        )
        partial_counts = regular_only_pairs.selectExpr(*count_exprs).union(
            large_basket_neighbours
        )
        return partial_counts.groupBy("product_id").agg(
            F.sum("met").alias("neighbours")
        )

    def _items(self, products: DataFrame) -> DataFrame:
        """Join basket members to ``products`` and pack the product columns into an ``item`` struct."""
        joined_df = lookup_join(self.members, products, "product_id")
        return joined_df.select("basket", F.struct(*products.columns).alias("item"))

    def _in_large(self) -> DataFrame:
        return materialize(
            lookup_join(self.members, self._large_baskets, "basket"), "in-large"
        )

    def _overlapping(self, members: DataFrame) -> DataFrame:
        """Return signature pairs (``kind``, ``other``) that share a basket, including reversed pairs and self-pairs."""
        signatures = materialize(
            members.selectExpr("basket", "kind AS item").distinct(), "held"
        )
        symmetric_pairs = (
            self._tiled_pairs(signatures)
            .distinct()
            .selectExpr("stack(2, a, b, b, a) AS (kind, other)")
        )
        return symmetric_pairs.union(
            signatures.select("item").distinct().select("item", "item")
        )

    def _large(self, members: DataFrame) -> DataFrame:
        return (
            members.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > self._ordinary_size)
        )

    def _tiled_pairs(self, members: DataFrame) -> DataFrame:
        tile_id = F.expr(
            f"pmod(hash(item), int(ceil(coalesce(size, 1) / {self._ordinary_size})))"
        )
        tiled_df = materialized_lookup_join(
            members, self._large(members), "basket", "left"
        ).withColumn("tile", tile_id)
        tiles = materialize(_collect_items(tiled_df, "basket", "tile"), "tiles")
        earlier_tiles = "explode(sequence(0, tile - 1)) AS tile"
        cross_tile_pairs = (
            tiles.join(
                tiles.filter("tile > 0").selectExpr(
                    "basket", earlier_tiles, "items others"
                ),
                ["basket", "tile"],
            )
            # Rows are small until exploded, so set the partition count explicitly instead of relying on input size.
            .repartition(
                get_shuffle_partitions(members.sparkSession),
                F.expr("items[0]"),
                F.expr("others[0]"),
            )
            .selectExpr("explode(items) AS item", "others")
            .selectExpr("item", "explode(others) AS other")
        )
        return _explode_pairs(tiles).union(
            cross_tile_pairs.selectExpr("least(item, other)", "greatest(item, other)")
        )


def _collect_items(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(F.expr("sort_array(collect_list(item)) AS items"))


def _explode_pairs(tiles: DataFrame) -> DataFrame:
    exploded_df = tiles.filter("size(items) > 1").selectExpr(
        "posexplode(items) AS (place, a)", "items"
    )
    return exploded_df.selectExpr(
        "a", "explode(slice(items, place + 2, size(items))) AS b"
    )
