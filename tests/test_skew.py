"""Test that operators for skewed keys and large groups match brute-force results and distribute the load."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.baskets import (
    compute_copurchase_pagerank,
    find_copurchased_pairs,
)
from orderloom.operators import joins
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import Baskets
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import running_maxima, running_sums, top_n_per_group
from orderloom.operators.sizing import has_join
from orderloom.queries import analytics_sql, dashboard
from orderloom.session import session_settings
from orderloom.sources.dataset import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import make_df, write_tables


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(0, 6000, 1, 48).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, as_if_large, how):
    lookup_df = spark.range(0, 6000, 5).selectExpr("id AS key", "-id AS label")
    assert_same_rows(
        lookup_join(facts, lookup_df, "key", how).collect(),
        facts.join(lookup_df, "key", how).collect(),
    )


def test_hot_key_is_spread_across_partitions(spark, facts, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(facts, spark.range(6000).toDF("key"), "key")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 1000


def test_skew_probe_runs_once_per_stored_key_without_joins(
    spark, odd_data, as_if_large, monkeypatch
):
    probed_dfs, original_probe = [], joins._probe
    monkeypatch.setattr(joins, "_probed", {})
    monkeypatch.setattr(
        joins,
        "_probe",
        lambda keys, partitions: probed_dfs.append(keys)
        or original_probe(keys, partitions),
    )
    for query in (dashboard.kpi_period_change, dashboard.daily_trend):
        query(spark, odd_data)
    assert sorted(keys.columns[0] for keys in probed_dfs) == [
        "_year",
        "customer_id",
        "order_id",
        "product_id",
    ]
    lookup_join(spark.range(9).join(spark.range(5), "id"), spark.range(3), "id")
    assert len(probed_dfs) == 5 and not any(map(has_join, probed_dfs))


def test_running_aggregates_carry_across_partitions(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([None, "hot", "hot", "hot", "cold"]),
            position,
            rng.randint(-9, position),
        )
        for position in range(200)
    ]
    input_df = make_df(spark, "team string, place int, value int", rows)
    result_df = running_sums(
        input_df, ["place"], {"total": F.col("value")}, by=["team"]
    )
    result_df = running_maxima(result_df, ["place"], {"best": F.col("value")})
    totals = Counter()
    maxima = itertools.accumulate((row[2] for row in rows), max)
    expected = []
    for (team, position, value), running_max in zip(rows, maxima):
        totals[team] += value
        expected.append((team, position, value, totals[team], running_max))
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_n_per_group_handles_small_and_large_limits(spark, as_if_large, limit):
    top_df = top_n_per_group(
        spark.range(4000).selectExpr("id % 2 AS team", "id"),
        ["team"],
        [F.desc("id")],
        limit,
    )
    expected = [
        (team, 4000 + team - 2 * rank, rank)
        for team in (0, 1)
        for rank in range(1, limit + 1)
    ]
    assert_same_rows(top_df.collect(), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(7).sample(range(100), 100)
    star = range(100, 150)
    edges = [
        *itertools.pairwise(chain),
        *((100, node) for node in star),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in groups) == [
        list(range(100)),
        list(star),
        [200, 201],
    ]


@pytest.mark.parametrize("further_large", [0, 70])
def test_large_baskets_are_counted_exactly(spark, tmp_path, further_large):
    rng = random.Random(11)
    basket_sizes = [
        30,
        25,
        25,
        20,
        12,
        9,
        9,
        5,
        *[6] * further_large,
        *(rng.randint(1, 4) for _ in range(40)),
    ]
    lines = [
        (order, product)
        for order, size in enumerate(basket_sizes)
        for product in rng.sample(range(45), size)
    ]
    rows = [
        {"order_id": f"O{order}", "product_id": f"P{product}"}
        for order, product in lines
    ]
    data_dir = write_tables(tmp_path, {"wh_order_items": rows})
    items_df = read_table(spark, data_dir, "wh_order_items")
    pairs_df = find_copurchased_pairs(items_df, ordinary_size=4)
    assert_matches_sql(pairs_df, analytics_sql.PRODUCTS_BOUGHT_TOGETHER, data_dir)
    assert_matches_sql(
        compute_copurchase_pagerank(items_df, ordinary_size=4),
        analytics_sql.COPURCHASE_PRODUCT_RANK,
        data_dir,
    )


def test_single_large_basket_avoids_pair_explosion(spark):
    items_df = spark.range(50_000).selectExpr(
        "'bulk' AS order_id", "string(id) AS product_id"
    )
    assert find_copurchased_pairs(items_df).count() == 0
    ranks_df = (
        compute_copurchase_pagerank(items_df, iterations=2)
        .selectExpr("neighbours", "round(score * 50000, 6)")
        .distinct()
    )
    assert ranks_df.collect() == [(49_999, 1.0)]


def test_overlapping_large_baskets_avoid_pair_explosion(spark, monkeypatch):
    """Use a ring of 500 baskets of 2,000 products, each sharing half its products with the next."""
    pair_counts = []
    original_tiled_pairs = Baskets._tiled_pairs

    def spy_on_tiled_pairs(baskets, members_df):
        pair_counts.append(
            members_df.groupBy("basket")
            .count()
            .selectExpr("sum(count * (count - 1) DIV 2)")
            .first()[0]
        )
        return original_tiled_pairs(baskets, members_df)

    monkeypatch.setattr(Baskets, "_tiled_pairs", spy_on_tiled_pairs)
    product_expr = "string((id DIV 2000 * 1000 + id % 2000) % 500000) AS product_id"
    items_df = spark.range(500 * 2000).selectExpr(
        "string(id DIV 2000) AS order_id", product_expr
    )
    baskets = Baskets(
        items_df.union(
            make_df(
                spark,
                "order_id string, product_id string",
                [("small", "1"), ("small", "2")],
            )
        )
    )
    assert baskets.frequent_pairs(3).select(
        "a.product_id", "b.product_id", "shared"
    ).collect() == [("1", "2", 3)]
    assert baskets.neighbour_counts().groupBy("neighbours").count().collect() == [
        (2999, 500_000)
    ]
    assert pair_counts == [1, 500]
