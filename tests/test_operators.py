"""Tests for generic operators against standard window functions and brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, spark_partition_id

from exemptlake.operators import joins, similarity
from exemptlake.operators.graph import connected_components, page_rank
from exemptlake.operators.ordering import (
    OrderedGroups,
    add_global_row_number,
    sort_columns,
    top_k_per_group,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of, drop_columns

ORDER_BY = ["-pay", "id"]


@pytest.fixture
def skewed(spark, setting):
    """Return 3,000 rows, a third of them with the key 'hot' and a tenth with a null key."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 <> 0 THEN string(id % 800) END AS key",
        "nullif(hash(id) % 3, 2) AS pay",
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def join_strategy(request, monkeypatch, setting):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def create_df(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), column_names.split())
    )


def test_split_groups_match_standard_window(skewed, split_small_groups):
    groups = OrderedGroups.of(skewed, ["key"], ORDER_BY)
    actual_df = (
        groups.row_number("place")
        .previous("pay", "before")
        .running_total("id", "sum")
        .rows
    )
    window = Window.partitionBy("key").orderBy(*sort_columns(ORDER_BY))
    window_exprs = {"place": F.row_number(), "before": lag("pay"), "sum": F.sum("id")}
    expected_df = skewed.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_skewed_group_is_split_across_partitions(skewed, split_small_groups):
    numbered_df = OrderedGroups.of(skewed, ["key"], ORDER_BY).row_number("place").rows
    rows = rows_of(numbered_df.withColumn("task", spark_partition_id()))
    assert (
        max(Counter(row["task"] for row in rows if row["key"] == "hot").values()) < 600
    )


def test_global_row_number_preserves_sort_order_across_partitions(skewed):
    numbered_df = add_global_row_number(skewed, ORDER_BY, "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = skewed.orderBy(*sort_columns(ORDER_BY)).collect()
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("k", [3, 110])
def test_top_k_matches_standard_window_with_and_without_salting(skewed, k):
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(*sort_columns(ORDER_BY))
    )
    expected_df = skewed.withColumn("position", row_number).filter(col("position") <= k)
    assert_same_rows(
        rows_of(top_k_per_group(skewed, ["key"], ORDER_BY, k)), rows_of(expected_df)
    )


def test_many_to_many_salted_join_distributes_skewed_key(skewed):
    left_df = skewed.select("key", "id")
    right_df = skewed.filter("id < 60").selectExpr("key", "id other")
    joined_df = joins.salted_join(left_df, right_df, ["key"], heavy_rows=200)
    pairs = rows_of(joined_df.withColumn("task", spark_partition_id()))
    assert_same_rows(
        drop_columns(pairs, "task"), rows_of(left_df.join(right_df, "key"))
    )
    assert max(Counter(pair["task"] for pair in pairs).values()) < len(pairs) / 2


def test_join_aggregated_uses_adaptive_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) key", "md5(string(id))"
    )
    joined_df = joins.join_aggregated(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_of_chain_star_and_pair(spark, join_strategy):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    by_component = connected_components(create_df(spark, "a b", edges)).groupBy(
        "component"
    )
    stats = (
        by_component.agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
        .collect()
    )
    assert sorted(stats) == [
        (0, 300, 301),
        (1000, 1199, 200),
        (2000, 2001, 2),
        (3000, 3000, 1),
    ]


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.groupBy("component").count().select("count").collect() == [
        (100_001,)
    ]


def test_page_rank_matches_power_iteration(spark, join_strategy):
    rng = random.Random(5)
    pairs = [
        pair
        for pair in combinations(range(30), 2)
        if pair[0] == 0 or rng.random() < 0.05
    ]
    edges = [(a, b, rng.randint(1, 4)) for a, b in [*pairs, (40, 41)]]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    strength = {
        node: sum(weight for a, _, weight in directed_edges if a == node)
        for node, _, _ in directed_edges
    }
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(7):
        scores = {
            node: 0.15 / len(scores)
            + 0.85
            * sum(
                scores[b] * weight / strength[b]
                for a, b, weight in directed_edges
                if a == node
            )
            for node in scores
        }
    expected = [
        {"node": node, "strength": strength[node], "score": scores[node]}
        for node in scores
    ]
    assert_same_rows(
        rows_of(page_rank(create_df(spark, "a b weight", edges), 7, 0.85)), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_TILE_ROWS", 4)
    monkeypatch.setattr(similarity, "_HEAVY_SIGNATURE_SETS", 8)
    rng = random.Random(7)
    sets = [set(), set(), *[{1, 2, 3}] * 25]
    for size in (1, 2, 3, 4, 5, 10, 20, 58, 64, 66, 75, 120):
        tokens = rng.sample(range(200), size)
        for _ in range(14):
            sampled_tokens = rng.sample(tokens, rng.randint(size * 7 // 10, size))
            sets.append(
                {*sampled_tokens, *rng.sample(range(200), rng.choice([0, 0, 1, 2]))}
            )
    rows = [
        (set_id, set_id % 4 == 0, sorted(tokens)) for set_id, tokens in enumerate(sets)
    ]
    expected = [
        (a, b, block_key_a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for (a, block_key_a, _), (b, block_key_b, _) in combinations(rows, 2)
        if block_key_a == block_key_b and sets[a]
    ]
    matches = similarity.find_similar_sets(
        create_df(spark, "id town tokens", rows), threshold, ["town"]
    )
    assert sorted(matches.pairs().collect()) == [
        pair for pair in expected if pair[3] >= threshold
    ]
