"""Tests for distributed operators against brute-force results on skewed, multi-partition data."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from tests.made_up import frame, make_ingest_timestamp
from tillstar.operators.batches import split_by_time
from tillstar.operators.components import connected_components
from tillstar.operators.gaps import find_missing_ranges
from tillstar.operators.joins import skew_safe_join, lookup_group, join_and_aggregate
from tillstar.operators.pairs import frequent_pairs
from tillstar.operators.quantiles import bracketed_quantiles, exact_quantiles
from tillstar.operators.running import (
    RangePartitionedWindow,
    preceding_max,
    running_row_number,
    running_sum,
)
from tillstar.session import get_broadcast_threshold, temporary_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def dice():
    return random.Random(7)


def generate_skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]) for _ in range(count)
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1:]))
    return {key: list(group) for key, group in groupby(sorted_rows, lambda row: row[0])}


def max_partition_fraction(df):
    partition_sizes = Counter(collect_tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, dice, how):
    df = frame(
        spark, zip(generate_skewed_keys(dice, 3000), range(3000)), key="string", n="int"
    )
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("unused", 5)]
    lookup_df = frame(spark, lookup_rows, key="string", value="int")
    assert_same_rows(
        skew_safe_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_pre_aggregation_matches_aggregation_after_join(spark, dice):
    df = frame(
        spark, zip(generate_skewed_keys(dice, 500), range(500)), key="string", n="int"
    )
    lookup_rows = [("hot", 1), ("hot", 1), ("hot", 2), (None, 3), ("k1", None)]
    lookup_df = frame(spark, lookup_rows, key="string", value="int")
    parity = F.expr("n % 2 AS parity")
    aggregations = {"rows_in": F.count("*"), "total": F.sum("n")}
    assert_same_rows(
        join_and_aggregate(df, lookup_df, "key", parity, **aggregations),
        df.join(lookup_df, "key", "left")
        .groupBy("value", parity)
        .agg(*aggregations.values()),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(1000).toDF("key")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(skew_safe_join(df, lookup_df, "key")) < 1 / 4


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(spark.range(1), spark.range(1), "id", "full")


def test_group_lookup_is_null_safe(spark):
    df = frame(spark, [("a", None), (None, None), ("a", "b")], x="string", y="string")
    lookup_df = frame(
        spark, [("a", None, 1), (None, None, 2)], x="string", y="string", n="int"
    )
    assert_same_rows(lookup_group(df, lookup_df, ["x", "y"]), lookup_df)


@pytest.mark.parametrize("text, size", [("-1", -1), ("512b", 512), ("10MB", 10 << 20)])
def test_reads_broadcast_threshold_from_session_config(spark, text, size):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size


def test_running_aggregates_carry_across_partition_boundaries(spark, dice):
    rows = [
        (key, n, dice.randint(-9, 9))
        for n, key in enumerate(generate_skewed_keys(dice, 600))
    ]
    window = RangePartitionedWindow(
        frame(spark, rows, key="string", n="int", amount="int"), ["key", "n"]
    )
    expected = []
    for group in group_by_key(rows).values():
        amounts = [amount for *_, amount in group]
        preceding_maxima = [None, *accumulate(amounts, max)]
        for index, (row, total) in enumerate(zip(group, accumulate(amounts))):
            expected.append((*row, index + 1, total, preceding_maxima[index]))
    result_df = window.running(
        nth=running_row_number(["key"]),
        total=running_sum("amount", ["key"]),
        highest=preceding_max("amount", ["key"]),
    )
    assert_same_rows(result_df, expected)
    with pytest.raises(ValueError, match="does not begin with"):
        window.running(nth=running_row_number(["n"]))


@pytest.mark.parametrize("few_values", [True, False])
def test_exact_quantiles_match_nearest_rank(spark, dice, few_values):
    rows = [
        (key, dice.choice([0, dice.randrange(-99, 99)]))
        for key in generate_skewed_keys(dice, 700)
    ]
    percentiles = {"p1": 1, "p50": 50, "p75": 75, "p100": 100}
    expected = [
        (
            key,
            len(group),
            *(
                group[math.ceil(p * len(group) / 100) - 1][1]
                for p in percentiles.values()
            ),
        )
        for key, group in group_by_key(rows).items()
    ]
    values_df = frame(spark, rows, key="string", value="int")
    assert_same_rows(
        exact_quantiles(values_df, ["key"], "value", percentiles, few_values), expected
    )


def test_finds_gaps_within_and_between_blocks(spark, dice):
    boundaries = [0, 1 << 16, 3 << 16, 1 << 32, 1 << 48, 10**18]
    numbers = [max(boundary + dice.randint(-6, 6), 0) for boundary in boundaries * 6]
    present = sorted(set(numbers))
    expected = [
        (low + 1, high - 1) for low, high in zip(present, present[1:]) if high > low + 1
    ]
    assert_same_rows(
        find_missing_ranges(frame(spark, zip([*numbers, None]), n="bigint"), "n"),
        expected,
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark, dice):
    nodes = dice.sample(range(1000), 300)
    chain = nodes[:150]
    star = nodes[150:290]
    ring = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(ring, ring[1:] + ring),
    ]
    labels = collect_tuples(connected_components(frame(spark, edges, a="int", b="int")))
    label_groups = group_by_key((label, node) for node, label in labels).values()
    components = {frozenset(node for _, node in group) for group in label_groups}
    assert components == set(map(frozenset, (chain, star, ring)))
    assert len(labels) == len(nodes)


@pytest.mark.parametrize("min_shared, tile", [(3, 100), (3, 4), (1, 4)])
def test_frequent_pairs_with_baskets_of_any_size(spark, dice, min_shared, tile):
    sizes = [40, 30, 25, 9, 9, *(dice.randint(1, 4) for _ in range(80))]
    baskets = [sorted(dice.sample(range(40), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = frame(
        spark, [*rows, *rows[:50], (None, 1), (999, None)], basket="int", item="int"
    )
    assert_same_rows(frequent_pairs(basket_items_df, min_shared, tile), expected)


def test_split_by_time_orders_batches_and_keeps_equal_timestamps_together(spark):
    df = frame(
        spark,
        [(make_ingest_timestamp(day), day) for day in (0, 0, 1, 8, 9)],
        at="timestamp",
        day="int",
    )
    batches = [
        sorted(collect_tuples(batch_df.select("day")))
        for batch_df in split_by_time(df, "at", 3)
    ]
    assert batches == [[(0,), (0,), (1,)], [], [(8,), (9,)]]


def test_bracketed_quantiles_match_exact_quantiles(spark):
    skewed_value_sql = "IF(id % 3 = 0, 7, exp(hash(id) / 1e8))"
    key_sql = "nullif(floor(log10(id + 1)), 2)"
    values_df = spark.range(150_000).selectExpr(
        f"{key_sql} AS key", f"{skewed_value_sql} AS value"
    )
    args = (values_df, ["key"], "value", {f"p{p}": p for p in (1, 25, 60, 75, 100)})
    assert_same_rows(bracketed_quantiles(*args), exact_quantiles(*args))
