"""Tests for the general-purpose functions against brute-force results."""

from __future__ import annotations

from datetime import datetime
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, unix_seconds

from logvitals.functions import clock, graph, ordered
from logvitals.functions.joins import range_join, salted_join, with_totals
from logvitals.functions.measures import ratio
from tests.comparison import to_sorted_tuples
from tests.samples import at


def test_timestamps_round_down_in_utc_before_epoch(spark):
    pre_epoch_ts = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 900_000))
    post_epoch_ts = clock.timestamp_literal(datetime(1970, 1, 1, 0, 0, 0, 100_500))
    result_df = spark.range(1).select(
        clock.to_epoch_minute(pre_epoch_ts),
        clock.to_epoch_minute_ceil(pre_epoch_ts),
        unix_seconds(clock.truncate_to_hour(pre_epoch_ts)),
        clock.format_utc(pre_epoch_ts),
        clock.count_second_boundaries(pre_epoch_ts, post_epoch_ts),
        clock.elapsed(post_epoch_ts, pre_epoch_ts, clock.MILLISECOND),
    )
    assert tuple(result_df.first()) == (-1, 0, -3600, "1969-12-31 23:59 UTC", 1, -201)
    assert clock.resolve(datetime(2026, 3, 3)) == at()


def test_ratio_returns_zero_for_zero_denominator_and_propagates_nulls(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 0), (1, None)], "n int, d int")
    assert [row[0] for row in df.select(ratio("n", "d")).collect()] == [
        0.25,
        0.0,
        None,
        None,
    ]


def test_running_aggregates_span_range_partitions_of_hot_key(cluster_like):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "7")
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, "a", "z"]), n, rng.randrange(-5, 50))
        for n in range(400)
    ]
    df = cluster_like.createDataFrame(rows, "key string, position int, value int")
    result_df = ordered.with_running_aggregates(
        df, ["key"], ["position"], {"total": col("value")}, {"most": col("value")}
    )

    expected = []
    for _, group in groupby(to_sorted_tuples(df), key=lambda row: row[0]):
        preceding_values = []
        for row in group:
            expected.append(
                (*row, sum(preceding_values), max(preceding_values, default=None))
            )
            preceding_values.append(row[2])
    assert to_sorted_tuples(result_df) == expected


def test_row_number_without_keys_spans_all_range_partitions(cluster_like):
    result_df = ordered.with_row_number(
        cluster_like.range(100), [], [desc("id")], "place"
    )
    assert to_sorted_tuples(result_df) == [(n, 100 - n) for n in range(100)]


def test_salted_joins_are_exact_and_spread_hot_key_across_partitions(cluster_like):
    skewed_df = cluster_like.range(3000).selectExpr(
        "CASE WHEN id > 9 THEN 'hot' WHEN id > 4 THEN 'rare' END AS key", "id"
    )
    lookup_df = cluster_like.createDataFrame(
        [("hot", 1), (None, 2), ("unused", 3)], "key string, found int"
    )
    totals_df = with_totals(
        skewed_df, ["key"], ["id"], size=(F.sum, lit(1)), least=(F.min, "id")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert to_sorted_tuples(totals_df.groupBy("key", "size", "least").count()) == [
        (None, 5, 0, 5),
        ("hot", 2990, 10, 2990),
        ("rare", 5, 5, 5),
    ]
    assert to_sorted_tuples(joined_df.groupBy("key", "found").count()) == [
        (None, 2, 5),
        ("hot", 1, 2990),
        ("rare", None, 5),
    ]
    for result_df in (totals_df, joined_df):
        assert (
            max(
                count
                for _, count in to_sorted_tuples(
                    result_df.groupBy(spark_partition_id()).count()
                )
            )
            < 1300
        )


def test_range_join_matches_each_point_once_for_ranges_of_any_length(cluster_like):
    rng = Random(2)
    points = sorted({(rng.choice("ab"), rng.randrange(-300, 300)) for _ in range(150)})
    lengths = (-1, 0, 14, 15, 16, 254, 255, 256, 2**40)
    ranges = [
        ("a", high - length, high) for length in lengths for high in (-17, 0, 31, 256)
    ]
    result_df = range_join(
        cluster_like.createDataFrame(points, "key string, point long"),
        cluster_like.createDataFrame(ranges, "key string, low long, high long"),
        ["key"],
        "point",
        "low",
        "high",
    )
    expected = [
        ("a", n, low, high)
        for key, n in points
        if key == "a"
        for _, low, high in ranges
        if low <= n <= high
    ]
    assert to_sorted_tuples(result_df) == sorted(expected)


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return random edges among 30 nodes, a self-loop and a disconnected cycle."""
    rng = Random(3)
    return sorted(
        {(rng.randrange(30), rng.randrange(30)) for _ in range(28)}
        | {(4, 4), (50, 51), (51, 50)}
    )


def compute_shortest_distances(edges, start):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


def test_shortest_hops(spark, edges):
    expected = {
        (start, *pair)
        for start, _ in edges
        for pair in compute_shortest_distances(edges, start).items()
        if pair[1]
    }
    assert to_sorted_tuples(
        graph.shortest_hops(spark.createDataFrame(edges, "source int, target int"))
    ) == sorted(expected)


def test_connected_components_with_long_shuffled_chain(spark, edges):
    chain = Random(4).sample(range(100, 200), 100)
    edges = edges + list(zip(chain, chain[1:]))
    undirected_edges = edges + [edge[::-1] for edge in edges]
    result_df = graph.connected_components(
        spark.range(200).toDF("node"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    assert to_sorted_tuples(result_df) == [
        (node, min(compute_shortest_distances(undirected_edges, node)))
        for node in range(200)
    ]


def test_follow_chains_stops_at_end_or_cycle_and_stays_in_scope(spark):
    scoped_edges = [(1, n, n + 1) for n in range(9)] + [
        (2, 0, 1),
        (2, 1, 2),
        (2, 2, 1),
        (2, 5, 5),
        (2, 6, None),
        (2, 7, 6),
    ]
    result_df = graph.follow_chains(
        spark.createDataFrame(scoped_edges, "scope int, source int, target int"),
        "scope",
    )
    assert to_sorted_tuples(result_df) == [
        (1, n, list(range(n, 10)), False) for n in range(9)
    ] + [
        (2, 0, [0, 1, 2], True),
        (2, 1, [1, 2], True),
        (2, 2, [2, 1], True),
        (2, 5, [5], True),
        (2, 6, [6], False),
        (2, 7, [7, 6], False),
    ]


def test_page_rank_matches_dense_power_iteration(spark, edges):
    nodes = sorted({node for edge in edges for node in edge})
    weighted_edges = [(source, target, 1 + target % 3) for source, target in edges]
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in weighted_edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.2 / len(nodes) + 0.8 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )

    result_df = graph.page_rank(
        spark.createDataFrame(weighted_edges, "source int, target int, weight int"),
        7,
        0.8,
    )
    assert dict(to_sorted_tuples(result_df)) == pytest.approx(
        dict(zip(nodes, scores)), rel=1e-12
    )
