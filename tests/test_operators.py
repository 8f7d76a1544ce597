"""Tests comparing the reusable operators with brute-force reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    sort_array,
    spark_partition_id,
    when,
)

from footfall.operators.bounded import (
    bounded_sample,
    collect_at_most,
    uniform_hash,
    create_local_dataframe,
)
from footfall.operators.components import connected_components
from footfall.operators.fixed_point import solve_fixed_point
from footfall.operators.joins import join_lookup, join_low_cardinality, repeat_rows
from footfall.operators.offsets import with_record_counts_at_offset
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.operators.ranges import as_of_join, summarize_ranges
from tests.compare import assert_same_rows
from tests.samples import at


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    rows = [
        (rng.choice(["a", "a", "b", None]), position, rng.choice([None, -2, 1, 5]))
        for position in range(-40, 40)
    ]
    result = with_running_aggregates(
        create_local_dataframe(spark, rows, "name string, place int, value int"),
        ["name"],
        ["place"],
        floor(col("place") / block_size),
        total=RunningAggregate(F.sum, col("value")),
        lowest_later=RunningAggregate(
            F.min, col("value"), backward=True, inclusive=False
        ),
    )

    def compute_expected(name, position, value):
        group_rows = [
            (row_position, amount)
            for key, row_position, amount in rows
            if key == name and amount is not None
        ]
        prefix = [
            amount for row_position, amount in group_rows if row_position <= position
        ]
        suffix = [
            amount for row_position, amount in group_rows if row_position > position
        ]
        return (
            name,
            position,
            value,
            sum(prefix) if prefix else None,
            min(suffix, default=None),
        )

    assert_same_rows(result, [compute_expected(*row) for row in rows])


def test_counts_records_before_and_from_each_offset(spark):
    rng = random.Random(0)
    probes = [base + delta for base in (0, 2**20, 2**40) for delta in range(-130, 130)]
    offsets = {*rng.sample(probes, 300), *range(64)} - {*range(64, 128)}
    schema = "topic string, partition_id bigint, record_offset bigint"
    probes_df = create_local_dataframe(
        spark, [("t", 0, probe) for probe in probes * 2] + [("t", 1, 5)], schema
    )
    result = with_record_counts_at_offset(
        probes_df,
        create_local_dataframe(spark, [("t", 0, offset) for offset in offsets], schema),
    )
    counts_before = {
        probe: sum(offset < probe for offset in offsets) for probe in probes
    }
    expected = [
        ("t", 0, probe, counts_before[probe], len(offsets) - counts_before[probe])
        for probe in probes * 2
    ]
    assert_same_rows(result, [*expected, ("t", 1, 5, 0, 0)])


def test_as_of_join_matches_latest_point_at_or_before_each_anchor(spark):
    points = [("a", at(days=day), f"point {day}") for day in (1, 3)]
    anchors = [("a", at(days=day), f"anchor {day}") for day in (0, 1, 2, 2, 9)] + [
        ("b", at(days=9), "other")
    ]
    schema = "name string, event_time timestamp_ntz, tag string"
    dfs = (create_local_dataframe(spark, rows, schema) for rows in (anchors, points))
    first, second = (point[1:] for point in points)
    matches = [None, first, first, first, second, None]
    assert_same_rows(
        as_of_join(*dfs, ["name"]),
        [(*anchor, point) for anchor, point in zip(anchors, matches)],
    )


def test_range_bounds_are_inclusive(spark):
    rng = random.Random(0)
    grid = [(name, at(minutes=10 * step)) for name in "ab" for step in range(60)]
    anchors = rng.sample(grid, 50)
    points = [(*grid_point, rng.randint(1, 3)) for grid_point in rng.sample(grid, 25)]
    before = timedelta(minutes=40)
    after = timedelta(minutes=10)
    result = summarize_ranges(
        create_local_dataframe(spark, anchors, "name string, event_time timestamp_ntz"),
        create_local_dataframe(
            spark, points, "name string, event_time timestamp_ntz, events bigint"
        ),
        ["name"],
        before,
        after,
    )

    def compute_expected(name, time):
        matches = [
            point[1:]
            for point in points
            if point[0] == name and time - before <= point[1] <= time + after
        ]
        return (
            name,
            time,
            sum(count for _, count in matches),
            min(matches, default=None),
            max(matches, default=None),
        )

    assert_same_rows(result, [compute_expected(*anchor) for anchor in anchors])


def test_finds_connected_components_of_long_path_star_and_cycle(spark):
    groups = [range(1500), range(2000, 2300), range(3000, 3005)]
    edges = [(node + 1, node) for node in groups[0][:-1]] + [
        (2150, node) for node in groups[1]
    ]
    edges += [(node, 3000 + (node + 1) % 5) for node in groups[2]] * 2 + [(4000, 4000)]
    components = connected_components(
        create_local_dataframe(spark, edges, "one int, other int")
    )
    members = (
        components.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in members) == [list(group) for group in groups]


GRAPHS = {
    "tiny values down a chain": [(node, node + 1, 0.1) for node in range(29)],
    "a nearly closed ring": [
        (0, 1, 1.0),
        (1, 2, 1.0),
        (2, 0, 0.9999),
        (0, 3, 0.5),
        (4, 3, 0.5),
        (3, 29, 1.0),
    ],
    "a long ring with a chord": [(node, node + 1, 1.0) for node in range(27)]
    + [(27, 0, 0.98), (20, 7, 0.01)],
    "no edges": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_fixed_point_is_within_tolerance_at_every_node(spark, name):
    base = np.eye(30)[0]
    weight_matrix = np.zeros((30, 30))
    for source, target, weight in GRAPHS[name]:
        weight_matrix[target, source] = weight
    nodes = create_local_dataframe(spark, enumerate(base), "node int, base double")
    edges = create_local_dataframe(
        spark, GRAPHS[name], "source int, target int, weight double"
    )
    values = [
        value for _, value in sorted(solve_fixed_point(nodes, edges, 1e-3).collect())
    ]
    np.testing.assert_allclose(
        values, np.linalg.solve(np.eye(30) - weight_matrix, base), rtol=1e-3
    )


@pytest.mark.parametrize("broadcast_rows", [2, 3])
def test_lookup_is_broadcast_only_within_row_threshold(spark, broadcast_rows):
    df = spark.range(40).withColumn("key", col("id") % 3)
    lookup = create_local_dataframe(
        spark, [(0, "a"), (0, "b"), (1, "c")], "key bigint, name string"
    )
    joined = join_low_cardinality(df, lookup, ["key"], col("id"), broadcast_rows)
    assert_same_rows(joined, df.join(lookup, "key").collect())
    assert (
        "strategy=broadcast" in joined._jdf.queryExecution().analyzed().toString()
    ) == (broadcast_rows == 3)


def test_join_lookup_on_aggregate_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    df = session.range(60_000).withColumn(
        "key", when(col("id") % 4 == 0, col("id") % 1000)
    )
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert (
        sum(row.key is None and row["count"] == 45_000 for row in joined.collect())
        == 45_000
    )
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_repeat_rows_emits_all_copies_across_partitions(spark):
    counts = [("a", 1), ("b", 100), ("c", 2345)]
    repeated = repeat_rows(
        create_local_dataframe(spark, counts, "name string, copies bigint"),
        "copies",
        (100, 10),
    )
    assert_same_rows(repeated.groupBy("name").count(), counts)
    assert (
        repeated.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 2"):
        collect_at_most(spark.range(3), 2)


def test_bounded_sample_returns_lowest_hash_rows_up_to_limit(spark):
    df = spark.range(10_000)
    assert_same_rows(
        bounded_sample(df, 100, uniform_hash("id")),
        df.orderBy(uniform_hash("id")).take(100),
    )
    assert bounded_sample(df, 20_000, uniform_hash("id")).count() == 10_000
