"""Tests comparing the shared operators with brute-force reference results."""

import math
import random
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from framewell.operators.components import connected_components
from framewell.operators.proximity import join_within_radius
from framewell.operators.ranks import exact_percentiles
from framewell.operators.sequences import FRAMES_PER_BLOCK, pair_consecutive_frames
from framewell.operators.skew import MAX_GROUP_ROWS_CONF, split_hot_keys
from framewell.operators.spans import find_overlapping_pairs
from framewell.session import fixed_task_count
from tests.builders import at
from tests.compare import collect_rows


@pytest.fixture
def chance():
    return random.Random(0)


def test_split_hot_keys_separates_whole_groups_by_size(spark, set_conf):
    set_conf(MAX_GROUP_ROWS_CONF, 2)
    df = spark.createDataFrame(
        zip("abbcccdddd", "1111121112", strict=True), ["name", "part"]
    )

    def split_names(**options):
        splits = split_hot_keys(df, ["name"], **options)
        return [
            "".join(sorted(name for (name,) in collect_rows(split_df, "name")))
            for split_df in splits
        ]

    assert split_names() == ["abb", "cccdddd"]
    assert split_names(weight=2) == ["a", "bbcccdddd"]
    assert split_names(per=[F.col("part")]) == ["abbccc", "dddd"]


@pytest.mark.usefixtures("as_if_large")
def test_pairs_consecutive_frames_across_block_boundaries_and_empty_blocks(spark):
    frames = [
        0,
        FRAMES_PER_BLOCK - 1,
        FRAMES_PER_BLOCK,
        5 * FRAMES_PER_BLOCK,
        2**31 - 1,
    ]
    df = spark.createDataFrame(
        product("a", frames, [2, 1, 1]), "id string, frame_id int, v int"
    )
    pairs = pair_consecutive_frames(df, ["id"], ["v"]).orderBy("current")
    expected = [
        (previous, current, 1) for previous, current in pairwise([None, *frames])
    ]
    assert (
        collect_rows(pairs, "previous.frame_id", "current.frame_id", "current.v")
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_connected_components_across_partitions(spark, chance):
    nodes = chance.sample(range(-1000, 1000), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [*pairwise(chain), *product(star[:1], star), *pairwise(ring * 2)]
    partitioned_edges = [(*edge, chance.randrange(50)) for edge in edges]
    roots = connected_components(
        spark.createDataFrame(partitioned_edges, "a long, b long, place int")
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert sorted(collect_rows(roots)) == sorted(expected)


@pytest.mark.parametrize("width", [1, 2, 64])
def test_radius_join_returns_each_matching_pair_once(spark, chance, width):
    def sample_coordinate():
        return float(chance.choice([0, 315, 1e30]) + chance.randint(-12, 12))

    points = [
        (point_id, point_id % 2, (sample_coordinate(), sample_coordinate()))
        for point_id in range(400)
    ]
    left = spark.createDataFrame(
        points, "a_id int, frame int, a struct<x double, y double>"
    )
    right = left.toDF("b_id", "frame", "b")
    pairs = join_within_radius(
        left, right, on=["frame"], positions=("a", "b"), radius=5, cell_radii=width
    )
    assert sorted(collect_rows(pairs, "a_id", "b_id")) == [
        (a, b)
        for (a, a_frame, a_position), (b, b_frame, b_position) in product(
            points, points
        )
        if a_frame == b_frame and math.dist(a_position, b_position) <= 5
    ]


def test_radius_join_distributes_skewed_cell_across_partitions(spark, set_conf):
    set_conf(MAX_GROUP_ROWS_CONF, 100)
    position_expr = "struct(double(id % 3) AS x, if(id < 300, 0D, 99D) AS y)"
    left = spark.range(301).selectExpr(
        "id AS a_id", "0 AS frame", f"{position_expr} AS a"
    )
    right = left.filter("a_id < 300").toDF("b_id", "frame", "b")
    options = {"on": ["frame"], "positions": ("a", "b"), "radius": 1.5, "cell_radii": 9}
    pairs = join_within_radius(left, right, **options, crowded=F.lit(True), how="left")
    actual = collect_rows(pairs, "a_id", "b_id", F.spark_partition_id())
    expected_matches = [
        (a, b) for a, b in product(range(300), repeat=2) if abs(a % 3 - b % 3) < 2
    ]
    assert sorted(pair[:2] for pair in actual) == [*expected_matches, (300, None)]
    assert (
        len({partition_id for _, b, partition_id in actual if b is not None})
        > fixed_task_count(spark) / 2
    )


def test_finds_overlapping_pairs_for_any_interval_length(spark, chance):
    def make_interval(interval_id):
        start = chance.choice([0, -2e9]) + chance.randrange(300)
        return (
            "yard",
            interval_id,
            at(start),
            at(start + chance.choice([0, 1e-6, 1, 1, 40, 2e9])),
        )

    intervals = [make_interval(interval_id) for interval_id in range(200)]
    df = spark.createDataFrame(
        intervals, ["camera", "number", "started_at", "ended_at"]
    )
    pairs = collect_rows(
        find_overlapping_pairs(df, "camera", ["number"]),
        "earlier.number",
        "later.number",
    )
    expected = [
        [a[1], b[1]]
        for a, b in combinations(intervals, 2)
        if a[2] <= b[3] and b[2] <= a[3]
    ]
    assert sorted(map(sorted, pairs)) == expected


def test_percentiles_are_exact(spark, chance):
    sizes = [1, 2, 20, 333]
    values = [chance.randrange(2**bits) for bits in range(44)]
    groups = {n: sorted(chance.choices(values, k=n)) for n in sizes}
    df = spark.createDataFrame(
        [(n, v) for n in sizes for v in [*groups[n], None]], ["n", "v"]
    )
    actual = exact_percentiles(df, "n", "v", [1, 50, 95, 100])
    expected = [
        (n, p, groups[n][-(-n * p // 100) - 1]) for n in sizes for p in (1, 50, 95, 100)
    ]
    assert sorted(collect_rows(actual)) == expected
