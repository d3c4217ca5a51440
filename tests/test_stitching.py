"""Tests for stitching track fragments into objects."""

import math
import random
from itertools import product

import pytest

from framewell.analytics.stitching import stitch_tracks
from tests.builders import at, make_bbox, make_detection, table
from tests.compare import collect_rows


@pytest.mark.parametrize("seed", range(2))
def test_stitching_matches_brute_force_for_clusters_near_thresholds(spark, seed):
    rng = random.Random(seed)

    def make_cluster(second, x):
        spread = rng.choice([0, 3, 7])
        return [
            (second + rng.randrange(3) / 16, x + rng.randint(-spread, spread), y)
            for y in rng.choices(range(spread + 1), k=rng.choice([1, 5, 12]))
        ]

    scenarios = product([0, 0.5, 1], [0, 48, 64, 72])
    points = [
        point
        for index, (gap_seconds, gap_px) in enumerate(scenarios)
        for step in range(3)
        for point in make_cluster(10 * index + step * gap_seconds, step * gap_px)
    ]
    components = [{track_id} for track_id in range(len(points))]
    for (a, (end_time, *end_xy)), (b, (start_time, *start_xy)) in product(
        enumerate(points), repeat=2
    ):
        if 0 < start_time - end_time <= 1 and math.dist(end_xy, start_xy) <= 64:
            for track_id in (merged := components[a] | components[b]):
                components[track_id] = merged

    rows = [
        make_detection(track_id=track_id, timestamp=at(second), **make_bbox(x, y))
        for track_id, (second, x, y) in enumerate(points)
    ]
    stitched_df = stitch_tracks(table(spark, rows)).orderBy("track_id")
    expected = [(min(track_ids), len(track_ids)) for track_ids in components]
    assert collect_rows(stitched_df, "root_track_id", "object_tracks") == expected
