"""Tests that approximate aggregates stay within tolerance of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from framewell.analytics.estimates import DistinctCountSketches
from framewell.plans import classes
from framewell.plans.inputs import detections
from framewell.schema import TRACK_KEY
from framewell.sources.location import Location
from tests.builders import at, make_detection, table
from tests.compare import collect_rows


@pytest.fixture(params=["awkward_snapshot", "sample_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, snapshot):
    daily_tracks = defaultdict(set)
    for day, name, *track in collect_rows(
        detections(spark, snapshot), "date", "class_name", *TRACK_KEY
    ):
        daily_tracks[day.toordinal(), name].add(tuple(track))
    estimates = collect_rows(classes.approx_distinct_tracks(spark, snapshot))
    assert sorted((day.toordinal(), name) for day, name, *_ in estimates) == sorted(
        daily_tracks
    )
    for day, name, track_count, session_count in estimates:
        weekly_tracks = set().union(
            *(daily_tracks[day.toordinal() - days_ago, name] for days_ago in range(7))
        )
        assert track_count == pytest.approx(len(weekly_tracks), rel=0.05)
        assert session_count == pytest.approx(
            len({track[0] for track in weekly_tracks}), rel=0.05
        )


def test_sketch_update_overwrites_only_affected_dates(spark, tmp_path):
    def make_tracks(day, *track_ids):
        return [
            make_detection(timestamp=at(days=day), track_id=track_id)
            for track_id in track_ids
        ]

    sketches = DistinctCountSketches(Location(spark, tmp_path))
    sketches.update(
        table(spark, make_tracks(0, 1, 2) + make_tracks(6, 3, 4, 5) + make_tracks(7, 6))
    )
    sketches.update(table(spark, make_tracks(6, 2, 3)))
    assert collect_rows(sketches.trailing(7).orderBy("date"), "tracks") == [
        (2,),
        (3,),
        (3,),
    ]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    groups = defaultdict(list)
    df = detections(spark, snapshot).orderBy("confidence")
    for name, tier, confidence in collect_rows(df, "class_name", "tier", "confidence"):
        if math.isfinite(confidence):
            groups[name, tier].append(confidence)
    estimates = collect_rows(classes.approx_confidence_quantiles(spark, snapshot))
    assert len(estimates) == 6 * len(groups)
    for name, tier, percentile, count, value in estimates:
        values = groups[name, tier]
        tolerance = count / 100 + 1
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
