"""Tests for track and scene analytics, using hand-computed results."""

import math

from framewell.analytics import scenes, tracks
from tests.builders import at, make_bbox, make_detection, table
from tests.compare import collect_rows


def path(spark, *points):
    """Build a single-track DataFrame from (frame_id, x, y) points at 10 frames per second."""
    rows = [
        make_detection(frame_id=frame, timestamp=at(frame / 10), **make_bbox(x, y))
        for frame, x, y in points
    ]
    return table(spark, rows)


def test_track_motion_uses_valid_box_with_lowest_coordinates_per_frame(spark):
    track_df = path(
        spark, (0, 0, 0), (1, 30, 40), (1, 90, 40), (2, math.nan, 0), (5, 60, 0)
    )
    columns = [
        "points",
        "path_px",
        "displacement_px",
        "max_px_per_frame",
        "px_per_second",
    ]
    assert collect_rows(tracks.track_motion(track_df), *columns) == [
        (3, 100, 60, 50, 200)
    ]


def test_fill_gaps_interpolates_only_short_gaps(spark):
    filled_df = tracks.fill_gaps(
        path(spark, (0, 10, 0), (3, 40, 0), (7, 0, 0)), max_missing=2
    )
    assert sorted(collect_rows(filled_df, "frame_id", "x1")) == [(1, 10), (2, 20)]


def test_line_crossings_treat_points_on_line_as_right_side(spark):
    track_df = path(spark, (0, 639, 0), (1, 640, 0), (50, 0, 0), (51, 700, 0))
    assert collect_rows(
        tracks.line_crossings(track_df), "rightward", "leftward", "tracks"
    ) == [(2, 1, 1)]


def test_frame_label_uses_max_confidence_with_nan_ranked_highest(spark):
    samples = [
        (0, "car", 0.9),
        (0, "van", math.nan),
        (1, "van", 0.5),
        (1, "bus", 0.5),
        (9, "bus", 0),
    ]
    track_df = table(
        spark,
        [make_detection(frame_id=n, class_name=c, confidence=p) for n, c, p in samples],
    )
    assert collect_rows(tracks.count_class_switches(track_df)) == [("van", "bus", 1, 1)]
    summary = collect_rows(
        tracks.summarize_tracks(track_df), "frames", "main_class", "best_frame"
    )
    assert summary == [(3, "bus", 0)]


def test_occupancy_counts_distinct_tracks_and_empty_frames_as_zero(spark):
    samples = [(10, 1), (12, 1), (12, 1), (12, 2), (19, 2), (19, 3)]
    detections_df = table(
        spark,
        [make_detection(frame_id=frame, track_id=track) for frame, track in samples],
    )
    occupancy_df = scenes.compute_frame_occupancy(detections_df)
    assert collect_rows(occupancy_df, "peak_objects", "peak_frame", "mean_objects") == [
        (2, 12, 0.5)
    ]


def test_hotspot_regions_connect_only_edge_adjacent_dense_cells(spark):
    dense_cells = [(0, 1), (1, 1), (1, 0), (2, 2)] * 2
    sparse_cells = [(2, 1)]
    detections_df = path(
        spark, *((0, 32 * x, 32 * y) for x, y in dense_cells + sparse_cells)
    )
    regions_df = scenes.find_hotspot_regions(detections_df)
    assert sorted(collect_rows(regions_df)) == [
        ("yard", 0, 1, 3, 6),
        ("yard", 2, 2, 1, 2),
    ]


def test_encounter_requires_two_tracks_within_max_distance_in_same_frame(spark):
    in_range = [(0, 2, 60, 80), (1, 2, 30, 40), (2, 2, 40, 30)]
    too_far = (3, 2, 101, 0)
    other_frame = (4, 2, 0, 0)
    same_track = (0, 1, 0, 0)
    rows = [make_detection(frame_id=frame, **make_bbox(0, 0)) for frame in range(4)] + [
        make_detection(
            frame_id=frame, track_id=track, class_name="car", **make_bbox(x, y)
        )
        for frame, track, x, y in [*in_range, too_far, other_frame, same_track]
    ]
    columns = ["vehicle_track", "frames", "min_distance", "closest_frame"]
    assert collect_rows(scenes.close_encounters(table(spark, rows)), *columns) == [
        (2, 3, 50, 1)
    ]
