"""Tests for object class aggregations against hand-computed results."""

from framewell.analytics import classes
from tests.builders import NOON, at, make_detection, table
from tests.compare import collect_rows


def test_rollup_recomputes_distinct_counts_at_each_depth(spark):
    rows = [
        make_detection(),
        make_detection(class_name=""),
        make_detection(timestamp=at(days=1)),
    ]
    rollup_df = classes.build_activity_rollup(
        table(spark, [*rows, make_detection(tier="other")])
    )
    actual = collect_rows(
        rollup_df.filter("depth <= 1"), "depth", "detections", "clips", "sessions"
    )
    assert sorted(actual) == [(0, 4, 2, 1), (1, 1, 1, 1), (1, 3, 2, 1)]


def test_daily_volume_at_threshold_is_not_anomalous(spark):
    clips_per_day = {"at limit": [0, 2, 4], "beyond": [0, 2, 5], "gone": [1, 1, 0]}
    rows = [
        make_detection(class_name=name, clip_id=str(clip), timestamp=at(days=day))
        for name, counts in clips_per_day.items()
        for day, count in enumerate(counts, -2)
        for clip in range(count)
    ]
    result_df = classes.detect_volume_anomalies(
        table(spark, rows), NOON.date(), NOON.date(), baseline_days=2
    )
    assert sorted(collect_rows(result_df.drop("date"))) == [
        ("at limit", 4, 1, 1, False),
        ("beyond", 5, 1, 1, True),
        ("gone", 0, 1, 0, True),
    ]


def test_stored_confidence_meets_threshold_despite_float_rounding(spark):
    below_threshold = make_detection(confidence=0.6999, tier="near_misses")
    df = table(spark, [make_detection(confidence=0.7), below_threshold])
    shares = dict(
        collect_rows(
            classes.sweep_confidence_thresholds(df), "threshold_pct", "hit_share"
        )
    )
    assert [shares[percent] for percent in (65, 70, 75)] == [0.5, 1, None]


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(spark):
    frames = {"dog": [0, 0, 63], "person": [0, 63, 64, 65], "car": [1, 2, 3, 4]}
    rows = [
        make_detection(class_name=name, frame_id=frame)
        for name in frames
        for frame in frames[name]
    ]
    assert collect_rows(classes.compute_class_cooccurrence(table(spark, rows))) == [
        ("dog", "person", 2, 1, 2)
    ]


def test_weekly_profile_buckets_sightings_by_start_time(spark):
    df = table(
        spark,
        [
            make_detection(timestamp=at(days=-1)),
            make_detection(),
            make_detection(track_id=2),
        ],
    )
    profile_df = classes.build_weekly_profile(df).drop("class_name")
    assert sorted(collect_rows(profile_df)) == [(1, 12, 1, 0.5), (7, 12, 1, 0.5)]
