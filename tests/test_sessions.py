"""Tests for temporal relationships between a camera's clips, using hand-computed results."""

from framewell.analytics import sessions
from tests.builders import at, make_detection, table
from tests.compare import collect_rows


def clips(spark, tier="hits", **spans):
    rows = [
        make_detection(clip_id=clip_id, tier=tier, timestamp=at(second))
        for clip_id, seconds in spans.items()
        for second in seconds
    ]
    return table(spark, rows)


def test_episode_gap_is_measured_from_latest_end_of_earlier_clips(spark):
    detections_df = clips(
        spark, long=[0, 1000], inside=[5, 6], at_limit=[1300], beyond=[1600.000001]
    )
    episodes_df = sessions.build_activity_episodes(detections_df)
    assert sorted(collect_rows(episodes_df, "episode_no", "clips")) == [(1, 3), (2, 1)]


def test_clips_sharing_an_endpoint_have_zero_length_overlap(spark):
    overlaps_df = sessions.overlapping_clips(
        clips(spark, b=[0, 5], a=[5, 9], c=[9.000001])
    )
    assert collect_rows(overlaps_df) == [
        ("yard", "a", "hits", "b", "hits", at(5), at(5))
    ]


def test_next_hit_starts_within_ten_minutes_after_clip_end_inclusive(spark):
    hits_df = clips(spark, early=[0.1], tie_b=[0.5], tie_a=[0.5, 3], far=[2000])
    near_miss_spans = {
        "same_second": [0.2],
        "same_instant": [-9, 0.5],
        "after": [0.6],
        "at_limit": [1400],
    }
    result_df = sessions.find_next_hits(
        hits_df.union(clips(spark, "near_misses", **near_miss_spans))
    )
    assert sorted(collect_rows(result_df, "clip_id", "hit_clip_id", "gap_seconds")) == [
        ("after", None, None),
        ("at_limit", "far", 600),
        ("same_instant", "tie_a", 0),
        ("same_second", "tie_a", 0.3),
    ]


def test_session_summary_does_not_double_count(spark):
    rows = [
        make_detection(class_name="van"),
        make_detection(class_name="bus", timestamp=at(days=1)),
        make_detection(class_name="van", track_id=2),
        make_detection(class_name="bus", tier="near_misses"),
    ]
    summary_df = sessions.summarize_sessions(table(spark, rows))
    assert collect_rows(summary_df) == [
        ("yard", at(), at(days=1), 4, 2, 0.5, 3, 2, "bus")
    ]
