"""Tests for finding, summarising and listing clips."""

import math
from datetime import timedelta, timezone

import pytest

from framewell.analytics import clips
from framewell.analytics.classes import class_counts
from framewell.jobs.report import report_clips
from tests.builders import NOON, at, make_detection, table
from tests.compare import collect_rows


def test_filters_apply_before_grouping(spark):
    df = table(
        spark,
        [
            make_detection(),
            make_detection(class_name="", confidence=1.0, timestamp=at(5)),
        ],
    )
    columns = ["detections", "peak_confidence", "classes", "started_at"]
    assert collect_rows(clips.find_clips(df), *columns) == [
        (2, 1.0, ["", "person"], NOON)
    ]
    assert collect_rows(clips.find_clips(df, class_name=""), *columns) == [
        (1, 1.0, [""], at(5))
    ]
    assert clips.find_clips(df, class_name="person", tier="").isEmpty()


def test_since_is_inclusive_and_until_is_exclusive_in_any_timezone(spark):
    df = table(
        spark,
        [make_detection(timestamp=at(second)) for second in (-1e-6, 0, 1 - 1e-6, 1)],
    )
    since = NOON.astimezone(timezone(timedelta(hours=14)))
    until = at(1).replace(tzinfo=None)
    clips_df = clips.find_clips(df, since=since, until=until)
    assert collect_rows(clips_df, "started_at", "ended_at") == [(NOON, at(1 - 1e-6))]


def test_calendar_window_starts_earlier_than_rolling_window(spark):
    times = {
        "future": at(days=1),
        "limit": at(days=-7),
        "morning": at(-1, -7),
        "old": at(days=-8),
    }
    near_misses = [
        make_detection(tier="near_misses", clip_id=name, timestamp=times[name])
        for name in times
    ]
    df = table(spark, [make_detection(), *reversed(near_misses)])
    assert collect_rows(clips.find_recent_near_misses(df, now=NOON), "clip_id") == [
        ("future",),
        ("limit",),
    ]
    calendar_window_df = clips.find_near_misses_by_calendar_days(df, today=NOON.date())
    assert collect_rows(calendar_window_df, "clip_id") == [
        ("future",),
        ("limit",),
        ("morning",),
    ]


def test_video_key_uses_raw_prefix(spark):
    clips_df = clips.find_clips(table(spark, [make_detection()]), raw_prefix="in")
    assert collect_rows(clips_df, "ts_key") == [("in/yard/hits/c1.ts",)]


def test_count_by_class_sorts_by_count_descending(spark):
    df = table(spark, [make_detection(class_name=name) for name in "abbbcc"])
    assert collect_rows(class_counts(df)) == [("b", 3), ("c", 2), ("a", 1)]


def test_preview_is_sorted_with_nan_last(spark):
    df = table(
        spark, [make_detection(confidence=value) for value in (math.nan, 1.0, 0.5, 0.5)]
    )
    assert collect_rows(clips.preview(df.repartition(3), 3), "confidence") == [
        (0.5,),
        (0.5,),
        (1.0,),
    ]


@pytest.mark.parametrize("name", ["%", "' OR true --"])
def test_sql_parameters_are_bound_as_literals(spark, name):
    df = table(spark, [make_detection(), make_detection(class_name=name)])
    query = "SELECT class_name FROM detections WHERE class_name = "
    assert collect_rows(clips.run_sql(df, query + ":name", {"name": name})) == [(name,)]
    assert collect_rows(clips.run_sql(df, query + "?", [name])) == [(name,)]


@pytest.mark.usefixtures("as_if_large")
def test_report_lists_newest_first_with_count_footer(spark, catalog, tmp_path):
    rows = [
        make_detection(confidence=0.125),
        make_detection(confidence=0.0, class_name="bus"),
        make_detection(
            tier="a_rather_long_tier", confidence=math.nan, timestamp=at(3600.9)
        ),
        make_detection(clip_id="old", timestamp=at(days=-2)),
    ]
    catalog.append(table(spark, rows))
    report_clips(spark, catalog.location, tmp_path / "out", days=1, now=NOON)
    assert "".join(
        file.read_text() for file in sorted(tmp_path.glob("out/part-*"))
    ) == (
        "2026-08-10 13:00:00 UTC  a_rather_long_tier  peak=nan  n=1     [person]  "
        "raw/yard/a_rather_long_tier/c1.ts\n"
        "2026-08-10 12:00:00 UTC  hits         peak=0.12  n=2     [bus,person]  "
        "raw/yard/hits/c1.ts\n"
        "-- 2 clip(s)\n"
    )
