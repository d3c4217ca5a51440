"""Tests for data quality checks, using synthetic invalid data and hand-computed expected results."""

import math

from framewell.analytics import quality
from framewell.schema import EDGE_FEED, RAW_OBJECTS
from tests.builders import (
    NOON,
    at,
    make_detection,
    make_feed_record,
    field,
    packet,
    make_raw_object,
    table,
)
from tests.compare import collect_rows


def test_row_can_fail_multiple_quality_checks(spark):
    duplicate = make_detection(confidence=math.nan, x1=-math.inf)
    rows = [
        duplicate,
        duplicate,
        make_detection(x2=1281.0, tier="Hits", timestamp=at(1)),
        make_detection(x2=1280.0),
    ]
    audit = quality.count_suspect_values(table(spark, rows), now=NOON)
    assert collect_rows(audit) == [(NOON.date(), 4, 1, 2, 2, 1, 1, 1)]


def test_frame_rate_uses_only_positive_time_deltas(spark):
    frame_times = [(0, 0), (0, 9), (5, 0.5), (6, 0.5), (7, -60), (10, -59.5)]
    df = table(
        spark,
        [make_detection(frame_id=frame, timestamp=at(t)) for frame, t in frame_times],
    )
    columns = [
        "frames",
        "skipped_frames",
        "longest_skip",
        "backward_steps",
        "frames_per_second",
    ]
    assert collect_rows(quality.check_frame_timing(df), *columns) == [(5, 6, 4, 1, 8)]


def test_each_record_is_counted_under_one_timestamp_format(spark):
    timestamps = [
        None,
        " 2026-08-10",
        "2026-08-10",
        "2026-08-10T12:00-00:00",
        "2026-08-11T01:00+13",
    ]
    records = [
        make_feed_record(feed_id, timestamp=timestamp)
        for feed_id, timestamp in enumerate(timestamps)
    ]
    profile = quality.profile_timestamp_formats(table(spark, records, EDGE_FEED))
    assert collect_rows(profile) == [("yard", 1, 1, 1, 1, 1, 1, at(-12 * 3600), NOON)]


def test_valid_and_malformed_files_are_audited_separately(spark):
    contents = {
        "raw/yard/hits/sound.klv": packet(extra=field(99, b"") + field(99, b"abc")) * 2,
        "raw/yard/hits/faulty.klv": packet(extra=field(98, b"")) + b"\x00",
    }
    files = table(
        spark, [make_raw_object(*file) for file in contents.items()], RAW_OBJECTS
    )
    unknown_tags = quality.count_tags(files).filter("NOT known")
    assert collect_rows(unknown_tags) == [(99, False, 4, 2, 1, 0, 3, NOON)]
    assert collect_rows(quality.find_path_mismatches(files, files)) == [
        ("raw/yard/hits/sound.klv", "yard", "c1", 2, "raw/yard/hits/c1.ts", False)
    ]
    assert collect_rows(quality.summarize_faults(files)) == [
        ("yard", "cut_header", 1, 1, "raw/yard/hits/faulty.klv", 0.5)
    ]
