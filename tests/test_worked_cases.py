"""Tests for small reports, using hand-computed results."""

import math

from framewell.analytics.classes import count_by_class_and_tier
from framewell.analytics.clips import run_searches, rank_top_clips
from framewell.analytics.estimates import find_heavy_hitter_sessions
from framewell.analytics.quality import find_clip_id_collisions
from framewell.analytics.scenes import build_position_heatmap
from framewell.analytics.uploads import summarize_storage_usage
from framewell.jobs.load import skip_backlog
from framewell.schema import CLIP_SEARCHES, LISTING, RAW_OBJECTS
from framewell.sources.raw_area import TableArea
from tests.builders import NOON, at, make_bbox, make_detection, make_raw_object, table
from tests.compare import collect_rows


def test_saved_searches_aggregate_only_matching_rows(spark):
    rows = [
        make_detection(),
        make_detection(timestamp=at(10), class_name="car"),
        make_detection(timestamp=at(20)),
        make_detection(tier="near_misses", class_name="car"),
    ]
    searches = [
        {"search_id": 1},
        {"search_id": 2, "tier": "hits", "class_name": "car"},
        {"search_id": 3, "since_at": at(10), "until_at": at(20)},
        {"search_id": 4, "tier": ""},
    ]
    result_df = run_searches(table(spark, rows), table(spark, searches, CLIP_SEARCHES))
    assert sorted(
        collect_rows(
            result_df, "search_id", "tier", "detections", "classes", "ended_at"
        )
    ) == [
        (1, "hits", 3, ["car", "person"], at(20)),
        (1, "near_misses", 1, ["car"], NOON),
        (2, "hits", 1, ["car"], at(10)),
        (3, "hits", 1, ["car"], at(10)),
    ]


def test_top_clips_ignore_invalid_confidences_and_return_earliest_best_frame(spark):
    samples = [
        ("a", 5, 0.5),
        ("a", 6, 1.5),
        ("b", 9, 0.75),
        ("b", 4, 0.75),
        ("c", 1, 0.5),
    ]
    rows = [
        make_detection(clip_id=clip, frame_id=frame, confidence=c)
        for clip, frame, c in samples
    ]
    result_df = rank_top_clips(table(spark, rows), places=2)
    assert sorted(collect_rows(result_df, "place", "clip_id", "frame_id")) == [
        (1, "b", 4),
        (2, "a", 5),
    ]


def test_heatmap_counts_box_centers_within_frame_bounds(spark):
    rows = [
        make_detection(**make_bbox(63, 0), confidence=0.25),
        make_detection(**make_bbox(0, 63), confidence=0.75, tier="near_misses"),
        make_detection(**make_bbox(64, 719), confidence=math.nan),
        make_detection(**make_bbox(1280, 10)),
        make_detection(**make_bbox(10, 10, width=0)),
    ]
    assert sorted(collect_rows(build_position_heatmap(table(spark, rows)))) == [
        ("person", 0, 0, 2, 1, 0.5),
        ("person", 1, 11, 1, 0, None),
    ]


def test_storage_usage_is_aggregated_by_session_and_kind(spark):
    objects = [
        make_raw_object("raw/yard/hits/a.klv", b"123", at(-1)),
        make_raw_object("raw/yard/hits/b.klv", b"12345"),
        make_raw_object("raw/yard/hits/a.ts", b"1234567", at(-2)),
        make_raw_object("raw/gate", b"1"),
        make_raw_object("staging/yard/hits/a.klv", b"1"),
    ]
    assert sorted(
        collect_rows(summarize_storage_usage(table(spark, objects, LISTING), NOON))
    ) == [
        ("gate", "other", 1, 1, 0, 0, NOON),
        ("yard", "clip", 2, 8, 1, 3, NOON),
        ("yard", "video", 1, 7, 1, 7, at(-2)),
    ]


def test_clip_ids_collide_only_across_tiers_on_same_day(spark):
    rows = [
        make_detection(),
        make_detection(),
        make_detection(tier="Hits"),
        make_detection(clip_id="c2"),
    ]
    rows.append(make_detection(clip_id="c2", tier="near_misses", timestamp=at(days=1)))
    expected = [("yard", "c1", NOON.date(), ["Hits", "hits"], [1, 2])]
    assert collect_rows(find_clip_id_collisions(table(spark, rows))) == expected


def test_heavy_hitters_report_exact_pair_and_total_counts(spark):
    rows = (
        [make_detection()] * 10
        + [make_detection(class_name="car")] * 5
        + [make_detection(class_name="x")] * 4
    )
    rows += [make_detection(session_id=f"quiet {n}") for n in range(31)]
    result_df = find_heavy_hitter_sessions(table(spark, rows), min_share=0.1)
    assert sorted(collect_rows(result_df)) == [
        ("yard", "car", 5, 50),
        ("yard", "person", 10, 50),
    ]


def test_classes_are_counted_per_tier(spark):
    rows = [
        make_detection(),
        make_detection(),
        make_detection(tier="near_misses"),
        make_detection(class_name="Person"),
    ]
    expected = [
        ("Person", "hits", 1),
        ("person", "hits", 2),
        ("person", "near_misses", 1),
    ]
    assert sorted(collect_rows(count_by_class_and_tier(table(spark, rows)))) == expected


def test_skip_backlog_records_old_clip_files_once(spark, ledger):
    upload_times = {"old.klv": at(-1), "old.ts": at(-1), "new.klv": NOON}
    objects = [
        make_raw_object(f"raw/yard/hits/{name}", b"", time)
        for name, time in upload_times.items()
    ]
    for now in (at(1), at(2)):
        skip_backlog(
            TableArea(table(spark, objects, RAW_OBJECTS)), ledger, NOON, now=now
        )
    assert collect_rows(ledger.entries()) == [("raw/yard/hits/old.klv", at(1))]
