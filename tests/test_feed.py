"""Tests for batch jobs over the unvalidated feed. The invalid records are synthetic."""

from datetime import date

import pytest

from framewell.jobs.feed import export_clips, normalize
from framewell.jobs.load import sync
from framewell.schema import DETECTIONS, EDGE_FEED
from tests.builders import make_feed_record, table, get_visible_file_mtimes
from tests.compare import assert_same_rows, collect_rows, read_parquet_rows


def test_normalizes_valid_records_and_quarantines_invalid_ones(spark, tmp_path):
    records = [
        make_feed_record(1, timestamp="2026-08-10T22:30:00-05:00", confidence=0.03125),
        make_feed_record(2, timestamp="22:30:00"),
        make_feed_record(3, frame_id=2**31),
    ]
    for _ in range(2):
        normalized_df = normalize(table(spark, records, EDGE_FEED), tmp_path)
    expected = [(1, date(2026, 8, 11), pytest.approx(0.0312))]
    assert collect_rows(normalized_df, "feed_id", "date", "confidence") == expected
    assert read_parquet_rows(tmp_path, "feed_id", "reason") == [
        (2, "bad_time"),
        (3, "frame_range"),
    ]


def test_empty_feed_preserves_schema(spark, tmp_path):
    normalized_df = normalize(table(spark, [], EDGE_FEED), tmp_path)
    assert normalized_df.drop("feed_id").schema.toNullable() == DETECTIONS
    assert not get_visible_file_mtimes(tmp_path)


def test_export_and_sync_round_trip(spark, tmp_path, catalog):
    names = ["yard", "_a b+%41[1]", "..", "x" * 255]
    records = [
        make_feed_record(n, session_id=name, clip_id=name)
        for n, name in enumerate(names)
    ]
    feed_df = table(spark, [*records, make_feed_record(9, bbox=None)], EDGE_FEED)
    export_clips(feed_df, tmp_path)
    sync(spark, tmp_path)
    expected = normalize(feed_df, tmp_path / "rejects").drop("feed_id").toArrow()
    assert_same_rows(catalog.read().toArrow(), expected)
    assert read_parquet_rows(tmp_path / "_quarantine/unencodable", "feed_id") == [(9,)]
