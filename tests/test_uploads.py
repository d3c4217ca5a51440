"""Tests for raw area and load status reports, using hand-computed results."""

from framewell.analytics import uploads
from framewell.schema import LISTING
from tests.builders import NOON, at, make_detection, make_raw_object, table
from tests.compare import collect_rows

MIDNIGHT = at(12 * 3600)


def key(stem, extension=".klv"):
    return f"raw/yard/hits/{stem}{extension}"


def listing(spark, **sizes):
    return table(
        spark,
        [make_raw_object(key(stem), bytes(sizes[stem])) for stem in sizes],
        LISTING,
    )


def entries(spark, **load_times):
    rows = [
        (key(stem), processed_at)
        for stem in load_times
        for processed_at in load_times[stem]
    ]
    return spark.createDataFrame(rows, "key string, processed_at timestamp")


def test_file_loaded_at_midnight_counts_in_previous_day_backlog(spark):
    listing_df = listing(spark, quick=1, at_midnight=2, never=4, untimed=8)
    ledger_df = entries(spark, quick=[at(1)], at_midnight=[MIDNIGHT], untimed=[None])
    backlog_df = uploads.compute_load_backlog(
        listing_df, ledger_df, at(days=-1).date(), at(days=1).date()
    )
    daily_df = backlog_df.orderBy("date").drop("date")
    assert collect_rows(daily_df) == [(0, 0, None), (2, 6, NOON), (1, 4, NOON)]


def test_load_latency_uses_first_load_at_or_after_upload(spark):
    listing_df = listing(spark, a=1, b=1, c=1, stale=1)
    ledger_df = entries(
        spark, a=[NOON], b=[at(-5), at(2.5), at(9)], c=[at(7)], stale=[at(-1), None]
    )
    assert collect_rows(uploads.compute_load_latency(listing_df, ledger_df)) == [
        (NOON.date(), 4, 3, 2.5, 7, 7)
    ]


def test_reconcile_classifies_mismatches_between_files_ledger_and_catalog(spark):
    listing_df = listing(spark, unrecorded=1, pending=1, rows_missing=1, ok=0)
    ledger_df = entries(spark, source_gone=[NOON], rows_missing=[NOON], ok=[NOON, None])
    findings_df = uploads.reconcile(
        listing_df, ledger_df, table(spark, [make_detection(clip_id="unrecorded")])
    )
    finding_names = ["ok", "pending", "rows_missing", "source_gone", "unrecorded"]
    assert sorted(collect_rows(findings_df, "key", "finding")) == [
        (key(name), name) for name in finding_names
    ]


def test_clip_and_video_pairing_requires_exact_stem_match(spark):
    keys = [key("a"), key("a", ".ts"), key("b"), key("b", ".TS"), key("B", ".ts")]
    unpaired_df = uploads.find_unpaired_objects(
        table(spark, [make_raw_object(k, b"") for k in keys], LISTING)
    )
    expected = [("clip_file", key("B")), ("video", key("b", ".ts"))]
    assert sorted(collect_rows(unpaired_df, "missing", "expected_key")) == expected
