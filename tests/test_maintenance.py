"""Tests for catalog and summary table maintenance."""

import pytest

from framewell.analytics.clips import summarize_clips
from framewell.jobs.load import sync
from framewell.jobs.maintenance import (
    apply_rewrites,
    compact_catalog,
    remove_orphans,
    restore_clip_files,
)
from framewell.jobs.summary_table import SummaryTable
from framewell.plans import storage
from framewell.schema import DETECTIONS, REPROCESSED_DETECTIONS
from framewell.sources.raw_area import FolderArea
from tests.builders import (
    NOON,
    make_arrow_table,
    at,
    make_detection,
    table,
    write_files,
    get_visible_file_mtimes,
)
from tests.compare import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    read_parquet_rows,
)
from tests.faults import stopping_after


def test_removes_orphans_even_if_partition_becomes_empty(spark, catalog, tmp_path):
    orphans = [make_detection(clip_id="gone", timestamp=at(days=day)) for day in (0, 1)]
    catalog.append(
        table(spark, [make_detection(), make_detection(timestamp=at(days=2)), *orphans])
    )
    write_files(tmp_path, {"raw/yard/hits/c1.ts": b"", "raw/yard/hits/gone.klv": b""})
    area = FolderArea(spark, tmp_path)
    unaffected_file = catalog.files()[-1]
    assert remove_orphans(catalog, area).count() == 2
    assert collect_rows(catalog.read(), "clip_id") == [("c1",), ("c1",)]
    assert unaffected_file in catalog.files()
    assert remove_orphans(catalog, area).isEmpty()
    assert read_parquet_rows(tmp_path / "catalog/_removed", "clip_id") == [
        ("gone",),
        ("gone",),
    ]


def test_missing_clip_files_are_restored_and_reload_identically(
    spark, catalog, tmp_path
):
    restorable = [
        make_detection(confidence=0.1234, x2=1160.0234),
        make_detection(timestamp=at(0.000001, days=1)),
    ]
    unrestorable = [
        make_detection(clip_id="unfit"),
        make_detection(clip_id="unfit", track_id=-1),
    ]
    write_files(tmp_path, {"raw/yard/hits/present.klv": b""})
    df = table(
        spark,
        [*restorable, *restorable, *unrestorable, make_detection(clip_id="present")],
    )
    restored = restore_clip_files(df, FolderArea(spark, tmp_path), tmp_path)
    assert collect_rows(restored, "key", "packets") == [("raw/yard/hits/c1.klv", 4)]
    assert read_parquet_rows(tmp_path / "_quarantine/unrestorable", "clip_id") == [
        ("unfit",)
    ]
    sync(spark, tmp_path)
    assert_same_rows(
        catalog.read().toArrow(), make_arrow_table(restorable * 2, DETECTIONS)
    )


def test_compaction_recovers_from_crash_and_is_idempotent(spark, catalog, tmp_path):
    rows = [
        make_detection(),
        make_detection(),
        make_detection(frame_id=1),
        make_detection(timestamp=at(days=1)),
    ]
    for row in rows:
        catalog.append(table(spark, [row]))
    unaffected_file = catalog.files()[-1]
    assert not compact_catalog(catalog, target_bytes=100).files_written

    with stopping_after(3):
        compact_catalog(catalog)
    compact_catalog(catalog)
    assert catalog.files()[1:] == [unaffected_file]
    assert_same_rows(catalog.read().toArrow(), make_arrow_table(rows, DETECTIONS))

    mtimes_before = get_visible_file_mtimes(tmp_path)
    compact_catalog(catalog)
    assert get_visible_file_mtimes(tmp_path) == mtimes_before


def test_compaction_commits_date_partitions_in_batches(spark, catalog):
    rows = [make_detection(timestamp=at(days=day)) for day in range(3)]
    for _ in range(2):
        catalog.append(table(spark, rows))
    change = compact_catalog(catalog, dates_at_once=2)
    assert [len(archive.files) for archive in change.superseded] == [4, 2]
    assert len(change.files_written) == len(catalog.files()) == 3
    assert_same_rows(catalog.read().toArrow(), make_arrow_table(rows * 2, DETECTIONS))


def test_summary_refresh_upserts_only_reprocessed_clips(spark, catalog, tmp_path):
    rows = [
        make_detection(confidence=0.9),
        make_detection(timestamp=at(days=3)),
        make_detection(clip_id="c2"),
    ]
    catalog.append(table(spark, rows))
    summary = SummaryTable(catalog)
    summary.build()

    rewrites = [
        make_detection(class_name="van", redone_at=at(1)),
        make_detection(redone_at=NOON),
    ]
    reprocessed_df = table(spark, rewrites, REPROCESSED_DETECTIONS)
    apply_rewrites(catalog, reprocessed_df)
    for refresh_count in (1, 2):
        summary.refresh(reprocessed_df)
        assert_same_rows(
            summary.read().toArrow(), summarize_clips(catalog.read()).toArrow()
        )
        stored_rows = read_parquet_rows(tmp_path / "catalog/clip_summary", "clip_id")
        assert stored_rows == [("c1",)] * (1 + refresh_count) + [("c2",)]


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (
            storage.catalog_compaction,
            "sum(frame_id)::LONG AS frame_sum, 1::LONG AS files_after",
        ),
        (
            storage.catalog_partitioned_write,
            """'date=' || date AS folder, count(DISTINCT clip) FILTER (days > 1) AS split_clips,
            min(timestamp) AS first_at, max(timestamp) AS last_at, 1::LONG AS files""",
        ),
    ],
)
def test_small_catalog_has_one_file_per_date_partition(
    spark, awkward_snapshot, plan, columns
):
    expected = run_duckdb_query(
        awkward_snapshot,
        f"""
        WITH rows AS (SELECT *, [session_id, clip_id, tier] AS clip FROM detections),
             spans AS (SELECT clip, count(DISTINCT date) AS days FROM rows GROUP BY clip)
        SELECT date, count(*) AS detections, count(DISTINCT clip) AS clips, {columns}
        FROM rows JOIN spans USING (clip)
        GROUP BY date
        """,
    )
    actual = plan(spark, awkward_snapshot).select(expected.column_names)
    assert_same_rows(actual.toArrow(), expected)
