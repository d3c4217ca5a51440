"""Tests for load jobs, using a local directory of synthetic uploads."""

import os
from datetime import date

import pytest

from framewell.jobs import load
from framewell.jobs.intake import MIN_FILE_BYTES, SLICE_BYTES
from framewell.jobs.retries import open_attempts_table, sync_with_retries
from framewell.sources.catalog import Catalog
from framewell.sources.ledger import DamagedLedgerError
from framewell.sources.raw_area import FolderArea
from tests.builders import NOON, at, packet, write_files, get_visible_file_mtimes
from tests.compare import collect_rows, read_parquet_rows
from tests.faults import SimulatedCrash, stop

MALFORMED_CONTENT = packet(clip_id="broken") + b"\x00"
NEXT_DAY = "2026-08-11T00:00:00Z"


class RawAreaSpy(FolderArea):
    """Records the keys fetched during the most recent run."""

    fetched = ()

    def listing(self, prefix):
        self.fetched = []
        return super().listing(prefix)

    def fetch(self, keys):
        self.fetched = sorted(key for (key,) in collect_rows(keys, "key"))
        return super().fetch(keys)


@pytest.fixture
def area(spark, tmp_path):
    return RawAreaSpy(spark, tmp_path)


def key(stem):
    return f"raw/yard/hits/{stem}.klv"


def get_file_statuses(result):
    return dict(collect_rows(result.files, "key", "status"))


def get_ledger_keys(ledger):
    return sorted(key for (key,) in collect_rows(ledger.entries(), "key"))


def get_catalog_frames(catalog):
    return sorted(collect_rows(catalog.read(), "clip_id", "frame_id"))


def test_sync_loads_valid_files_and_quarantines_malformed_files(
    spark, tmp_path, area, catalog, ledger
):
    clips = {key("a"): packet() * 2, key("b"): b"", key("c"): MALFORMED_CONTENT}
    write_files(
        tmp_path,
        {**clips, "raw/yard/hits/a.ts": b"video", "raw/yard/summary.json": b"{}"},
    )
    result = load.sync(spark, tmp_path, area=area)
    assert area.fetched == list(clips)
    assert get_file_statuses(result) == {
        key("a"): "loaded",
        key("b"): "empty",
        key("c"): "failed",
    }
    assert collect_rows(result.totals()) == [(2, 0, 1, 1)]
    assert get_catalog_frames(catalog) == [("c1", 3), ("c1", 3)]
    assert get_ledger_keys(ledger) == [key("a"), key("b")]

    mtimes = get_visible_file_mtimes(tmp_path / "catalog"), get_visible_file_mtimes(
        tmp_path / "catalog/_manifest"
    )
    assert [len(result.files_written), len(result.ledger_files_written)] == [
        *map(len, mtimes)
    ]

    rerun = load.sync(spark, tmp_path, area=area)
    assert area.fetched == [key("c")]
    assert not rerun.files_written and not rerun.ledger_files_written
    assert get_visible_file_mtimes(tmp_path / "catalog") == mtimes[0]
    quarantined = read_parquet_rows(
        tmp_path / "catalog/_quarantine/clip_files", "key", "fault"
    )
    assert quarantined == [(key("c"), "cut_header")]


def test_sync_skips_ingestion_when_no_files_are_pending(spark, tmp_path, monkeypatch):
    entry = f'{{"key": "{key("a")}"}}'.encode()
    write_files(tmp_path, {key("a"): packet(), "catalog/_manifest/1.jsonl": entry})
    monkeypatch.setattr(load, "take_in_slices", stop)
    result = load.sync(spark, tmp_path)
    assert collect_rows(result.totals()) == [(0, 1, 0, 0)]
    assert result.clip_days.isEmpty()


def test_dry_run_does_not_fetch_or_write_files(spark, tmp_path, area):
    entry = b'{"key": "raw/yard/hits/a.klv"}\nmade-up damage'
    write_files(
        tmp_path,
        {
            key("a"): b"",
            key("b"): MALFORMED_CONTENT,
            "catalog/_manifest/1.jsonl": entry,
        },
    )
    paths_before = sorted(tmp_path.rglob("*"))
    result = load.sync(spark, tmp_path, area=area, dry_run=True)
    assert get_file_statuses(result) == {key("a"): "already_done", key("b"): "pending"}
    assert not area.fetched
    assert sorted(tmp_path.rglob("*")) == paths_before
    with pytest.raises(DamagedLedgerError):
        load.sync(spark, tmp_path, strict_ledger=True)


def test_sync_is_noop_when_raw_area_is_missing(spark, tmp_path):
    assert collect_rows(load.sync(spark, tmp_path / "nowhere").totals()) == [
        (0, 0, 0, 0)
    ]
    assert not get_visible_file_mtimes(tmp_path)


def test_sync_supports_custom_prefixes_and_same_clip_id_across_tiers(spark, tmp_path):
    tiers = ["hits", "near_misses"]
    write_files(
        tmp_path,
        {key("a"): packet(), **{f"in/x/{tier}/a.klv": packet() for tier in tiers}},
    )
    load.sync(spark, tmp_path, "in/", "out/")
    df = Catalog(spark, tmp_path / "out").read()
    assert sorted(collect_rows(df, "session_id", "tier")) == [
        ("yard", tier) for tier in tiers
    ]
    assert not (tmp_path / "catalog").exists()


def test_sync_recovers_from_crash_before_ledger_write(spark, tmp_path, catalog, ledger):
    two_day_clip = packet(frame_id=1) + packet(frame_id=2, timestamp=NEXT_DAY)
    write_files(tmp_path, {key("a"): two_day_clip, key("b"): packet(frame_id=5)})
    with pytest.raises(SimulatedCrash):
        load.sync(spark, tmp_path, after_data=stop)
    assert (get_catalog_frames(catalog), get_ledger_keys(ledger)) == (
        [("c1", 2), ("c1", 5)],
        [],
    )
    load.sync(spark, tmp_path)
    assert (get_catalog_frames(catalog), get_ledger_keys(ledger)) == (
        [("c1", 2), ("c1", 5)],
        [key("a"), key("b")],
    )


@pytest.mark.parametrize("slice_bytes", [2 * MIN_FILE_BYTES, SLICE_BYTES])
def test_strict_sync_commits_files_before_first_malformed_file(
    spark, tmp_path, catalog, ledger, slice_bytes
):
    write_files(
        tmp_path,
        {key("a"): packet(), key("b"): MALFORMED_CONTENT, key("c"): packet(frame_id=9)},
    )
    for first_status in ("loaded", "already_done"):
        with pytest.raises(
            load.FaultyClipError, match=f"{key('b')}: cut_header"
        ) as exc_info:
            load.sync(spark, tmp_path, strict=True, slice_bytes=slice_bytes)
        expected = {key("a"): first_status, key("b"): "halted", key("c"): "waiting"}
        assert get_file_statuses(exc_info.value.result) == expected
        assert (get_catalog_frames(catalog), get_ledger_keys(ledger)) == (
            [("c1", 3)],
            [key("a")],
        )


def test_reloads_only_files_modified_since_last_load(spark, tmp_path, area, catalog):
    def upload_at(modified_at, stem, content):
        write_files(tmp_path, {key(stem): content})
        os.utime(tmp_path / key(stem), (modified_at.timestamp(),) * 2)

    upload_at(NOON, "a", packet() * 2)
    upload_at(NOON, "b", packet(clip_id="c2"))
    load.sync(spark, tmp_path, now=NOON)
    upload_at(at(1), "a", packet(frame_id=8))
    report = load.reload_changed(area, catalog, now=at(2))
    assert area.fetched == [key("a")]
    assert collect_rows(report, "status", "rows_stored", "rows_replaced") == [
        ("reloaded", 1, 2)
    ]
    assert get_catalog_frames(catalog) == [("c1", 8), ("c2", 3)]
    assert load.reload_changed(area, catalog).isEmpty()


def test_backfill_writes_only_requested_dates_without_updating_ledger(
    tmp_path, area, catalog, ledger
):
    day = date(2026, 8, 11)
    malformed_outside_range = packet(clip_id="c2", timestamp=NEXT_DAY) + packet(x1=None)
    write_files(tmp_path, {key("a"): packet() + packet(frame_id=4, timestamp=NEXT_DAY)})
    write_files(tmp_path, {key("b"): malformed_outside_range})
    for outcome in ("added", "replaced"):
        assert collect_rows(load.backfill(area, catalog, day, day), "outcome") == [
            (outcome,)
        ]
        assert (get_catalog_frames(catalog), get_ledger_keys(ledger)) == (
            [("c1", 4)],
            [],
        )
    with pytest.raises(ValueError, match="lies after"):
        load.backfill(area, catalog, day, NOON.date())


CONFLICTING_FILES = {
    key("a"): packet(frame_id=1) + packet(frame_id=2, timestamp=NEXT_DAY),
    key("b"): packet(clip_id="c2"),
    key("c"): MALFORMED_CONTENT,
    key("d"): packet(frame_id=4) * 2,
}


@pytest.mark.parametrize(("files_per_slice", "commits"), [(2, 2), (99, 1)])
def test_sync_results_are_independent_of_batch_size(
    spark, tmp_path, catalog, files_per_slice, commits
):
    write_files(tmp_path, CONFLICTING_FILES)
    changes = []
    batch_bytes = files_per_slice * MIN_FILE_BYTES
    result = load.sync(
        spark, tmp_path, slice_bytes=batch_bytes, after_data=changes.append
    )
    assert len(changes) == commits
    assert get_catalog_frames(catalog) == [("c1", 2), ("c1", 4), ("c1", 4), ("c2", 3)]
    assert sorted(collect_rows(result.files)) == [
        (key("a"), "loaded", None, 2, 1, 1),
        (key("b"), "loaded", None, 1, 1, 1),
        (key("c"), "failed", "cut_header", 0, 0, 0),
        (key("d"), "loaded", None, 2, 2, 1),
    ]
    assert sorted(result.files_written) == [
        str(catalog.data / file) for file in catalog.files()
    ]


def test_committed_batches_are_preserved_after_crash(spark, tmp_path, area, ledger):
    write_files(tmp_path, CONFLICTING_FILES)
    callbacks = iter([id, stop])
    with pytest.raises(SimulatedCrash):
        options = {
            "slice_bytes": 2 * MIN_FILE_BYTES,
            "after_data": lambda change: next(callbacks)(change),
        }
        load.sync(spark, tmp_path, **options)
    assert get_ledger_keys(ledger) == [key("a"), key("b")]
    load.sync(spark, tmp_path, area=area)
    assert area.fetched == [key("c"), key("d")]


def test_backfill_does_not_treat_its_earlier_batches_as_existing_rows(
    tmp_path, area, catalog
):
    write_files(tmp_path, CONFLICTING_FILES)
    clip_days = load.backfill(
        area, catalog, NOON.date(), NOON.date(), slice_bytes=2 * MIN_FILE_BYTES
    )
    assert sorted(collect_rows(clip_days, "outcome", "detections")) == [
        ("added", 1),
        ("added", 2),
    ]


def test_failed_files_are_retried_until_success_or_max_attempts(
    spark, tmp_path, area, catalog
):
    write_files(
        tmp_path, {key("mended"): MALFORMED_CONTENT, key("ruined"): MALFORMED_CONTENT}
    )
    for day in range(3):
        sync_with_retries(spark, tmp_path, max_attempts=2, area=area, now=at(days=day))
        write_files(tmp_path, {key("mended"): packet()})
    assert area.fetched == []
    assert sorted(collect_rows(open_attempts_table(catalog.location).read())) == [
        (key("mended"), "done", 2, NOON, at(days=1), None),
        (key("ruined"), "given_up", 2, NOON, at(days=1), "cut_header"),
    ]
