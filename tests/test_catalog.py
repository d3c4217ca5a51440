"""Tests for writing, replacing and reading rows in the date-partitioned catalog."""

import shutil

import pytest

from framewell.schema import DETECTIONS
from framewell.sources.catalog import (
    Catalog,
    ConcurrentChangeError,
    EmptyCatalogError,
    open_catalog,
)
from framewell.sources.location import Location
from tests.builders import (
    make_arrow_table,
    at,
    make_detection,
    table,
    get_visible_file_mtimes,
)
from tests.compare import assert_same_rows, collect_rows, read_parquet_rows
from tests.faults import stop, stopping_after

TODAY = make_detection()
TOMORROW = make_detection(timestamp=at(days=1))
OTHER_CLIP_ROWS = [make_detection(clip_id="c2"), make_detection(tier="near_misses")]
REPROCESSED_ROWS = [
    make_detection(frame_id=7),
    make_detection(frame_id=8, timestamp=at(days=1)),
]


def assert_catalog_rows(catalog, expected_rows):
    assert_same_rows(
        catalog.read().toArrow(), make_arrow_table(expected_rows, DETECTIONS)
    )


def test_append_partitions_rows_by_date(spark, catalog, tmp_path):
    rows = [TODAY, TODAY, make_detection(timestamp=at(0.000001, days=1))]
    change = catalog.append(table(spark, rows))
    files = sorted(get_visible_file_mtimes(tmp_path / "catalog/detections"))
    assert [file.split("/")[0] for file in files] == [
        "date=2026-08-10",
        "date=2026-08-11",
    ]
    assert change.files_written == [
        f"file:{tmp_path}/catalog/detections/{file}" for file in files
    ]
    assert catalog.read().schema == DETECTIONS
    assert_catalog_rows(catalog, rows)


def test_open_catalog_raises_without_data_files(spark, catalog, tmp_path):
    with pytest.raises(EmptyCatalogError):
        open_catalog(spark, catalog.location)
    assert not catalog.append(table(spark, [])).files_written
    assert not get_visible_file_mtimes(tmp_path)
    with pytest.raises(EmptyCatalogError):
        open_catalog(spark, catalog.location)


def test_replace_preserves_other_clips_tiers_and_dates(spark, catalog, tmp_path):
    catalog.append(table(spark, [TODAY, TOMORROW, *OTHER_CLIP_ROWS]))
    other_partition = tmp_path / "catalog/detections/date=2026-08-11"
    mtimes_before = get_visible_file_mtimes(other_partition)
    for _ in range(2):
        catalog.replace(table(spark, REPROCESSED_ROWS[:1] * 2))
        assert_catalog_rows(
            catalog, [*REPROCESSED_ROWS[:1] * 2, TOMORROW, *OTHER_CLIP_ROWS]
        )
    assert get_visible_file_mtimes(other_partition) == mtimes_before


def test_replace_rewrites_only_affected_files(spark, catalog):
    catalog.append(table(spark, OTHER_CLIP_ROWS))
    (unaffected_file,) = catalog.files()
    catalog.replace(table(spark, [TODAY]))
    change = catalog.replace(table(spark, REPROCESSED_ROWS[:1]))
    assert unaffected_file in catalog.files()
    assert_same_rows(
        change.superseded_rows().toArrow(), make_arrow_table([TODAY], DETECTIONS)
    )


def test_replace_handles_external_files_with_special_characters_in_paths(
    spark, tmp_path
):
    folder = tmp_path / "a b[1]%20+é"
    catalog = Catalog(spark, folder)
    catalog.append(table(spark, [TODAY, *OTHER_CLIP_ROWS]))
    (file,) = folder.glob("detections/*/part-*")
    file.rename(file.with_name("yard 50%41+{é}_c1-0.parquet"))
    catalog.replace(table(spark, REPROCESSED_ROWS))
    assert_catalog_rows(catalog, [*REPROCESSED_ROWS, *OTHER_CLIP_ROWS])


def test_write_conflict_raises_instead_of_duplicating_rows(spark, catalog, monkeypatch):
    original_commit = catalog._commit

    def commit_after_concurrent_write(*args):
        Catalog(spark, catalog.location).replace(table(spark, REPROCESSED_ROWS))
        return original_commit(*args)

    monkeypatch.setattr(catalog, "_commit", commit_after_concurrent_write)
    with pytest.raises(ConcurrentChangeError):
        catalog.replace(table(spark, [TODAY]))
    with pytest.raises(ConcurrentChangeError):
        catalog.swap_files(catalog.files(), table(spark, REPROCESSED_ROWS))
    assert_catalog_rows(catalog, REPROCESSED_ROWS)


def test_replace_handles_extreme_dates(spark, catalog):
    rows = [
        make_detection(timestamp=at().replace(year=year))
        for year in (1, 1500, 1969, 9999)
    ]
    for _ in range(2):
        catalog.replace(table(spark, rows))
    assert_catalog_rows(catalog, rows)


def test_named_change_is_idempotent(spark, catalog):
    with stopping_after(0):
        catalog.append(table(spark, [TODAY]), "batch-1")
    with stopping_after(1):
        catalog.append(table(spark, [TODAY]), "batch-1")
    for name in ("batch-1", "batch-1", "batch-2"):
        catalog.append(table(spark, [TODAY]), name)
    assert_catalog_rows(catalog, [TODAY, TODAY])


@pytest.mark.parametrize("renames", range(6))
def test_interrupted_change_is_atomic(spark, catalog, tmp_path, renames):
    old_rows = [TODAY, TOMORROW, *OTHER_CLIP_ROWS]
    new_rows = [*REPROCESSED_ROWS, *OTHER_CLIP_ROWS]
    catalog.append(table(spark, old_rows))
    with stopping_after(renames):
        catalog.replace(table(spark, REPROCESSED_ROWS))
    assert_catalog_rows(catalog, new_rows if renames else old_rows)
    assert ("c2",) in read_parquet_rows(tmp_path / "catalog/detections", "clip_id")

    catalog.replace(table(spark, REPROCESSED_ROWS))
    assert_catalog_rows(catalog, new_rows)
    assert len(read_parquet_rows(tmp_path / "catalog/detections", "clip_id")) == len(
        new_rows
    )


def test_recovers_from_rename_interrupted_between_copy_and_delete(
    spark, catalog, tmp_path
):
    catalog.append(table(spark, [TODAY, *OTHER_CLIP_ROWS]))
    with stopping_after(1):
        catalog.replace(table(spark, REPROCESSED_ROWS))
    data_dir, (added_dir,) = tmp_path / "catalog/detections", tmp_path.glob(
        "catalog/_history/*/*/added"
    )
    shutil.copytree(data_dir, added_dir.with_name("superseded"))
    shutil.copytree(added_dir, data_dir, dirs_exist_ok=True)
    assert_catalog_rows(catalog, [*REPROCESSED_ROWS, *OTHER_CLIP_ROWS])
    catalog.recover()
    assert_catalog_rows(catalog, [*REPROCESSED_ROWS, *OTHER_CLIP_ROWS])


@pytest.mark.usefixtures("as_if_large")
def test_large_partition_spans_files_without_splitting_clip_days(
    spark, catalog, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    rows = [make_detection(clip_id=f"c{n % 30}", frame_id=n) for n in range(1200)]
    catalog.append(table(spark, rows).coalesce(3))
    catalog.replace(table(spark, rows[::2]).coalesce(3))
    assert_catalog_rows(catalog, rows)
    clip_file_pairs = set(
        collect_rows(catalog.read(), "clip_id", "_metadata.file_name")
    )
    assert len(clip_file_pairs) == 30 and len({file for _, file in clip_file_pairs}) > 1


def test_large_change_moves_files_on_executors(spark, catalog, monkeypatch):
    catalog.append(table(spark, [TODAY, TOMORROW, *OTHER_CLIP_ROWS]))
    monkeypatch.setattr("framewell.sources.folder_tree.FEW_FILES", 0)
    monkeypatch.setattr(Location, "move_files", stop)
    change = catalog.replace(table(spark, REPROCESSED_ROWS))
    assert_catalog_rows(catalog, [*REPROCESSED_ROWS, *OTHER_CLIP_ROWS])
    assert change.superseded_rows().count() == 4
