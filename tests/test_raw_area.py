"""Tests for listing, reading and writing uploads in the raw area."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Row

from framewell.schema import LISTING, RAW_OBJECTS
from framewell.sources import task_files
from framewell.sources.raw_area import FolderArea, TableArea
from tests.builders import (
    make_arrow_table,
    make_raw_object,
    table,
    write_files,
    get_visible_file_mtimes,
)
from tests.compare import collect_rows, read_parquet_rows


def make_contents_df(spark, files):
    return spark.createDataFrame(list(files.items()), "key string, content binary")


def test_listing_includes_empty_hidden_and_special_character_files(spark, tmp_path):
    root = tmp_path / "a b%41"
    clip_files = {
        "raw/yard/hits/empty.klv": b"",
        "raw/_yard/.hits/_c.klv": b"1",
        "raw/a b+%20[é]/x:y/{c}*.klv": b"22",
    }
    other_files = {
        "raw/note": b"333",
        "raw/yard/hits/deeper/c.klv": b"",
        "raw/yard/hits/c.ts": b"4444",
    }
    write_files(root, {**clip_files, **other_files, "rawer/yard/hits/c.klv": b""})
    area = FolderArea(spark, root)
    expected_sizes = {
        key: len(content) for key, content in (clip_files | other_files).items()
    }
    assert (
        dict(collect_rows(area.listing("raw"), "key", "size_bytes")) == expected_sizes
    )
    assert dict(collect_rows(area.clip_files("raw"))) == clip_files


def test_inventory_replaces_directory_scan_and_tolerates_missing_files(spark, tmp_path):
    write_files(tmp_path, {"raw/a/b/listed.klv": b"1", "raw/a/b/newer.klv": b"2"})
    expected = {"raw/a/b/listed.klv": b"1", "raw/a/b/gone.klv": None}
    inventory_df = table(
        spark, [make_raw_object(key, b"1") for key in expected], LISTING
    )
    assert (
        dict(collect_rows(FolderArea(spark, tmp_path, inventory_df).clip_files("raw/")))
        == expected
    )


def test_store_prevents_path_traversal(spark, tmp_path):
    files = {"raw/../../out.klv": b"1", "raw/a/b/c/d.klv": b"2", "raw/a/b/c.klv": b"3"}
    area = FolderArea(spark, tmp_path / "root")
    area.store(make_contents_df(spark, files), "raw/")
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert dict(collect_rows(area.fetch(area.listing("raw/")))) == files


def test_store_is_idempotent_and_never_overwrites_uploads(spark, tmp_path):
    area = FolderArea(spark, tmp_path)
    key = "raw/a/b/c.klv"
    write_files(tmp_path, {key: b"1"})
    area.store(make_contents_df(spark, {key: b"1"}), "raw/")
    with pytest.raises(Py4JJavaError, match="other content"):
        area.store(make_contents_df(spark, {key: b"2"}), "raw/")
    assert (tmp_path / key).read_bytes() == b"1"


def test_store_quarantines_and_reports_only_invalid_or_conflicting_keys(
    spark, tmp_path
):
    valid_keys = [
        f"raw/a/b/{'x' * 251}.klv",
        "raw/a/b/tab\t.klv",
        "raw/a/b/deep/er.klv",
    ]
    reasons_by_key = {
        f"raw/a/b/{'x' * 252}.klv": "unnameable",
        "raw/a/b/\0.klv": "unnameable",
        "raw/a//c.klv": "unsafe_path",
        "raw/a/b/c.klv/d.klv": "unsafe_path",
        "raw/a/b/twice.klv": "shared_key",
    }
    rows = [
        (key, b"%d" % n)
        for n, key in enumerate([*valid_keys, *reasons_by_key, "raw/a/b/twice.klv"])
    ]
    area = FolderArea(spark, tmp_path)
    quarantined_df = area.store(
        spark.createDataFrame(rows, "key string, content binary"), "raw/"
    )
    assert dict(collect_rows(quarantined_df)) == reasons_by_key
    assert (
        dict(read_parquet_rows(tmp_path / "_quarantine/diverted", "key", "reason"))
        == reasons_by_key
    )
    assert sorted(get_visible_file_mtimes(tmp_path)) == sorted(valid_keys)
    assert sorted(collect_rows(area.fetch(area.listing("raw/")))) == sorted(rows)


def test_large_folder_listing_is_split_across_tasks(spark, tmp_path, monkeypatch):
    files = {f"raw/yard/hits/{n}{'/inner' * (n % 2)}.klv": b"x" * n for n in range(12)}
    write_files(tmp_path, files)
    folder_batches = [pa.record_batch({"key": ["raw/yard/hits"], "size_bytes": [None]})]
    (first_pass,) = task_files.open_folders(
        f"file:{tmp_path}", folder_batches, recursive=True, names_per_task=3
    )
    assert first_pass["size_bytes"].null_count == 9

    monkeypatch.setattr("framewell.sources.folder_tree.NAMES_PER_TASK", 3)
    listing_rows = collect_rows(
        FolderArea(spark, tmp_path).listing("raw"), "key", "size_bytes"
    )
    assert sorted(listing_rows) == sorted(
        (key, len(content)) for key, content in files.items()
    )


def test_read_files_returns_null_for_archived_file_but_raises_on_timeout(
    tmp_path, monkeypatch
):
    def read_with_error(error):
        def raise_error(filesystem, path):
            raise error

        monkeypatch.setattr(task_files, "_content", raise_error)
        return list(
            task_files.read_files(f"file:{tmp_path}", [pa.record_batch({"key": ["a"]})])
        )

    # Both errors are synthetic.
    (archived_batch,) = read_with_error(OSError("InvalidObjectState during GetObject"))
    assert archived_batch["content"].to_pylist() == [None]
    with pytest.raises(TimeoutError):
        read_with_error(TimeoutError("the request timed out"))


def test_retried_task_skips_already_moved_files(tmp_path):
    write_files(tmp_path, {"old/d/a": b"1", "old/d/b": b"2"})
    for keys in ("a", "ab"):
        rows = [Row(key=f"d/{key}") for key in keys]
        task_files.move_files(f"file:{tmp_path}/old", f"file:{tmp_path}/new", rows)
    assert sorted(get_visible_file_mtimes(tmp_path)) == ["new/d/a", "new/d/b"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [60, 2**20])
def test_table_fetch_does_not_read_unrequested_content(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "framewell.sources.raw_area.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    for file_index in range(3):
        objects = [
            make_raw_object(f"raw/a/b/{n}.klv", b"%d" % n * 99)
            for n in range(file_index, 9, 3)
        ]
        pq.write_table(
            make_arrow_table(objects, RAW_OBJECTS), tmp_path / f"{file_index}.parquet"
        )

    # Corrupt the middle file's content column so that any attempt to read it fails.
    column_chunk = pq.read_metadata(tmp_path / "1.parquet").row_group(0).column(3)
    with (tmp_path / "1.parquet").open("r+b") as corrupt_file:
        corrupt_file.seek(column_chunk.dictionary_page_offset)
        corrupt_file.write(b"\xff" * column_chunk.total_compressed_size)

    keys_df = spark.createDataFrame(
        [("raw/a/b/0.klv",), ("raw/a/b/8.klv",)], "key string"
    )
    fetched_df = TableArea(spark.read.parquet(str(tmp_path))).fetch(keys_df)
    assert sorted(collect_rows(fetched_df, "content")) == [(b"0" * 99,), (b"8" * 99,)]
    plan = fetched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange hashpartitioning"
        not in plan[plan.index("BroadcastHashJoin") :].split("==")[0]
    )
