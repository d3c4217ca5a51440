"""Tests for ledger reads, appends and compaction. The corrupt lines are synthetic."""

import json

import pytest

from framewell.sources.ledger import DamagedLedgerError, Ledger
from tests.builders import NOON, at, write_files, get_visible_file_mtimes
from tests.compare import collect_rows, read_parquet_rows
from tests.faults import stopping_after


@pytest.fixture(params=["few files", "many files"])
def any_size(request, monkeypatch):
    if request.param == "many files":
        monkeypatch.setattr("framewell.sources.folder_tree.FEW_FILES", 0)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "catalog/_manifest"


def keys(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "key string")


def test_missing_ledger_is_empty_and_empty_append_writes_nothing(
    spark, ledger, tmp_path
):
    assert ledger.append(keys(spark)) == []
    assert ledger.keys().isEmpty()
    assert not list(tmp_path.iterdir())


def test_append_writes_immutable_jsonl_files(spark, ledger, folder):
    special_key = 'é "a"\n'
    ledger.append(keys(spark, special_key), NOON)
    mtimes_before = get_visible_file_mtimes(folder)
    (line,) = (folder / next(iter(mtimes_before))).read_text().splitlines()
    assert json.loads(line) == {
        "key": special_key,
        "processed_at": "2026-08-10T12:00:00.000000+00:00",
    }

    ledger.append(keys(spark, special_key, "b"), at(1))
    assert mtimes_before.items() < get_visible_file_mtimes(folder).items()
    assert sorted(collect_rows(ledger.marks())) == [
        ("b", 1, at(1), at(1)),
        (special_key, 2, NOON, at(1)),
    ]


@pytest.mark.usefixtures("any_size")
def test_corrupt_lines_are_skipped_by_default_and_raise_in_strict_mode(ledger, folder):
    write_files(
        folder,
        {"1.jsonl": b'{"key": "a"}\r\n \t\n\n{"key": 7}\n{"key": "b"} x\n{"key": "c'},
    )
    assert collect_rows(ledger.entries()) == [("a", None)]
    assert ledger.damaged_lines().count() == 3
    with pytest.raises(DamagedLedgerError, match="1.jsonl"):
        ledger.entries(strict=True)


@pytest.mark.usefixtures("any_size")
def test_compaction_deduplicates_keys_and_quarantines_corrupt_lines(
    spark, ledger, folder
):
    ledger.append(keys(spark, "a", "b"), NOON)
    ledger.append(keys(spark, "a"), at(0.000001))
    write_files(folder, {"by hand.jsonl": b'{"key": "c", "note": 1}\noops'})
    for _ in range(2):
        ledger.compact()
        assert sorted(collect_rows(ledger.entries())) == [
            ("a", at(0.000001)),
            ("b", NOON),
            ("c", None),
        ]
        assert len(get_visible_file_mtimes(folder)) == 1
    assert read_parquet_rows(
        folder.with_name("_quarantine") / "ledger_lines", "line"
    ) == [("oops",)]


@pytest.mark.usefixtures("any_size")
def test_compaction_preserves_concurrent_appends(spark, ledger, folder, monkeypatch):
    ledger.append(keys(spark, "a"), NOON)
    original_write = Ledger._write

    def write_after_concurrent_append(self, entries):
        write_files(folder, {"meanwhile.jsonl": b'{"key": "b"}'})
        return original_write(self, entries)

    monkeypatch.setattr(Ledger, "_write", write_after_concurrent_append)
    ledger.compact()
    assert sorted(collect_rows(ledger.entries(), "key")) == [("a",), ("b",)]


@pytest.mark.parametrize("renames", range(3))
def test_interrupted_compaction_preserves_all_keys(ledger, folder, renames):
    write_files(folder, {"1.jsonl": b'{"key": "a"}', "2.jsonl": b'{"key": "b"}'})
    with stopping_after(renames):
        ledger.compact()
    assert sorted(collect_rows(ledger.keys(), "key")) == [("a",), ("b",)]


@pytest.mark.usefixtures("as_if_large")
def test_interrupted_append_records_prefix_of_sorted_keys(spark, ledger):
    with stopping_after(2):
        ledger.append(keys(spark, *"fbdaec"))
    recorded_keys = "".join(
        sorted(key for (key,) in collect_rows(ledger.keys(), "key"))
    )
    assert recorded_keys and "abcde".startswith(recorded_keys)


@pytest.mark.usefixtures("any_size")
def test_boms_hidden_files_and_special_filenames_are_handled_consistently(
    ledger, folder
):
    bom_content = '\ufeff{"key": "a"}\n\ufeff{"key": "b"}\r'.encode()
    write_files(
        folder,
        {"50% +é": bom_content, "sub/2": b'{"key": "c"}', "_note": b"x", "empty": b""},
    )
    assert sorted(collect_rows(ledger.keys())) == [("a",), ("c",)]
    assert collect_rows(ledger.damaged_lines()) == [("50% +é", '\ufeff{"key": "b"}')]


def test_read_with_quarantine_parses_ledger_once(ledger, folder):
    write_files(folder, {"1.jsonl": b'{"key": "a"}\noops'})
    keys_df = ledger.keys(quarantine=True)
    write_files(folder, {"1.jsonl": b""})
    assert collect_rows(keys_df) == [("a",)]
    assert read_parquet_rows(
        folder.with_name("_quarantine") / "ledger_lines", "line"
    ) == [("oops",)]
