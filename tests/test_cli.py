"""End-to-end CLI tests, from ingesting synthetic uploads to querying the catalog."""

import pytest

from framewell.cli import main
from tests.builders import packet, write_files
from tests.compare import read_parquet_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_sync_and_query_end_to_end(run, tmp_path):
    write_files(
        tmp_path,
        {"raw/yard/near_misses/c1.klv": packet(), "raw/yard/hits/c1.klv": b"\x00"},
    )
    assert "pending: 2 clip file(s)" in run("sync", tmp_path, "--dry-run")
    assert "no data files" in run("clips", tmp_path, status=1)
    assert "raw/yard/hits/c1.klv: cut_header" in run(
        "sync", tmp_path, "--strict", status=1
    )
    assert "loaded: 1 clip file(s)" in run("sync", tmp_path)

    listing = run(
        "clips", tmp_path, "--tier", "near_misses", "--class", "car", "--days", 36500
    )
    assert listing.endswith("[car]  raw/yard/near_misses/c1.ts\n-- 1 clip(s)\n")
    assert run("clips", tmp_path, "--tier", "hits") == "-- 0 clip(s)\n"

    query = "SELECT tier FROM detections WHERE class_name = :name"
    run("sql", tmp_path, query, "--bind", "name=car", "--output", tmp_path / "answer")
    assert read_parquet_rows(tmp_path / "answer", "tier") == [("near_misses",)]


def test_maintenance_commands(run, tmp_path):
    write_files(
        tmp_path,
        {"raw/yard/hits/c1.klv": packet(), "raw/yard/hits/c2.klv": packet(x1=None)},
    )
    assert "missing_field" in run("validate", tmp_path)
    assert "added" in run("backfill", tmp_path, "2026-08-01", "2026-08-31")
    assert "c1.klv" not in run("reload", tmp_path)
    assert "date=2026-08-10" in run("describe", tmp_path)
    assert "in/yard/hits/c1.klv" in run("restore", tmp_path, "--raw-prefix", "in/")
    assert run("compact", tmp_path) == "0 data file(s) written\n"
    assert run("register", tmp_path, "yard") == "yard.detections\n"
    assert "does not exist" in run(
        "remove-orphans", tmp_path, "--raw-prefix", "typo/", status=1
    )
    assert "raw/yard/hits/c1.ts" in run("remove-orphans", tmp_path)


def test_sync_skips_uploads_ingested_by_follow(run, tmp_path):
    write_files(tmp_path, {"raw/yard/hits/c1.klv": packet()})
    run("follow", tmp_path, "--once")
    assert "already_done: 1 clip file(s)" in run("sync", tmp_path, "--dry-run")


def test_runs_plan_by_name(run, awkward_snapshot):
    assert "person" in run("plan", "class_counts", awkward_snapshot)
