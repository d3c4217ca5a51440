"""Tests that queries avoid unnecessary scans and shuffles."""

import re

import pytest

from framewell.analytics import clips
from framewell.plans.registry import get_all_plans
from tests.builders import NOON, at, make_detection, table


@pytest.fixture
def plan_of(spark, awkward_snapshot, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain_plan(name):
        get_all_plans()[name](spark, awkward_snapshot).explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def test_time_filters_prune_date_partitions(spark, catalog, tmp_path):
    rows = [
        make_detection(tier="near_misses", timestamp=at(days=day)) for day in (-8, 0)
    ]
    catalog.append(table(spark, rows))

    # Corrupt the old partition's file so the query fails unless that partition is pruned.
    (old_file,) = tmp_path.glob("catalog/detections/date=2026-08-02/part-*")
    old_file.write_bytes(b"not Parquet")
    df = catalog.read()
    assert clips.find_recent_near_misses(df, now=NOON).count() == 1
    assert clips.find_near_misses_by_calendar_days(df, today=NOON.date()).count() == 1
    assert clips.find_clips(df, until=at(days=-9)).isEmpty()


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("near_miss_clips")
    assert re.search(r"PushedFilters.*EqualTo\(tier,near_misses\).*\(timestamp,", plan)
    assert "x1" not in plan


@pytest.mark.parametrize(
    "name", ["clip_discovery", "sync_dry_run", "load_reconciliation"]
)
def test_listings_do_not_read_content(plan_of, name):
    assert "content" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_detections", 0),
        ("track_gap_fill", 1),
        ("box_suppression", 1),
        ("track_motion", 2),
        ("track_reassociation", 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "clip_search_batch",
        "close_encounters",
        "overlapping_clips",
        "class_cooccurrence",
    ],
)
def test_plan_uses_equi_joins_without_broadcast(plan_of, name):
    assert not re.search("Cartesian|Broadcast", plan_of(name))
