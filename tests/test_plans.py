"""Tests that each plan with a reference SQL query returns exactly the same rows as that query."""

import pytest

from framewell.plans.equivalents import get_equivalent_sql, list_plans_with_sql
from framewell.plans.registry import get_all_plans
from tests.compare import assert_same_rows, run_duckdb_query

SIZE_DEPENDENT_PLANS = [
    "box_suppression",
    "clip_search_batch",
    "close_encounters",
    "frame_clock_audit",
    "line_crossings",
    "orphan_cleanup",
    "packet_decode",
    "packet_export",
    "replace_clips",
    "sync_crash_replay",
    "track_class_switches",
    "track_gap_fill",
    "track_motion",
    "track_stitching",
]


def assert_plan_matches_reference(spark, snapshot, name):
    expected = run_duckdb_query(snapshot, get_equivalent_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(get_all_plans()[name](spark, snapshot).toArrow(), expected)


@pytest.mark.parametrize("name", list_plans_with_sql())
def test_plan_matches_sql_on_edge_cases(spark, awkward_snapshot, name):
    assert_plan_matches_reference(spark, awkward_snapshot, name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_plan_for_large_data_matches_sql(spark, awkward_snapshot, name):
    assert_plan_matches_reference(spark, awkward_snapshot, name)


def test_resumed_load_preserves_progress_and_matches_uninterrupted_load(
    spark, sample_snapshot
):
    files = (
        get_all_plans()["sync_resume_backlog"](spark, sample_snapshot)
        .toArrow()
        .sort_by("key")
    )
    runs = files["run_no"].to_pylist()
    assert runs == sorted(runs) and len(runs) // 2 <= runs.count(1) < len(runs)
    uninterrupted_sql = f"""
        SELECT key, 1::LONG AS marks, packets, rows_stored
        FROM ({get_equivalent_sql("sync_incremental")})
        WHERE status IN ('loaded', 'empty')
    """
    assert_same_rows(
        files.drop_columns("run_no"),
        run_duckdb_query(sample_snapshot, uninterrupted_sql),
    )


@pytest.mark.parametrize("name", get_all_plans())
def test_plan_handles_empty_tables(spark, empty_snapshot, name):
    result = get_all_plans()[name](spark, empty_snapshot).toArrow()
    if name in list_plans_with_sql():
        assert_same_rows(
            result, run_duckdb_query(empty_snapshot, get_equivalent_sql(name))
        )
    else:
        assert result.num_rows == 0
