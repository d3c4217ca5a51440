"""Tests for registering and querying the catalog as a named external table."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from framewell.schema import DETECTIONS
from framewell.sources.location import Location
from framewell.sources.named_table import (
    column_definitions,
    drop_table,
    register_table,
    set_clock,
)
from tests.builders import NOON, at, make_detection, table, get_visible_file_mtimes
from tests.compare import collect_rows
from tests.faults import stopping_after


def make_detections_for_days(spark, *days):
    return table(
        spark,
        [make_detection(timestamp=at(days=day), frame_id=day + 10) for day in days],
    )


def test_table_matches_schema_and_drop_preserves_files(spark, catalog, tmp_path):
    catalog.append(make_detections_for_days(spark, 0))
    mtimes_before = get_visible_file_mtimes(tmp_path)
    for _ in range(2):
        name = register_table(spark, catalog.data, "kept", today=NOON.date())
    assert spark.table(name).schema == DETECTIONS
    assert spark.catalog.getTable(f"{name}_files").tableType == "EXTERNAL"
    assert [
        c.name for c in spark.catalog.listColumns(f"{name}_files") if c.isPartition
    ] == ["date"]
    drop_table(spark, "kept")
    assert not spark.catalog.tableExists(name) and not spark.catalog.tableExists(
        f"{name}_files"
    )
    assert get_visible_file_mtimes(tmp_path) == mtimes_before
    catalog.append(make_detections_for_days(spark, 1))


def test_appends_within_date_range_are_visible_without_refresh(spark, catalog):
    name = register_table(
        spark, catalog.data, "grown", "d", NOON.date(), today=at(days=1).date()
    )

    def query_frame_ids():
        return sorted(
            row.frame_id for row in spark.sql(f"SELECT * FROM {name}").collect()
        )

    assert query_frame_ids() == []
    catalog.append(make_detections_for_days(spark, -1, 0))
    assert query_frame_ids() == [10]
    catalog.append(make_detections_for_days(spark, 0, 1, 2))
    assert query_frame_ids() == [10, 10, 11]


def test_future_partition_becomes_visible_on_its_date(spark, catalog, tmp_path):
    catalog.append(make_detections_for_days(spark, 0, 1, 2))
    name = register_table(spark, catalog.data, "ahead")

    # Corrupt the last partition's file so the query fails unless that partition is pruned.
    next(tmp_path.glob("catalog/detections/date=2026-08-12/part-*")).write_bytes(
        b"not Parquet"
    )
    for now, expected_count in [(at(12 * 3600 - 1), 1), (at(12 * 3600), 2)]:
        set_clock(spark, name, now)
        assert spark.table(name).count() == expected_count


def test_end_date_defaults_to_current_date(spark, catalog):
    catalog.append(
        table(
            spark,
            [make_detection(timestamp=NOON.replace(year=y)) for y in (2020, 2999)],
        )
    )
    df = spark.table(register_table(spark, catalog.data, "present"))
    assert [day.year for (day,) in collect_rows(df, "date")] == [2020]


def clips(version, *names):
    timestamps = [at(days=day) for day in (0, 1)]
    return [
        make_detection(clip_id=name, timestamp=t, frame_id=version)
        for name in names
        for t in timestamps
    ]


def count_clip_versions(spark, name):
    return Counter(collect_rows(spark.table(name), "clip_id", "frame_id"))


OLD_VERSION_COUNTS = Counter({("a", 1): 2, ("b", 1): 2, ("c", 1): 2})
NEW_VERSION_COUNTS = Counter({("a", 2): 2, ("b", 1): 2, ("c", 2): 2, ("d", 2): 2})


def test_replace_is_atomic_across_file_renames(spark, catalog, tmp_path, monkeypatch):
    for clip_ids in ("ab", "c"):
        catalog.append(table(spark, clips(1, *clip_ids)))
    part_file = next(tmp_path.glob("catalog/detections/*/part-*"))
    part_file.rename(part_file.with_name("it's 50%41+é.parquet"))
    name = register_table(spark, catalog.data, "switched", today=at(days=1).date())
    states = []
    original_move_to = Location.move_to

    def move_and_record_state(source, target):
        original_move_to(source, target)
        states.append(count_clip_versions(spark, name))

    monkeypatch.setattr("framewell.sources.location._REQUESTS_AT_ONCE", 1)
    monkeypatch.setattr(Location, "move_to", move_and_record_state)
    catalog.replace(table(spark, clips(2, *"acd")))
    commit_index = states.index(NEW_VERSION_COUNTS)
    assert len(states) >= 8 and states == [OLD_VERSION_COUNTS] * commit_index + [
        NEW_VERSION_COUNTS
    ] * (len(states) - commit_index)


@pytest.mark.parametrize(
    ("renames", "expected"), [(2, OLD_VERSION_COUNTS), (4, NEW_VERSION_COUNTS)]
)
def test_interrupted_replace_is_atomic_and_recoverable(
    spark, catalog, renames, expected
):
    catalog.append(table(spark, clips(1, *"abc")))
    name = register_table(
        spark, catalog.data, f"stopped_{renames}", today=at(days=1).date()
    )
    with stopping_after(renames):
        catalog.replace(table(spark, clips(2, *"acd")))
    assert count_clip_versions(spark, name) == expected
    catalog.recover()
    assert count_clip_versions(spark, name) == NEW_VERSION_COUNTS


def test_quotes_are_allowed_in_locations_but_not_identifiers(spark, tmp_path):
    assert spark.table(register_table(spark, tmp_path / "it's", "quoted")).isEmpty()
    with pytest.raises(ValueError, match="letters"):
        register_table(spark, tmp_path, "a`b")


def test_rejects_non_portable_column_types():
    with pytest.raises(ValueError, match="double"):
        column_definitions(StructType().add("speed", "double"))
