"""Tests for KeyedTable upserts, versioning and lookups."""

import pytest
from pyspark.sql.types import StructType

from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import Location
from tests.compare import collect_rows
from tests.faults import SimulatedCrash, stop

SCHEMA = StructType().add("name", "string").add("value", "long")


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(Location(spark, tmp_path), SCHEMA, ["name"], max_versions=3)


def upsert_rows(keyed_table, *rows, version=None):
    keyed_table.upsert(
        keyed_table.location.spark.createDataFrame(rows, SCHEMA), version
    )


def test_latest_version_replaces_all_rows_for_key(stored):
    upsert_rows(stored, ("a", 1), ("a", 2), ("b", 1), ("c", 1))
    upsert_rows(stored, ("a", 3), ("b", 2))
    upsert_rows(stored, ("b", 3), ("b", 3))
    assert sorted(collect_rows(stored.read())) == [
        ("a", 3),
        ("b", 3),
        ("b", 3),
        ("c", 1),
    ]
    upsert_rows(stored, ("c", 2))
    upsert_rows(stored, ("b", 4))
    assert sorted(collect_rows(stored.read())) == [("a", 3), ("b", 4), ("c", 2)]
    assert sorted(collect_rows(stored.read(before=2))) == [("a", 3), ("b", 2), ("c", 1)]


def test_full_compaction_is_deferred_until_deltas_reach_base_size(spark, stored):
    base_df = spark.range(5000).selectExpr("string(id) AS name", "id AS value")
    stored.upsert(base_df)
    for n in range(5):
        upsert_rows(stored, ("0", -n), (str(n + 1), -1))
    assert len(stored.location.glob("*-merged1-*")) == 2 and not stored.location.glob(
        "*-whole-*"
    )
    updated_rows = [("0", -4), *((str(n), -1) for n in range(1, 6))]
    assert sorted(collect_rows(stored.read())) == sorted(
        updated_rows + [(str(n), n) for n in range(6, 5000)]
    )
    assert stored.read(before=5).filter("value < 0").count() == 5

    upsert_rows(stored, ("7", -1))
    stored.upsert(base_df)
    assert len(stored.location.glob("*-whole-*")) == 1
    assert sorted(collect_rows(stored.read())) == sorted(collect_rows(base_df))


def test_versioned_upsert_is_atomic_and_idempotent(stored, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "write_text", stop)
        upsert_rows(stored, ("a", 1), version=0)
    assert stored.read().isEmpty()
    upsert_rows(stored, ("a", 2), version=0)
    upsert_rows(stored, ("a", 3), version=0)
    assert collect_rows(stored.read()) == [("a", 2)]


def test_upsert_raises_on_version_reset(stored):
    upsert_rows(stored, ("a", 1), version=1)
    with pytest.raises(ValueError, match="new location"):
        upsert_rows(stored, ("a", 2), version=0)


@pytest.mark.parametrize("others", [0, 2000])
def test_lookup_returns_latest_rows_for_requested_keys(spark, stored, others):
    upsert_rows(stored, ("a", 1), ("b", 1), ("c", 1))
    upsert_rows(stored, ("b", 2), ("d", 2))
    lookup_keys = [(name,) for name in ["a", "b", "b", None, *map(str, range(others))]]
    result_df = stored.read(keys=spark.createDataFrame(lookup_keys, "name string"))
    assert sorted(collect_rows(result_df)) == [("a", 1), ("b", 2)]


def test_overwrite_removes_existing_keys(spark, stored):
    upsert_rows(stored, ("a", 1))
    stored.overwrite(spark.createDataFrame([("b", 1)], SCHEMA))
    assert collect_rows(stored.read()) == [("b", 1)]
