"""Tests for scratch storage in the shared checkpoint directory."""

import pytest

from framewell.session import run_concurrently
from framewell.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
    temporary_folder,
)


@pytest.fixture
def started_with(spark, monkeypatch):
    """Return a function that mocks static Spark configs, which cannot be changed at runtime."""
    overrides, original_get = {}, spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *args: overrides.get(name, original_get(name, *args)),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    return overrides.update


def test_scratch_scope_cleans_up_only_its_own_folders(spark, started_with, tmp_path):
    started_with({"spark.checkpoint.dir": str(tmp_path)})
    outer_df = materialize(spark.range(3))
    paths_before = list(tmp_path.iterdir())
    with short_lived_scratch():
        materialize(outer_df)
        run_concurrently(spark, lambda: materialize(outer_df))
        assert len(list(tmp_path.iterdir())) == 3
    assert list(tmp_path.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_temporary_folder_is_deleted_and_derived_results_remain_readable(spark):
    with temporary_folder(spark) as folder:
        result_df = materialize(materialize(spark.range(3), folder))
    assert not folder.exists()
    assert result_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, started_with):
    started_with({"spark.checkpoint.dir": None, "spark.master": "yarn"})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
