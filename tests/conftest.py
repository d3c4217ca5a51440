import os
from pathlib import Path

import pytest

from framewell.operators.skew import MAX_GROUP_ROWS_CONF
from framewell.session import configure, session_builder
from framewell.sources.catalog import Catalog
from framewell.sources.ledger import Ledger
from tests.awkward import write_edge_case_snapshot, write_snapshot

# Tests run thousands of tiny jobs, which are too short to benefit from the optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture
def set_conf(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_conf, monkeypatch):
    """Force large-scale code paths on small data: skew handling, many tasks and no broadcasts."""
    set_conf(MAX_GROUP_ROWS_CONF, 4)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 3)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("framewell.sources.catalog.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("framewell.sources.catalog.ROWS_PER_FILE", 200)
    monkeypatch.setattr("framewell.analytics.clips.MAX_CUT_MINUTES", 0)


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, tmp_path / "catalog")


@pytest.fixture
def ledger(spark, catalog):
    return Ledger(spark, catalog.location)


@pytest.fixture(scope="session")
def sample_snapshot():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))
