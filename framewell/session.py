"""SparkSession configuration that the library depends on, and related helpers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps are displayed in UTC and stored as microseconds so Parquet statistics allow pruning.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# The JVM does not JIT-compile methods over 8000 bytes, so larger codegen stages run far slower.
_DEFAULT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# In local mode, launching a job to list a few hundred partitions costs more than the listing.
_LOCAL_DEFAULT_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}

# Static configs, which can only be set at startup. They avoid recompiling plans on repeated runs
# and capturing the Python call site of every column.
_STARTUP_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended startup config. Any other session also works."""
    return SparkSession.builder.appName("framewell").config(map=_STARTUP_CONF)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Every source calls this when it is opened.

    Timestamp settings are always applied. The others are applied only if not already set.
    """
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in (
        _DEFAULT_CONF | _LOCAL_DEFAULT_CONF if is_local(spark) else _DEFAULT_CONF
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def limit_python_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to about `max_bytes`, unless a limit is already set."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, max_bytes)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.conf.get("spark.master", "").partition("[")[0] == "local"


def fixed_task_count(spark: SparkSession) -> int:
    """Return the task count for work that adaptive execution cannot size, such as stream state."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def is_known_empty(rows: DataFrame) -> bool:
    """Return whether the optimizer can prove that `rows` is empty, without running a job."""
    max_rows = rows._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large if it has no statistics."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
