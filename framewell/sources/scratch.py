"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results that are reused are materialized there as tables. Unlike cached blocks, they
survive executor loss, and their size on disk lets Spark decide whether they are small enough to
broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from framewell.session import is_local
from framewell.sources.location import Location

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _create_temp_folder(spark: SparkSession, scope: ExitStack | None) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Location(
        spark, checkpoint_dir or tempfile.gettempdir()
    ).make_temporary_folder("framewell", scope)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside the `with` block on exit.

    Long-running applications should wrap each run in this and consume its results inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty directory, deleted when `short_lived_scratch` or the application exits."""
    return _create_temp_folder(spark, _scope.get())


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield an empty directory, deleted on exit, for large tables that no result depends on."""
    with ExitStack() as scope:
        yield _create_temp_folder(spark, scope)


def _writer(df: DataFrame) -> DataFrameWriter:
    # Nothing reads the _SUCCESS marker here, so skip it to save a storage request.
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    return df.write.mode("append").options(**options)


def materialize(df: DataFrame, output_dir: Location | None = None) -> DataFrame:
    """Eagerly write a DataFrame to an empty directory and read it back, truncating its lineage."""
    table_dir = output_dir or create_scratch_folder(df.sparkSession)
    _writer(df).parquet(str(table_dir))
    return table_dir.read_parquet(df.schema)


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize a DataFrame in one pass and return the rows matching `condition` and the rest."""
    table_dir = create_scratch_folder(df.sparkSession)
    flagged_df = df.withColumn("condition", F.when(condition, "met").otherwise("unmet"))
    _writer(flagged_df).partitionBy("condition").parquet(str(table_dir))
    return (
        (table_dir / "condition=met").read_parquet(df.schema),
        (table_dir / "condition=unmet").read_parquet(df.schema),
    )


def materialize_likely_empty(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is usually empty, so the optimizer can detect when it is."""
    return materialize_split(df, F.lit(True))[0]
