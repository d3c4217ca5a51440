"""Distributed list, read, write and move operations for many small files under one directory.

Spark's built-in file source keeps the whole listing on the driver, and skips empty files and names
that start with `_` or `.`. Here each file is a row whose `key` is its path relative to the root.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.schema import FILE_CONTENTS, LISTING
from framewell.session import fixed_task_count, empty_dataframe
from framewell.sources import task_files
from framewell.sources.location import Location
from framewell.sources.scratch import materialize_split

# Up to this many files, working on the driver is faster than launching a Spark job.
FEW_FILES = 256

# A task processes at most this many entries of a directory and defers the rest to other tasks.
NAMES_PER_TASK = 10_000


def repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition to a fixed task count, since each `key` is tiny but costs a storage request."""
    return df.repartition(fixed_task_count(df.sparkSession), "key")


def list_files(root: Location, prefix: str = "", levels: int = 0) -> DataFrame:
    """Eagerly list files under a prefix, distributing the top `levels` of directories to tasks."""

    def expand_dirs(entries_df: DataFrame, *, recursive: bool) -> DataFrame:
        options = {"recursive": recursive, "names_per_task": NAMES_PER_TASK}
        return entries_df.mapInArrow(
            partial(task_files.open_folders, str(root), **options), LISTING
        )

    pending_df = root.spark.range(1, numPartitions=1).select(
        F.lit(prefix).alias("key"),
        F.lit(None).cast("long").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("modified_at"),
    )
    for _ in range(levels):
        pending_df = repartition_for_io(expand_dirs(pending_df, recursive=False))
    listing_df = empty_dataframe(root.spark, LISTING)
    while True:
        files_df, remaining_df = materialize_split(
            expand_dirs(pending_df, recursive=True), F.isnotnull("size_bytes")
        )
        listing_df = listing_df.unionByName(files_df)
        pending_df = repartition_for_io(remaining_df)
        if remaining_df.isEmpty():
            return listing_df


def read(root: Location, keys: DataFrame) -> DataFrame:
    """Read the `content` of each `key`, or null if the file is missing or archived."""
    fetch = partial(task_files.read_files, str(root))
    return repartition_for_io(keys.select("key")).mapInArrow(fetch, FILE_CONTENTS)


def write(root: Location, files: DataFrame) -> None:
    """Write each `content` to its `key`. Fails if a file with different content exists there."""
    files.select("key", "content").foreachPartition(
        partial(task_files.write_files, str(root))
    )


def move(root: Location, keys: DataFrame | Sequence[str], target: Location) -> None:
    """Move files from `root` to `target`, preserving their relative paths."""
    if not isinstance(keys, DataFrame):
        if len(keys) <= FEW_FILES:
            root.move_files(keys, target)
            return
        keys = root.spark.createDataFrame(pa.table({"key": keys}))
    move_partition = partial(task_files.move_files, str(root), str(target))
    repartition_for_io(keys.select("key")).foreachPartition(move_partition)
