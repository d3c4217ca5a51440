"""Helpers for reading file streams and writing streams to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from framewell.session import fixed_task_count
from framewell.sources.catalog import REWRITES_DIR
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import VISIBLE_GLOB, Location
from framewell.sources.scratch import short_lived_scratch

# Without a watermark, state is never evicted, so the state store must be able to spill to disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores a new file whose modification time is a week older than the newest.
_UNLIMITED_FILE_AGE = "36500d"


class RunningJob(NamedTuple):
    """A running streaming query. `read()` returns its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


class RewrittenCatalogError(RuntimeError):
    """Files in a source catalog were rewritten, so the stream would double-count rows."""


def read_stream(
    spark: SparkSession,
    folder: str | Location,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in the subfolders of `folder`.

    This also works on a catalog's `detections` folder. Every new file is treated as new rows, so
    a job fails with `RewrittenCatalogError` after clip replacement, clip deletion or compaction.
    """
    folder = Location(spark, folder).make_folder()
    reader = spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, basePath=str(folder)
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.schema(schema).parquet(f"{folder.pattern}/{VISIBLE_GLOB}")


def _find_source_folders(stream_df: DataFrame) -> Iterator[Location]:
    """Yield the `read_stream` source folders found in a stream's logical plan."""
    leaves = stream_df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "StreamingRelation":
            base_path = leaf.dataSource().options().get("basePath")
            if base_path.isDefined():
                yield Location(stream_df.sparkSession, base_path.get())


def _check_no_rewrites(
    source_folders: list[Location], checkpoint_dir: Location
) -> None:
    """Raise if any source folder has been rewritten since the checkpoint was created."""
    expected_markers = [
        str(sum(len((folder / REWRITES_DIR).glob()) for folder in source_folders))
    ]
    baseline_dir = checkpoint_dir / "rewrites"
    if not baseline_dir.glob():
        (baseline_dir / expected_markers[0]).write_text("")
    elif baseline_dir.glob() != expected_markers:
        raise RewrittenCatalogError(
            f"{', '.join(map(str, source_folders))} has been rewritten; start the job in a new location"
        )


@contextmanager
def _override_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store and shuffle configs, which a query copies at startup."""
    overrides = {
        name: spark.conf.get(name, default)
        for name, default in _ROCKSDB_STATE_STORE_CONF.items()
    }
    overrides["spark.sql.shuffle.partitions"] = fixed_task_count(spark)
    with ExitStack() as stack:
        for name, value in overrides.items():
            original_value = spark.conf.get(name, None)
            if original_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, original_value)
            spark.conf.set(name, value)
        yield


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: Location,
    **trigger: bool | str,
) -> StreamingQuery:
    """Call `handle_batch` on each batch of new or updated rows, resuming from `checkpoint_dir`.

    `trigger` is passed to `DataStreamWriter.trigger`, e.g. `availableNow=True`.
    """
    source_folders = list(_find_source_folders(stream_df))
    _check_no_rewrites(source_folders, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _check_no_rewrites(source_folders, checkpoint_dir)
        with short_lived_scratch():
            handle_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint_dir))
        .foreachBatch(process_batch)
    )
    with _override_state_store_conf(stream_df.sparkSession):
        return (writer.trigger(**trigger) if trigger else writer).start()


def start_upsert_stream(
    aggregate_df: DataFrame,
    key: tuple[str, ...],
    location: str | Location,
    **trigger: bool | str,
) -> RunningJob:
    """Upsert the changed rows of a streaming aggregate into a stored table after each batch."""
    location = Location(aggregate_df.sparkSession, location)
    table = KeyedTable(location, aggregate_df.schema, key)
    query = start_stream(aggregate_df, table.upsert, location / "_progress", **trigger)
    return RunningJob(query, table.read)
