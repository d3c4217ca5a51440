"""The detection catalog: plain Parquet partitioned by capture date.

    detections/date=YYYY-MM-DD/    data files, readable by any Parquet engine
    detections/_rewrites/          markers that notify streaming readers of superseded files
    _history/{change}/{attempt}/   a change's staged files and the archive of those it supersedes
    _pending/{change}              commit record of a change whose files are being moved into place

A change rewrites only the files that contain affected rows. It commits when its commit record, one
small file, appears in `_pending`, so no atomic directory rename is needed. `Catalog.read` sees all
of a change after that point and none of it before, and the next writer completes any interrupted
commit. Registered tables also switch atomically. A change writes each clip-day to a single file, so
even direct Parquet readers never see a partial clip-day. Superseded files are archived.

A catalog supports one writer at a time. There is no lock, but a writer that detects a concurrent
change to the same dates just before committing fails instead of duplicating their rows.
"""

import json
import logging
import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.schema import CLIP_KEY, CLIP_DAY_KEY, DETECTIONS
from framewell.session import estimated_bytes, empty_dataframe
from framewell.sources import folder_tree
from framewell.sources.location import VISIBLE_GLOB, Location, unique_name
from framewell.sources.named_table import refresh_tables

logger = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog/"
REWRITES_DIR = "_rewrites"

# Large date partitions are bucketed by clip into files of about this many rows (roughly 100 MB).
ROWS_PER_FILE = 4_000_000

# The keys of replaced clip-days are broadcast up to this in-memory size, and shuffled above it.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_CLIP_DAY = 96


class EmptyCatalogError(ValueError):
    """A catalog was opened for querying but contains no data files."""


class ConcurrentChangeError(RuntimeError):
    """Another writer modified the files that a change was based on. Retry the change."""


class _Archive(NamedTuple):
    """An archive directory and the relative paths of the superseded files in it."""

    folder: Location
    files: Sequence[str]


def _relative_data_path(path: str) -> str:
    return "/".join(path.split("/")[-2:])


@dataclass(frozen=True)
class Change:
    """The data files added and superseded by one or more writes."""

    spark: SparkSession
    files_written: Sequence[str] = ()
    superseded: Sequence[_Archive] = ()

    def superseded_rows(self) -> DataFrame:
        """Read the original rows of the files that this change superseded."""
        dfs = (
            folder.read_parquet(DETECTIONS, files) for folder, files in self.superseded
        )
        return reduce(
            DataFrame.unionByName, dfs, empty_dataframe(self.spark, DETECTIONS)
        )


def net_change(changes: Sequence[Change]) -> Change:
    """Merge consecutive changes, excluding files that one added and a later one superseded."""
    written = {
        _relative_data_path(path): path
        for change in changes
        for path in change.files_written
    }
    archives = [archive for change in changes for archive in change.superseded]
    superseded = {file for archive in archives for file in archive.files}
    return Change(
        changes[0].spark,
        [path for file, path in written.items() if file not in superseded],
        [
            _Archive(folder, sorted(files - written.keys()))
            for folder, files in archives
        ],
    )


class _CommitRecord(NamedTuple):
    """The attempt that staged a change, and the files that the change adds and supersedes."""

    attempt: str
    added: Sequence[str]
    superseded: Sequence[str]


def source_file_name() -> Column:
    """Return the percent-encoded name of each row's source file as `file_name`."""
    return F.col("_metadata.file_name").alias("file_name")


def data_file_path(day: date, file_name: str) -> str:
    """Build a path relative to the data directory from a date and a `source_file_name` value."""
    return f"date={day}/{unquote(file_name)}"


def _partition_dirs(files: Iterable[str]) -> set[str]:
    return {file.partition("/")[0] for file in files}


def sort_for_storage(df: DataFrame) -> DataFrame:
    """Sort each partition by date, clip and frame for better compression and aggregation."""
    return df.sortWithinPartitions("date", *CLIP_KEY, "frame_id")


def _count_large_partitions(df: DataFrame) -> dict[date, int]:
    """Return row counts for dates that need multiple files. Skips the scan for small inputs."""
    if estimated_bytes(df) <= 4 * ROWS_PER_FILE:
        return {}
    return dict(
        df.groupBy("date").count().filter(F.col("count") > ROWS_PER_FILE).collect()
    )


def _with_file_numbers(df: DataFrame, rows_per_date: Mapping[date, int]) -> DataFrame:
    """Assign each row a `file` bucket within its date. All rows of a clip-day share a bucket."""
    bucket_exprs = (
        F.when(
            F.col("date") == day,
            F.pmod(F.xxhash64(*CLIP_KEY), math.ceil(count / ROWS_PER_FILE)),
        )
        for day, count in rows_per_date.items()
        if count > ROWS_PER_FILE
    )
    return df.select(
        *DETECTIONS.names,
        F.coalesce(*bucket_exprs, F.lit(0)).cast("long").alias("file"),
    )


def _repartition_for_write(bucketed_df: DataFrame) -> DataFrame:
    return sort_for_storage(bucketed_df.repartition("date", "file").drop("file"))


class Catalog:
    """Reads and writes the catalog at a given location."""

    def __init__(self, spark: SparkSession, location: str | Location) -> None:
        self.spark = spark
        self.location = Location(spark, location)
        self.data = self.location / "detections"
        self._pending = self.location / "_pending"
        self._history = self.location / "_history"

    def read(self) -> DataFrame:
        """Read the rows committed so far. A catalog that does not exist yet has none.

        The files are chosen now. If a later change supersedes one before it is scanned, the scan
        fails rather than return a mix of old and new.
        """
        pending = self._pending.glob()
        df = self.data.read_parquet(DETECTIONS)
        for change_id in pending or self._pending.glob():
            record = self._record(change_id)
            existing_files = set(self.files())
            retained_files = sorted(existing_files.difference(record.superseded))
            staged_files = sorted(set(record.added) - existing_files)
            df = self.read_files(retained_files).unionByName(
                self._new_files(change_id, record.attempt).read_parquet(
                    DETECTIONS, staged_files
                )
            )
        return df

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or partition directories, relative to the data directory."""
        return self.data.read_parquet(DETECTIONS, paths)

    def files(self, partitions: Collection[str] = ("date=*",)) -> list[str]:
        """List data files in the given partitions (default: all) as `date=YYYY-MM-DD/{name}`."""
        return (
            self.data.glob(f"{{{','.join(partitions)}}}/{VISIBLE_GLOB}")
            if partitions
            else []
        )

    def file_sizes(self, dates: Collection[date] | None = None) -> DataFrame:
        """List `date`, `file_name` and `size_bytes` for `dates` (default: all). Opens no files."""
        if not self.has_data():
            return empty_dataframe(
                self.spark, "date date, file_name string, size_bytes bigint"
            )
        partitions = [""] if dates is None else [f"date={day}" for day in dates]
        paths = [(self.data / partition).pattern for partition in partitions]
        date_col = (
            F.regexp_extract("path", "/date=([^/]*)/[^/]*$", 1)
            .cast("date")
            .alias("date")
        )
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.select(
            date_col, source_file_name(), F.col("length").alias("size_bytes")
        )

    def dates(self) -> list[date]:
        """List the dates that have a partition directory."""
        return [
            date.fromisoformat(name.partition("=")[2])
            for name in self.data.glob("date=*")
        ]

    def has_data(self) -> bool:
        """Return whether any partition contains a data file."""
        return any(
            (self.data / partition).glob() for partition in self.data.glob("date=*")
        )

    def append(self, df: DataFrame, change_id: str | None = None) -> Change:
        """Append rows. Passing a `change_id` makes the append idempotent."""
        self.recover()
        if change_id is not None and (self._history / change_id).glob(
            "*/finished.json"
        ):
            return Change(self.spark)
        bucketed_df = _with_file_numbers(df, _count_large_partitions(df))
        return self._commit(_repartition_for_write(bucketed_df), change_id=change_id)

    def replace(self, df: DataFrame, clip_days: DataFrame | None = None) -> Change:
        """Replace all stored rows of the given clip-days with `df`, leaving others unchanged.

        `clip_days` defaults to those in `df`. The lookup scans only their date partitions and key
        columns. If none of them exists yet, this is a plain append. An optional `detections`
        column with the approximate new row count of each clip-day avoids having to count `df`.
        """
        self.recover()
        if clip_days is None:
            clip_days = df.groupBy(*CLIP_DAY_KEY).agg(F.count("*").alias("detections"))
        has_counts = "detections" in clip_days.columns
        key_bytes = F.sum(F.octet_length(F.concat(*CLIP_KEY)) + _BYTES_PER_CLIP_DAY)
        row_count = F.sum("detections" if has_counts else F.lit(0))
        date_totals = clip_days.groupBy("date").agg(key_bytes, row_count).collect()
        if not date_totals:
            return Change(self.spark)
        dates, key_sizes, row_counts = zip(*date_totals, strict=True)
        clip_days = clip_days.select(*CLIP_DAY_KEY)
        if sum(key_sizes) <= MAX_BROADCAST_BYTES:
            clip_days = F.broadcast(clip_days)

        partitions = [f"date={day}" for day in dates]
        existing_files = self.files(partitions)
        affected_files = self._files_holding(
            clip_days, sorted(_partition_dirs(existing_files))
        )
        rows_per_date = (
            dict(zip(dates, row_counts)) if has_counts else _count_large_partitions(df)
        )
        df = _with_file_numbers(df, rows_per_date)
        if affected_files:
            existing_df = self.read_files(affected_files).withColumn(
                "file", F.xxhash64(source_file_name())
            )
            df = df.unionByName(
                existing_df.join(clip_days, list(CLIP_DAY_KEY), "left_anti")
            )
        return self._commit(
            _repartition_for_write(df),
            affected_files,
            lambda: self.files(partitions) == existing_files,
        )

    def remove(self, clip_days: DataFrame) -> Change:
        """Delete all rows of the given clip-days from the catalog."""
        return self.replace(empty_dataframe(self.spark, DETECTIONS), clip_days)

    def swap_files(self, files: Sequence[str], df: DataFrame) -> Change:
        """Replace the given data files with `df`, writing one file per Spark partition and date."""
        return self._commit(
            df, files, lambda: set(files) <= set(self.files(_partition_dirs(files)))
        )

    def recover(self) -> None:
        """Complete any committed change left pending by an interrupted writer."""
        for change_id in self._pending.glob():
            logger.warning(
                "finishing the interrupted change %s of %s", change_id, self.location
            )
            self._finish(change_id, self._record(change_id), unique_name())

    def _new_files(self, change_id: str, attempt_id: str) -> Location:
        return self._history / change_id / attempt_id / "added"

    def _record(self, change_id: str) -> _CommitRecord:
        return _CommitRecord(**json.loads((self._pending / change_id).read_text()))

    def _files_holding(
        self, clip_days: DataFrame, partitions: Sequence[str]
    ) -> list[str]:
        if not partitions:
            return []
        existing_df = (
            self.read_files(partitions)
            .select(*CLIP_DAY_KEY, source_file_name())
            .distinct()
        )
        matched_df = existing_df.join(
            clip_days, list(CLIP_DAY_KEY), "left_semi"
        ).select("date", "file_name")
        return sorted(data_file_path(*row) for row in matched_df.distinct().collect())

    def _commit(
        self,
        df: DataFrame,
        superseded: Sequence[str] = (),
        precondition: Callable[[], bool] = lambda: True,
        change_id: str | None = None,
    ) -> Change:
        resolved_change_id = change_id or unique_name()
        attempt_id = unique_name()
        staging_dir = self._new_files(resolved_change_id, attempt_id)
        df.to(DETECTIONS).write.partitionBy("date").parquet(str(staging_dir))
        record = _CommitRecord(
            attempt_id, staging_dir.glob(f"date=*/{VISIBLE_GLOB}"), superseded
        )
        draft_file = self._history / resolved_change_id / attempt_id / "draft.json"
        draft_file.write_text(json.dumps(record._asdict()))

        if self._pending.make_folder().glob() or not precondition():
            raise ConcurrentChangeError(
                f"another writer has changed {self.location} meanwhile"
            )
        draft_file.move_to(self._pending / resolved_change_id)
        return self._finish(resolved_change_id, record, attempt_id)

    def _finish(self, change_id: str, record: _CommitRecord, attempt_id: str) -> Change:
        """Move a committed change's files into place, skipping moves that already completed.

        New files are published before old ones are archived, so even a reader that ignores
        `_pending` never misses a row.
        """
        attempt_dir = (self._history / change_id / attempt_id).make_folder()
        staging_dir = self._new_files(change_id, record.attempt)
        archive_dir = attempt_dir / "superseded"
        if not self.data.exists():
            staging_dir.move_to(self.data)
        existing_files = set(
            self.files(_partition_dirs([*record.added, *record.superseded]))
        )
        if record.superseded:
            self._mark_rewrite()
        if files_to_publish := [
            file for file in record.added if file not in existing_files
        ]:
            refresh_tables(self.data, hidden=record.added)
            folder_tree.move(staging_dir, files_to_publish, self.data)
        if files_to_archive := [
            file for file in record.superseded if file in existing_files
        ]:
            refresh_tables(self.data, hidden=record.superseded)
            folder_tree.move(self.data, files_to_archive, archive_dir)
        if record.superseded:
            self._mark_rewrite()
        refresh_tables(self.data)
        (self._pending / change_id).move_to(attempt_dir / "finished.json")

        file_counts = len(record.added), len(record.superseded)
        logger.info("%s gained %d data file(s) in place of %d", self.data, *file_counts)
        written = [str(self.data / file) for file in record.added]
        return Change(self.spark, written, [_Archive(archive_dir, record.superseded)])

    def _mark_rewrite(self) -> None:
        """Write a marker, before and after the moves, so a stream started mid-rewrite sees one."""
        (self.data / REWRITES_DIR / unique_name()).write_text("")


def open_catalog(spark: SparkSession, location: str | Location) -> DataFrame:
    """Read a catalog for querying. Raises if it has no data files, as the path is likely wrong."""
    catalog = Catalog(spark, location)
    df = catalog.read()
    if not catalog.has_data() and not df.inputFiles():
        raise EmptyCatalogError(
            f"the catalog at {catalog.location} holds no data files"
        )
    return df
