"""The raw area: the landing zone where cameras upload clip files and videos.

Jobs list keys and select the files they need before fetching any content. `FolderArea` is backed by
a directory tree, and `TableArea` by a table with one row per object, such as a snapshot table.
"""

import logging
import math
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewell.functions.keys import normalize_prefix, is_clip_key, is_video_key
from framewell.schema import FILE_CONTENTS, LISTING, RAW_OBJECTS
from framewell.session import empty_dataframe, run_concurrently
from framewell.sources import folder_tree
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import Location
from framewell.sources.quarantine import quarantine_rows
from framewell.sources.scratch import materialize_likely_empty

logger = logging.getLogger(__name__)

# Keys to fetch from a table are broadcast in chunks of up to this in-memory size.
MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_KEY = 48


class _PathConstraints(NamedTuple):
    """A storage backend's maximum segment and path lengths in bytes, and forbidden characters."""

    segment_bytes: int
    path_bytes: int
    forbidden: str


_FILE_SYSTEM_CONSTRAINTS = {
    "file": _PathConstraints(255, 4000, r"\x00"),
    "hdfs": _PathConstraints(255, 8000, r"[\x00:]"),
}
_OBJECT_STORE_CONSTRAINTS = _PathConstraints(1024, 1024, r"[\x00\r\n]")


def _filter_by_prefix(objects_df: DataFrame, prefix: str) -> DataFrame:
    return objects_df.filter(F.col("key").startswith(normalize_prefix(prefix))).select(
        *LISTING.names
    )


def _invalid_path_reason(root: Location, prefix: str) -> Column:
    """Return the reason a row's `key` is not a valid file path under `root`, or null if valid."""
    key = F.col("key")
    segments = F.split(key, "/")
    upload_path = F.substring_index(key, "/", normalize_prefix(prefix).count("/") + 3)
    is_unsafe = (
        ~key.startswith(normalize_prefix(prefix))
        | F.exists(segments, lambda segment: segment.isin("", ".", ".."))
        | (upload_path != key)
        & (is_clip_key(upload_path, prefix) | is_video_key(upload_path, prefix))
    )
    constraints = _FILE_SYSTEM_CONSTRAINTS.get(
        str(root).partition(":")[0], _OBJECT_STORE_CONSTRAINTS
    )
    violates_constraints = (
        F.exists(
            segments,
            lambda segment: F.octet_length(segment) > constraints.segment_bytes,
        )
        | (F.octet_length(key) + len(str(root).encode()) > constraints.path_bytes)
        | key.rlike(constraints.forbidden)
    )
    return (
        F.when(F.count("*").over(Window.partitionBy("key")) > 1, "shared_key")
        .when(is_unsafe, "unsafe_path")
        .when(violates_constraints, "unnameable")
    )


class RawArea(Protocol):
    """Interface for listing and reading uploaded objects."""

    def listing(self, prefix: str) -> DataFrame:
        """List `key`, `size_bytes` and `modified_at` for the objects currently under a prefix."""

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return `key` and `content` for the given listed keys. Unavailable content is null."""

    def clip_files(self, prefix: str) -> DataFrame:
        """Return `key` and `content` for all clip files under a prefix."""


class TableArea:
    """A raw area backed by a table of `key`, `size_bytes`, `modified_at` and `content`."""

    def __init__(self, objects_df: DataFrame) -> None:
        self._objects = objects_df

    def listing(self, prefix: str) -> DataFrame:
        """List the objects under a prefix without reading the `content` column."""
        return _filter_by_prefix(self._objects, prefix)

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return `key` and `content` for the given keys.

        A key-only scan finds the data files containing the keys. Only those files are read again,
        with the key range pushed down, and a broadcast semi join drops the other rows.
        """
        key, keys_df = F.col("key"), keys_df.select("key")
        source_file = self._source_file()
        size_estimate = F.sum(F.octet_length(key) + _BYTES_PER_KEY)
        stats_df = (
            self._objects.select(key, source_file.alias("file"))
            .join(keys_df, "key", "left_semi")
            .agg(F.collect_set("file"), F.min(key), F.max(key), size_estimate)
        )
        file_paths, min_key, max_key, key_bytes = stats_df.first()
        if not file_paths:
            return empty_dataframe(keys_df.sparkSession, FILE_CONTENTS)

        pruned_df = self._objects.filter(
            source_file.isin(file_paths) & key.between(min_key, max_key)
        )
        num_chunks = math.ceil(key_bytes / MAX_BROADCAST_BYTES)
        key_chunks = (
            keys_df.filter(F.pmod(F.xxhash64(key), F.lit(num_chunks)) == n)
            for n in range(num_chunks)
        )
        matched_dfs = (
            pruned_df.join(F.broadcast(chunk), "key", "left_semi")
            for chunk in key_chunks
        )
        return _repartition_for_decoding(
            reduce(DataFrame.unionByName, matched_dfs), pruned_df
        )

    def clip_files(self, prefix: str) -> DataFrame:
        """Return `key` and `content` for all clip files under a prefix."""
        return _repartition_for_decoding(
            self._objects.filter(is_clip_key(F.col("key"), prefix)), self._objects
        )

    def _source_file(self) -> Column:
        """Return each row's source file path. A table without file metadata counts as one file."""
        try:
            self._objects.metadataColumn("_metadata")
        except AnalysisException:
            return F.lit("")
        return F.col("_metadata.file_path")


def _repartition_for_decoding(objects_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    # Decoding costs far more than reading, so repartition when the scan has fewer partitions than
    # there are cores. Larger scans are decoded without a shuffle.
    files_df = objects_df.select("key", "content")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.isStreaming or not 0 < scan_df.rdd.getNumPartitions() < parallelism:
        return files_df
    return files_df.repartition(parallelism, "key")


class FolderArea:
    """A raw area backed by a directory tree, where each key is a path relative to the root.

    Files are listed and read on the executors. Objects whose key is not a valid file path are
    stored in the `_packed` table under the root, and are listed and fetched like any other object.

    If the tree is too large to list on every run, pass an `inventory` of `key`, `size_bytes` and
    `modified_at`, such as an object store inventory report, to use as the listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Location,
        inventory: DataFrame | None = None,
    ) -> None:
        self._root = Location(spark, root)
        self._inventory = inventory
        self._packed = KeyedTable(self._root / "_packed", RAW_OBJECTS, ["key"])

    def listing(self, prefix: str) -> DataFrame:
        """List the objects under a prefix without opening them."""
        files_df = self._inventory
        if files_df is None:
            files_df = folder_tree.list_files(
                self._root, normalize_prefix(prefix), levels=2
            )
        return _filter_by_prefix(files_df, prefix).unionByName(
            _filter_by_prefix(self._packed.read(), prefix)
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read files by key. Missing or archived files have null content; other errors propagate."""
        if not self._packed.location.exists():
            return folder_tree.read(self._root, keys_df)
        packed_df = self._packed.read()
        files_df = folder_tree.read(
            self._root, keys_df.join(packed_df, "key", "left_anti")
        )
        return files_df.unionByName(TableArea(packed_df).fetch(keys_df))

    def clip_files(self, prefix: str) -> DataFrame:
        """Read all clip files under a prefix."""
        return self.fetch(
            self.listing(prefix).filter(is_clip_key(F.col("key"), prefix))
        )

    def store(self, files_df: DataFrame, prefix: str) -> DataFrame:
        """Write each row's `content` to its `key`, failing if a file with other content exists.

        Keys come from input data and may not be valid file paths. Such objects are upserted intact
        into the packed table. Their keys are returned, and recorded in `_quarantine/diverted`,
        with one of these `reason` values:

        - `shared_key`: multiple input files have the same key;
        - `unsafe_path`: the key is outside `prefix`, has an empty, `.` or `..` segment, or would
          create a directory at a clip or video file path;
        - `unnameable`: the key is too long for the storage backend or has a forbidden character.
        """
        files_df = files_df.select("key", "content").filter(
            F.col("content").isNotNull()
        )
        validated_df = folder_tree.repartition_for_io(files_df).withColumn(
            "reason", _invalid_path_reason(self._root, prefix)
        )
        _, invalid_keys_df = run_concurrently(
            files_df.sparkSession,
            lambda: folder_tree.write(
                self._root, validated_df.filter("reason IS NULL")
            ),
            lambda: materialize_likely_empty(
                validated_df.select("key", "reason").dropna().distinct()
            ),
        )
        if invalid_count := invalid_keys_df.count():
            quarantine_dir = self._root / "_quarantine" / "diverted"
            packed_df = files_df.join(invalid_keys_df, "key", "left_semi").withColumns(
                {
                    "size_bytes": F.length("content"),
                    "modified_at": F.current_timestamp(),
                }
            )
            run_concurrently(
                files_df.sparkSession,
                lambda: self._packed.upsert(packed_df),
                lambda: quarantine_rows(
                    invalid_keys_df, quarantine_dir, invalid_keys_df.columns
                ),
            )
            logger.warning(
                "%d key(s) cannot be files; they are listed in %s",
                invalid_count,
                quarantine_dir,
            )
        return invalid_keys_df
