"""Catalog maintenance: clip rewrites, orphan cleanup, clip file recovery and compaction."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.keys import RAW_PREFIX, VIDEO_EXTENSION, clip_key, video_key
from framewell.operators.encode import encode_detections
from framewell.schema import CLIP_KEY, CLIP_DAY_KEY
from framewell.sources.catalog import (
    Catalog,
    Change,
    data_file_path,
    sort_for_storage,
    net_change,
    source_file_name,
)
from framewell.sources.location import Location, unique_name
from framewell.sources.quarantine import quarantine_rows
from framewell.sources.raw_area import FolderArea, RawArea
from framewell.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 2**20


def apply_rewrites(catalog: Catalog, reprocessed: DataFrame) -> Change:
    """Overwrite each clip-day in `reprocessed` with its rows that have the latest `redone_at`."""
    aggregations = F.max("redone_at").alias("redone_at"), F.count("*").alias(
        "detections"
    )
    latest = materialize(reprocessed.groupBy(*CLIP_DAY_KEY).agg(*aggregations))
    rows = reprocessed.join(latest, [*CLIP_DAY_KEY, "redone_at"], "left_semi")
    return catalog.replace(rows, latest)


def remove_orphans(
    catalog: Catalog, area: RawArea, raw_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Delete the clips whose video is missing. The ledger is unchanged, so they are not reloaded.

    Returns the removed clip-days with their `detections` and missing `ts_key`. That list is
    written under `_removed` before any rows are deleted.
    """
    catalog.recover()
    videos = area.listing(raw_prefix).filter(F.col("key").endswith(VIDEO_EXTENSION))
    orphans = (
        catalog.read()
        .groupBy(*CLIP_DAY_KEY)
        .agg(F.count("*").alias("detections"))
        .withColumn("ts_key", video_key(raw_prefix))
        .join(videos, F.col("ts_key") == F.col("key"), "left_anti")
    )
    audit_location = catalog.location / "_removed" / unique_name()
    orphans.write.parquet(str(audit_location))
    removed = audit_location.read_parquet(orphans.schema)
    catalog.remove(removed.select(*CLIP_DAY_KEY))
    return removed


def restore_clip_files(
    detections: DataFrame,
    area: RawArea,
    root: str | Location,
    raw_prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Rebuild the clip files missing from `area` using their catalog rows, and return them.

    The files are written under `root`, so the whole catalog can again be rebuilt from the raw area.
    A clip with a row that cannot be encoded is listed in `_quarantine/unrestorable` instead.
    """
    root = Location(detections.sparkSession, root)
    clips = (
        detections.select(*CLIP_KEY).distinct().withColumn("key", clip_key(raw_prefix))
    )
    missing = materialize(
        clips.join(area.listing(raw_prefix), "key", "left_anti").drop("key")
    )
    files, rejects = encode_detections(
        detections.join(missing, list(CLIP_KEY), "left_semi"), raw_prefix
    )
    unrestorable = materialize(rejects.select(*CLIP_KEY, "reason").distinct())
    files = materialize(files.join(unrestorable, list(CLIP_KEY), "left_anti"))
    FolderArea(root.spark, root).store(files, raw_prefix)
    quarantine_rows(
        unrestorable, root / "_quarantine" / "unrestorable", unrestorable.columns
    )
    return files


def compact_catalog(
    catalog: Catalog, target_bytes: int = TARGET_FILE_BYTES, dates_at_once: int = 64
) -> Change:
    """Compact the small files of each date partition into files of about `target_bytes`.

    Files of at least half the target size are not rewritten, and neither is a small file with no
    other to merge with. Each new file is written by one task, regardless of partition size. Only
    `dates_at_once` partitions are listed and committed at a time.
    """
    catalog.recover()
    changes = [
        _compact_dates(catalog, dates, target_bytes)
        for dates in batched(catalog.dates(), dates_at_once)
    ]
    return net_change([Change(catalog.spark), *changes])


def _compact_dates(
    catalog: Catalog, dates: Sequence[date], target_bytes: int
) -> Change:
    size = F.col("size_bytes")
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("date").orderBy("file_name")) - size
    )
    file_groups = (
        catalog.file_sizes(dates)
        .filter(size * 2 < target_bytes)
        .withColumn("group", F.floor(preceding_bytes / target_bytes))
        .groupBy("date", "group")
        .agg(F.collect_list("file_name").alias("names"))
        .filter(F.size("names") > 1)
        .collect()
    )
    if not file_groups:
        return Change(catalog.spark)
    plan = [
        {"date": group.date, "file_name": name, "task": task_id}
        for task_id, group in enumerate(file_groups)
        for name in group.names
    ]
    small_files = [data_file_path(entry["date"], entry["file_name"]) for entry in plan]
    compacted = (
        catalog.read_files(small_files)
        .select("*", source_file_name())
        .join(
            catalog.spark.createDataFrame(pa.Table.from_pylist(plan)),
            ["date", "file_name"],
        )
        .drop("file_name")
        .repartitionById(len(file_groups), F.col("task").cast("int"))
    )
    return catalog.swap_files(small_files, sort_for_storage(compacted))
