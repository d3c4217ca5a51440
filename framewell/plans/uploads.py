"""Plans for the raw area, its packets and the edge feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from framewell.analytics import uploads
from framewell.analytics.clips import days_before
from framewell.functions.keys import RAW_PREFIX, discover_clips
from framewell.jobs import feed
from framewell.jobs.load import validate_files
from framewell.jobs.maintenance import restore_clip_files
from framewell.operators.decode import decode_packets
from framewell.plans.inputs import (
    NOW,
    TODAY,
    Site,
    detections,
    read_ledger_entries,
    listing,
    raw_area,
)
from framewell.sources.scratch import create_scratch_folder
from framewell.sources.snapshot import read_table


def clip_discovery(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the clip files in the listing and parse their object keys."""
    return discover_clips(listing(spark, snapshot).select("key", "size_bytes"))


def packet_decode(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decode all clip files into packets, reporting where decoding fails."""
    return decode_packets(raw_area(spark, snapshot).clip_files(RAW_PREFIX))


def clip_file_validation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate every clip file, reporting and quarantining the first error in each invalid file."""
    return validate_files(raw_area(spark, snapshot), Site(spark, snapshot).catalog)


def packet_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Encode the feed as clip files and write them under their object keys."""
    return feed.export_clips(
        read_table(spark, snapshot, "edge_feed"), create_scratch_folder(spark)
    )


def clip_file_restore(spark: SparkSession, snapshot: str) -> DataFrame:
    """Use the catalog to rebuild clip files that are missing from the raw area."""
    area = raw_area(spark, snapshot)
    return restore_clip_files(
        detections(spark, snapshot), area, create_scratch_folder(spark)
    )


def normalize_detections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Normalize valid feed records to the catalog schema and quarantine invalid ones."""
    return feed.normalize(
        read_table(spark, snapshot, "edge_feed"), create_scratch_folder(spark)
    )


def raw_storage_usage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report storage usage per session and the space a 30-day retention policy would reclaim."""
    return uploads.summarize_storage_usage(
        listing(spark, snapshot), keep_from=days_before(30, NOW)
    )


def unpaired_objects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find clip files without a video and videos without a clip file."""
    return uploads.find_unpaired_objects(listing(spark, snapshot))


def load_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find clips that are pending, lost, unrecorded or missing their source file."""
    return uploads.reconcile(
        listing(spark, snapshot),
        read_ledger_entries(spark, snapshot),
        detections(spark, snapshot),
    )


def load_latency(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the upload-to-load latency of clip files per upload day."""
    return uploads.compute_load_latency(
        listing(spark, snapshot), read_ledger_entries(spark, snapshot)
    )


def load_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconstruct the backlog at the end of each day from 26 June through today."""
    return uploads.compute_load_backlog(
        listing(spark, snapshot),
        read_ledger_entries(spark, snapshot),
        date(2026, 6, 26),
        TODAY,
    )
