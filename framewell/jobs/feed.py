"""Batch jobs for the unvalidated camera feed. Records are accepted or rejected individually."""

from pyspark.sql import DataFrame

from framewell.functions.keys import RAW_PREFIX
from framewell.operators.encode import encode_clips
from framewell.operators.validate import normalize_feed
from framewell.sources.location import Location
from framewell.sources.quarantine import quarantine_rows
from framewell.sources.raw_area import FolderArea
from framewell.sources.scratch import materialize


def export_clips(
    feed: DataFrame, root: str | Location, raw_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Encode feed records as clip files, write the files to the raw area, and return them.

    Records that cannot be encoded go to `_quarantine/unencodable` with the rejection reason.
    """
    root = Location(feed.sparkSession, root)
    files, rejected_df = encode_clips(feed, raw_prefix)
    files = materialize(files)
    FolderArea(feed.sparkSession, root).store(files, raw_prefix)
    quarantine_rows(rejected_df, root / "_quarantine" / "unencodable", ["feed_id"])
    return files


def normalize(feed: DataFrame, quarantine_path: str | Location) -> DataFrame:
    """Return valid records as catalog rows and quarantine the rest with the rejection reason."""
    valid_df, rejected_df = normalize_feed(feed)
    quarantine_rows(
        rejected_df, Location(feed.sparkSession, quarantine_path), ["feed_id"]
    )
    return valid_df
