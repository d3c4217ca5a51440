"""Plans that replay a snapshot through the streaming jobs and return their final results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.analytics.clips import days_before, summarize_clip_days
from framewell.functions.boxes import Zone
from framewell.plans.inputs import NOW, detections, listing
from framewell.sources.scratch import create_scratch_folder
from framewell.sources.snapshot import read_table
from framewell.streaming import ingest, views
from framewell.streaming.alerts import follow_dwell_alerts
from framewell.streaming.bursts import follow_bursts
from framewell.streaming.feed_health import follow_feed_health
from framewell.streaming.replay import replay

WATCHED_ZONE = Zone(left=320, top=360, right=960, bottom=720)


def sync_file_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest clip files as they arrive, with one restart, and summarize the catalog's clip-days."""
    job = partial(
        ingest.load_arriving_files,
        catalog_location=create_scratch_folder(spark),
        skip_recorded=False,
    )
    catalog_df = replay(read_table(spark, snapshot, "raw_objects"), job, restart=True)
    return summarize_clip_days(catalog_df)


def stream_feed_to_catalog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append the live feed to a catalog, with one restart, and summarize its clip-days."""
    job = partial(ingest.append_feed, catalog_location=create_scratch_folder(spark))
    catalog_df = replay(read_table(spark, snapshot, "edge_feed"), job, restart=True)
    return summarize_clip_days(catalog_df, F.max("confidence").alias("peak_confidence"))


def stream_feed_health(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the live feed's rejected, late and resent records per hour."""
    job = partial(follow_feed_health, location=create_scratch_folder(spark))
    return replay(read_table(spark, snapshot, "edge_feed"), job)


def stream_near_miss_clips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain a view of the last seven days' near-miss clips as detections arrive."""
    since = days_before(7, NOW)
    job = partial(
        views.follow_near_misses, location=create_scratch_folder(spark), since=since
    )
    return replay(detections(spark, snapshot), job)


def stream_clip_upserts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert clip summaries as detections arrive, with one restart."""
    job = partial(views.follow_clips, location=create_scratch_folder(spark))
    return replay(detections(spark, snapshot), job, restart=True)


def stream_class_windows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each class in one-hour event-time windows that slide every 15 minutes."""
    job = partial(views.follow_class_windows, location=create_scratch_folder(spark))
    return replay(detections(spark, snapshot), job)


def stream_activity_bursts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sessionize each camera's detections into bursts using a 30-second inactivity gap."""
    job = partial(follow_bursts, location=create_scratch_folder(spark))
    return replay(detections(spark, snapshot), job)


def stream_dwell_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Emit one alert per object that stays two seconds in the watched zone, with one restart."""
    job = partial(
        follow_dwell_alerts, location=create_scratch_folder(spark), zone=WATCHED_ZONE
    )
    return replay(detections(spark, snapshot), job, restart=True).drop(
        "raised_in_batch"
    )


def stream_upload_pairing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match arriving clip files with their videos, flagging late or missing uploads."""
    job = partial(views.follow_upload_pairs, location=create_scratch_folder(spark))
    return replay(listing(spark, snapshot), job)
