"""Materialized views maintained incrementally from a stream.

Each is a streaming aggregate without a watermark: cameras upload days late and some clocks run
days ahead, so any watermark would drop valid rows. Restarting a job on the same location resumes
it from its checkpoint, and a batch that Spark retries after a failure is counted only once.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.analytics.clips import filter_detections, merge_summaries
from framewell.analytics.uploads import pair_uploads
from framewell.functions.instants import duration_to_micros, micros_between
from framewell.functions.keys import CLIP_EXTENSION, RAW_PREFIX
from framewell.schema import CLIP_KEY, NEAR_MISSES
from framewell.sources.location import Location
from framewell.streaming.runner import RunningJob, start_upsert_stream


def follow_clips(
    detections: DataFrame,
    location: str | Location,
    raw_prefix: str = RAW_PREFIX,
    **trigger: bool | str,
) -> RunningJob:
    """Maintain a summary of each clip. Its rows may arrive out of order and across batches."""
    partial_summaries_df = detections.withColumns(
        {
            "started_at": F.col("timestamp"),
            "ended_at": F.col("timestamp"),
            "detections": F.lit(1),
            "peak_confidence": F.col("confidence"),
        }
    )
    return start_upsert_stream(
        merge_summaries(partial_summaries_df, CLIP_KEY, raw_prefix),
        CLIP_KEY,
        location,
        **trigger,
    )


def follow_near_misses(
    detections: DataFrame,
    location: str | Location,
    since: datetime,
    raw_prefix: str = RAW_PREFIX,
    **trigger: bool | str,
) -> RunningJob:
    """Maintain per-clip summaries of the near misses captured at or after `since`."""
    near_misses_df = filter_detections(detections, tier=NEAR_MISSES, since=since)
    return follow_clips(near_misses_df, location, raw_prefix, **trigger)


def follow_class_windows(
    detections: DataFrame,
    location: str | Location,
    length: str = "60 minutes",
    step: str = "15 minutes",
    **trigger: bool | str,
) -> RunningJob:
    """Maintain per-class counts and peak confidence over sliding windows of capture time."""
    counts_df = (
        detections.groupBy(F.window("timestamp", length, step), "class_name")
        .agg(
            F.count("*").alias("detections"),
            F.count_if(F.col("tier") == NEAR_MISSES).alias("near_miss_rows"),
            F.max("confidence").alias("peak_confidence"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )
    return start_upsert_stream(
        counts_df, ("window_start", "class_name"), location, **trigger
    )


def follow_upload_pairs(
    upload_events: DataFrame,
    location: str | Location,
    max_delay: timedelta = timedelta(minutes=10),
    raw_prefix: str = RAW_PREFIX,
    **trigger: bool | str,
) -> RunningJob:
    """Maintain each clip file's video pairing `status`: `paired`, `delayed` or `no_video`.

    Unlike a stream-stream join, an aggregate can report a missing video immediately and still
    update that row whenever the video arrives.
    """
    delay = F.abs(micros_between("clip_at", "video_at"))
    status = (
        F.when(F.col("video_at").isNull(), "no_video")
        .when(delay <= duration_to_micros(max_delay), "paired")
        .otherwise("delayed")
    )
    pairs_df = (
        pair_uploads(upload_events, raw_prefix)
        .filter(F.col("clip_at").isNotNull())
        .select(
            F.concat("stem", F.lit(CLIP_EXTENSION)).alias("key"),
            F.col("clip_at").alias("uploaded_at"),
            "video_at",
            status.alias("status"),
        )
    )
    return start_upsert_stream(pairs_df, ("key",), location, **trigger)
