"""Data quality checks for values not validated at ingestion and for raw camera output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.boxes import FRAME_BOUNDS, has_valid_box
from framewell.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    resolve_now,
    utc_day,
    with_parsed_time,
)
from framewell.functions.keys import (
    RAW_PREFIX,
    VIDEO_EXTENSION,
    discover_clips,
    video_key,
)
from framewell.functions.numbers import has_valid_confidence
from framewell.operators.sequences import pair_consecutive_frames
from framewell.operators.validate import validate_packets, count_packets, judge_files
from framewell.schema import CLIP_KEY, CLIP_DAY_KEY, DETECTIONS, HITS, NEAR_MISSES
from framewell.wire import TAGS


def count_suspect_values(
    detections: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Count duplicate rows and rows with a suspect confidence, box, tier or timestamp per day."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    out_of_bounds = (
        (F.col("x1") < FRAME_BOUNDS.left)
        | (F.col("y1") < FRAME_BOUNDS.top)
        | (F.col("x2") > FRAME_BOUNDS.right)
        | (F.col("y2") > FRAME_BOUNDS.bottom)
    )
    return (
        detections.groupBy(*DETECTIONS.names)
        .count()
        .groupBy("date")
        .agg(
            F.sum("count").alias("detections"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            count_rows_where(~has_valid_confidence()).alias("bad_confidence"),
            count_rows_where(~has_valid_box()).alias("bad_box"),
            count_rows_where(has_valid_box() & out_of_bounds).alias("off_picture"),
            count_rows_where(~F.col("tier").isin(HITS, NEAR_MISSES)).alias(
                "other_tier"
            ),
            count_rows_where(F.col("timestamp") > resolve_now(now)).alias(
                "future_rows"
            ),
        )
    )


def find_clip_id_collisions(detections: DataFrame) -> DataFrame:
    """List clip ids that a session uses in multiple tiers on one day, with row counts per tier."""
    return (
        detections.groupBy(*CLIP_DAY_KEY)
        .count()
        .groupBy("session_id", "clip_id", "date")
        .agg(F.sort_array(F.collect_list(F.struct("tier", "count"))).alias("uses"))
        .filter(F.size("uses") > 1)
        .withColumns({"tiers": F.col("uses.tier"), "tier_rows": F.col("uses.count")})
        .drop("uses")
    )


def check_frame_timing(detections: DataFrame) -> DataFrame:
    """Report each clip's skipped frames, backward timestamp steps and frame rate."""
    frame_delta = (F.col("current.frame_id") - F.col("previous.frame_id")).cast("long")
    elapsed = micros_between("previous.timestamp", "current.timestamp")
    forward_seconds = (
        F.sum(F.when(elapsed > 0, elapsed.cast("double"))) / MICROS_PER_SECOND
    )
    return (
        pair_consecutive_frames(detections, CLIP_KEY, ["timestamp"])
        .groupBy(*CLIP_KEY)
        .agg(
            F.count("*").alias("frames"),
            F.zeroifnull(F.sum(frame_delta - 1)).alias("skipped_frames"),
            F.zeroifnull(F.max(frame_delta - 1)).alias("longest_skip"),
            F.count_if(elapsed < 0).alias("backward_steps"),
            (F.sum(F.when(elapsed > 0, frame_delta)) / forward_seconds).alias(
                "frames_per_second"
            ),
        )
    )


def profile_timestamp_formats(feed: DataFrame) -> DataFrame:
    """Count each session's rows by timestamp format, and the rows whose date changes in UTC."""
    instant = F.col("time.instant")
    offset = F.col("time.offset_minutes")
    is_missing = F.col("timestamp").isNull()
    is_valid = instant.isNotNull()
    return (
        with_parsed_time(
            feed.filter(F.col("session_id").isNotNull()), "timestamp", "time"
        )
        .groupBy("session_id")
        .agg(
            F.count_if(is_missing).alias("missing_rows"),
            F.count_if(~is_missing & ~is_valid).alias("invalid_rows"),
            F.count_if(is_valid & offset.isNull()).alias("naive_rows"),
            F.count_if(is_valid & (offset == 0)).alias("utc_rows"),
            F.count_if(is_valid & (offset != 0)).alias("offset_rows"),
            F.count_if(utc_day(instant) != F.col("time.written_date")).alias(
                "day_shifted_rows"
            ),
            F.min(instant).alias("first_at"),
            F.max(instant).alias("last_at"),
        )
    )


def _filter_valid_files(packet_counts: DataFrame) -> DataFrame:
    return packet_counts.filter(F.col("fault").isNull() & (F.col("packets") > 0))


def find_path_mismatches(
    files: DataFrame, listing: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Find packets in valid files whose session or clip id does not match the file's key.

    Their catalog rows reference `ts_key`; `video_exists` indicates whether it is in the listing.
    """
    packets = validate_packets(files.select("key", "content"))
    declared_ids = _filter_valid_files(
        count_packets(packets, "session_id", "clip_id")
    ).select("key", F.struct("session_id", "clip_id").alias("named"), "packets")
    videos = listing.filter(F.col("key").endswith(VIDEO_EXTENSION)).select(
        F.col("key").alias("video")
    )
    return (
        discover_clips(declared_ids, prefix)
        .filter(
            F.col("named")
            != F.struct("session_id", F.col("clip_stem").alias("clip_id"))
        )
        .select("key", "named.*", "packets", "tier")
        .withColumn("ts_key", video_key(prefix))
        .join(videos, F.col("ts_key") == F.col("video"), "left")
        .withColumn("video_exists", F.col("video").isNotNull())
        .drop("tier", "video")
    )


def summarize_faults(files: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Count each session's invalid files by their first fault, to show which cameras need repair.

    `file_share` is their fraction of the session's readable files, `good_packets` is the number of
    valid packets before the fault, and `example_key` is their minimum key.
    """
    validation_results = judge_files(files.filter(F.col("content").isNotNull()))
    session_file_count = F.sum("files").over(Window.partitionBy("session_id"))
    return (
        discover_clips(validation_results, prefix)
        .groupBy("session_id", "fault")
        .agg(
            F.count("*").alias("files"),
            F.sum("good_packets").alias("good_packets"),
            F.min("key").alias("example_key"),
        )
        .withColumn("file_share", F.col("files") / session_file_count)
        .dropna(subset="fault")
    )


def count_tags(files: DataFrame) -> DataFrame:
    """Count each tag in the valid files. Expects columns `key`, `modified_at` and `content`.

    A file's packets share only a few layouts, so layouts are counted before exploding into fields.
    """
    packets = validate_packets(
        files.select("key", "modified_at", "content"), with_layout=True
    )
    tag = F.col("field.tag")
    size = F.col("field.size")
    is_first_occurrence = F.array_position("layout.tag", tag) == F.col("index") + 1
    return (
        _filter_valid_files(count_packets(packets, "modified_at", "layout"))
        .select("*", F.posexplode("layout").alias("index", "field"))
        .groupBy(tag.alias("tag"), tag.isin(*TAGS.values()).alias("known"))
        .agg(
            F.sum("packets").alias("occurrences"),
            F.sum(F.when(is_first_occurrence, F.col("packets"))).alias("packets"),
            F.count_distinct("key").alias("files"),
            F.min(size).alias("min_bytes"),
            F.max(size).alias("max_bytes"),
            F.min("modified_at").alias("first_upload"),
        )
    )
