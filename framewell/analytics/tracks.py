"""Track analytics: summaries, motion, gap interpolation, class switches and line crossings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.analytics.clips import peak_detection_agg, span_and_count_aggs
from framewell.functions.boxes import FRAME_BOUNDS, distance
from framewell.functions.instants import MICROS_PER_SECOND, micros_between, utc_day
from framewell.operators.ranks import most_frequent
from framewell.operators.sequences import (
    build_frame_bitmasks,
    pair_consecutive_frames,
    get_track_steps,
)
from framewell.operators.spans import span_merge_aggregates
from framewell.schema import CORNER_COLUMNS, TRACK_KEY


def summarize_tracks(detections: DataFrame) -> DataFrame:
    """Return each track's row and frame counts, span, most frequent class and peak-confidence frame."""
    tracks = (
        detections.groupBy(*TRACK_KEY, "class_name")
        .agg(
            *span_and_count_aggs(),
            F.min("frame_id").alias("first_frame"),
            F.max("frame_id").alias("last_frame"),
            peak_detection_agg().alias("best"),
        )
        .groupBy(*TRACK_KEY)
        .agg(
            *span_merge_aggregates(["detections"]),
            F.min("first_frame").alias("first_frame"),
            F.max("last_frame").alias("last_frame"),
            most_frequent("class_name", "detections").alias("main_class"),
            F.max("best").alias("best"),
        )
    )
    frame_counts = (
        build_frame_bitmasks(detections, TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(F.sum(F.bit_count("mask")).alias("frames"))
    )
    return tracks.join(frame_counts, list(TRACK_KEY)).select(
        *TRACK_KEY,
        "detections",
        "frames",
        "first_frame",
        "last_frame",
        "started_at",
        "ended_at",
        "main_class",
        F.col("best.confidence").alias("best_confidence"),
        F.col("best.frame_id").alias("best_frame"),
    )


def track_motion(detections: DataFrame) -> DataFrame:
    """Compute path length, displacement and speed in pixels for tracks with at least two points."""
    previous = F.col("previous")
    current = F.col("current")
    step_distance = distance("previous", "current")
    duration_seconds = (
        micros_between("first.timestamp", "last.timestamp") / MICROS_PER_SECOND
    )

    def endpoint_agg(agg_func: Callable[[Column, Column], Column]) -> Column:
        fields = ("timestamp", "x", "y")
        return F.struct(
            *(
                agg_func(current[name], current["frame_id"]).alias(name)
                for name in fields
            )
        )

    return (
        get_track_steps(detections)
        .groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("points"),
            F.sum(step_distance).alias("path_px"),
            F.max(step_distance / (current["frame_id"] - previous["frame_id"])).alias(
                "max_px_per_frame"
            ),
            endpoint_agg(F.min_by).alias("first"),
            endpoint_agg(F.max_by).alias("last"),
        )
        .filter(F.col("points") >= 2)
        .select(
            *TRACK_KEY,
            "points",
            "path_px",
            distance("first", "last").alias("displacement_px"),
            "max_px_per_frame",
            F.when(duration_seconds > 0, F.col("path_px") / duration_seconds).alias(
                "px_per_second"
            ),
        )
    )


def fill_gaps(detections: DataFrame, max_missing: int = 10) -> DataFrame:
    """Return linearly interpolated boxes for every track gap of at most `max_missing` frames."""
    from_frame = F.col("previous.frame_id")
    to_frame = F.col("current.frame_id")

    def interpolate(corner: str) -> Column:
        start, end = (
            F.col(side)[corner].cast("double") for side in ("previous", "current")
        )
        return start + (end - start) * (F.col("frame_id") - from_frame) / (
            to_frame - from_frame
        )

    return (
        get_track_steps(detections)
        .filter((to_frame - from_frame - 1).between(1, max_missing))
        .withColumn("frame_id", F.explode(F.sequence(from_frame + 1, to_frame - 1)))
        .select(
            *TRACK_KEY,
            "frame_id",
            from_frame.alias("from_frame"),
            to_frame.alias("to_frame"),
            *(interpolate(corner).alias(corner) for corner in CORNER_COLUMNS),
        )
    )


def count_class_switches(detections: DataFrame) -> DataFrame:
    """Count class changes between consecutive frames of a track, per source and target class.

    A frame takes the class of its highest-confidence row. NaN ranks first, and ties are broken by
    the smallest class name.
    """
    confidence = F.col("confidence")
    sort_columns = {"is_number": ~F.isnan(confidence), "weakness": -confidence}
    from_class = F.col("previous.class_name")
    to_class = F.col("current.class_name")
    return (
        pair_consecutive_frames(
            detections.withColumns(sort_columns),
            TRACK_KEY,
            [*sort_columns, "class_name"],
        )
        .filter(from_class != to_class)
        .groupBy(from_class.alias("from_class"), to_class.alias("to_class"))
        .agg(
            F.count("*").alias("switches"), F.count_distinct(*TRACK_KEY).alias("tracks")
        )
    )


def line_crossings(
    detections: DataFrame, line_x: float = FRAME_BOUNDS.right / 2
) -> DataFrame:
    """Count track crossings of a vertical line in each direction, per session and UTC day."""
    was_left, is_left = (F.col(side)["x"] < line_x for side in ("previous", "current"))
    return (
        get_track_steps(detections)
        .filter(was_left != is_left)
        .groupBy("session_id", utc_day("current.timestamp").alias("date"))
        .agg(
            F.count_if(was_left).alias("rightward"),
            F.count_if(is_left).alias("leftward"),
            F.count_distinct("clip_id", "tier", "track_id").alias("tracks"),
        )
    )
