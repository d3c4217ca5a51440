"""Camera session summaries and temporal relationships between clips.

Clip counts can be heavily skewed towards one session, so no step sorts or self-joins all of a
session's clips at once: the key always includes a time bucket.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewell.analytics.clips import span_and_count_aggs
from framewell.functions.instants import (
    MICROS_PER_SECOND,
    duration_to_micros,
    micros_between,
    time_bucket,
)
from framewell.operators.ranks import most_frequent
from framewell.operators.spans import (
    span_merge_aggregates,
    assign_run_ids,
    find_overlapping_pairs,
)
from framewell.schema import CLIP_KEY, HITS, NEAR_MISSES, TRACK_KEY
from framewell.sources.scratch import materialize


def compute_clip_spans(detections: DataFrame) -> DataFrame:
    """Return `started_at`, `ended_at` and the `detections` count for each clip."""
    return detections.groupBy(*CLIP_KEY).agg(*span_and_count_aggs())


def summarize_sessions(detections: DataFrame) -> DataFrame:
    """Return each session's time span, near-miss share, top class and row, clip, track and day counts."""
    grouping_sets = [
        TRACK_KEY,
        CLIP_KEY,
        ("session_id", "date"),
        ("session_id", "class_name"),
    ]
    group_columns = [*TRACK_KEY, "date", "class_name"]

    # Grouping sets yield the distinct keys in one scan. A row's null columns identify its set.
    is_clip = F.col("clip_id").isNotNull() & F.col("track_id").isNull()
    is_near_miss = is_clip & (F.col("tier") == NEAR_MISSES)
    return (
        detections.groupBy(*group_columns)
        .agg(*span_and_count_aggs())
        .groupingSets(grouping_sets, *group_columns)
        .agg(*span_merge_aggregates(["detections"]))
        .withColumn("class_rows", F.nvl2("class_name", "detections", F.lit(0)))
        .groupBy("session_id")
        .agg(
            *span_merge_aggregates([]),
            F.sum("class_rows").alias("detections"),
            F.count_if(is_clip).alias("clips"),
            (F.count_if(is_near_miss) / F.count_if(is_clip)).alias("near_miss_share"),
            F.count("track_id").alias("tracks"),
            F.count("date").alias("active_days"),
            most_frequent("class_name", "class_rows").alias("top_class"),
        )
    )


def build_activity_episodes(
    detections: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Merge a session's clips that are at most `max_gap` apart into numbered episodes."""
    sum_columns = ["clips", "near_miss_clips", "detections"]
    clips = compute_clip_spans(detections).withColumns(
        {
            "clips": F.lit(1),
            "near_miss_clips": (F.col("tier") == NEAR_MISSES).cast("int"),
        }
    )
    return (
        assign_run_ids(
            clips, "session_id", duration_to_micros(max_gap) + 1, sum_columns
        )
        .groupBy("session_id", F.col("run").cast("int").alias("episode_no"))
        .agg(*span_merge_aggregates(sum_columns))
    )


def overlapping_clips(detections: DataFrame) -> DataFrame:
    """Return pairs of clips in a session whose time spans overlap or touch, with the overlap."""
    spans = materialize(compute_clip_spans(detections))
    pairs = find_overlapping_pairs(spans, "session_id", ["clip_id", "tier"])
    clip_keys = [
        F.struct(f"{side}.clip_id", f"{side}.tier") for side in ("earlier", "later")
    ]
    a, b = F.least(*clip_keys), F.greatest(*clip_keys)
    return pairs.select(
        "session_id",
        a["clip_id"].alias("clip_a"),
        a["tier"].alias("tier_a"),
        b["clip_id"].alias("clip_b"),
        b["tier"].alias("tier_b"),
        F.col("later.started_at").alias("overlap_start"),
        F.least("earlier.ended_at", "later.ended_at").alias("overlap_end"),
    )


def _build_next_hit_lookup(clips: DataFrame) -> DataFrame:
    """Map each `moment` in a session to the earliest `hit` at or after it.

    One descending window runs over the distinct timestamps in each second, and another over the
    seconds. Both are bounded by the time range, even if a stuck clock gives most clips one timestamp.
    """
    first_hit = F.min("hit")
    second = time_bucket(F.unix_micros("moment"), MICROS_PER_SECOND).alias("second")
    subsecond_window = Window.partitionBy("session_id", "second").orderBy(
        F.desc("moment")
    )
    session_window = Window.partitionBy("session_id").orderBy(F.desc("second"))
    later_hit = first_hit.over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    ).alias("later")
    hits_by_second = clips.groupBy("session_id", second).agg(first_hit.alias("hit"))
    return (
        clips.groupBy("session_id", second, "moment")
        .agg(first_hit.alias("hit"))
        .withColumn("hit", first_hit.over(subsecond_window))
        .join(
            hits_by_second.select("session_id", "second", later_hit),
            ["session_id", "second"],
        )
        .select("session_id", "moment", F.coalesce("hit", "later").alias("hit"))
    )


def find_next_hits(
    detections: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """For each near miss, find the session's first hit that starts within `max_gap` after it ends.

    Ties on start time are broken by the smallest `clip_id`.
    """
    is_hit = F.col("tier") == HITS
    clips = materialize(
        compute_clip_spans(
            detections.filter(F.col("tier").isin(HITS, NEAR_MISSES))
        ).select(
            "session_id",
            "clip_id",
            F.when(is_hit, F.col("started_at"))
            .otherwise(F.col("ended_at"))
            .alias("moment"),
            F.when(is_hit, F.struct("started_at", "clip_id")).alias("hit"),
        )
    )
    near_misses = clips.filter(F.col("hit").isNull()).drop("hit")
    gap = micros_between("ended_at", "hit.started_at")
    return (
        near_misses.join(_build_next_hit_lookup(clips), ["session_id", "moment"])
        .withColumnRenamed("moment", "ended_at")
        .withColumn("hit", F.when(gap <= duration_to_micros(max_gap), F.col("hit")))
        .select(
            "session_id",
            "clip_id",
            "ended_at",
            F.col("hit.clip_id").alias("hit_clip_id"),
            F.col("hit.started_at").alias("hit_started_at"),
            (gap / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )
