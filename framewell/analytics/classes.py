"""Frequency, time and confidence statistics per object class."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.instants import utc_day, utc_hour
from framewell.functions.numbers import has_valid_confidence
from framewell.operators.sequences import build_frame_bitmasks
from framewell.schema import CLIP_KEY, HITS, NEAR_MISSES, TRACK_KEY
from framewell.sources.scratch import materialize


def class_counts(detections: DataFrame) -> DataFrame:
    """Count detections per class, most frequent first."""
    counts = detections.groupBy("class_name").agg(F.count("*").alias("detections"))
    return counts.orderBy(F.desc("detections"), "class_name")


def count_by_class_and_tier(detections: DataFrame) -> DataFrame:
    """Count detections per class and tier."""
    return detections.groupBy("class_name", "tier").agg(
        F.count("*").alias("detections")
    )


def build_activity_rollup(detections: DataFrame) -> DataFrame:
    """Count rows, clips and sessions by date, tier and class, with subtotals and a grand total.

    `depth` is the number of grouping columns. Distinct counts are exact at every depth: rows
    are aggregated by clip, then by session, then by group.
    """
    levels = ["date", "tier", "class_name"]
    clip_cols = ["session_id", "clip_id", "clip_tier"]
    depth = sum(1 - F.grouping(name) for name in levels)
    return (
        detections.groupBy(*CLIP_KEY, "date", "class_name")
        .count()
        .withColumn("clip_tier", F.col("tier"))
        .groupingSets(
            [clip_cols + levels[:size] for size in range(len(levels) + 1)],
            *clip_cols,
            *levels,
        )
        .agg(depth.cast("int").alias("depth"), F.sum("count").alias("detections"))
        .groupBy("depth", *levels, "session_id")
        .agg(F.sum("detections").alias("detections"), F.count("*").alias("clips"))
        .groupBy("depth", *levels)
        .agg(
            F.sum("detections").alias("detections"),
            F.sum("clips").alias("clips"),
            F.count("*").alias("sessions"),
        )
    )


def build_weekly_profile(detections: DataFrame) -> DataFrame:
    """Count first detections of tracked objects per class, ISO weekday and UTC hour."""
    class_total = F.sum("sightings").over(Window.partitionBy("class_name"))
    return (
        detections.groupBy(*TRACK_KEY, "class_name")
        .agg(F.min("timestamp").alias("seen_at"))
        .groupBy(
            "class_name",
            (F.weekday(utc_day("seen_at")) + 1).alias("iso_weekday"),
            utc_hour("seen_at").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("sightings"))
        .withColumn("class_share", F.col("sightings") / class_total)
    )


def detect_volume_anomalies(
    detections: DataFrame,
    start_date: date,
    end_date: date,
    baseline_days: int = 14,
    z_threshold: int = 3,
) -> DataFrame:
    """Compare each class's daily clip count with a trailing baseline that includes zero-clip days.

    A day is `unusual` if it is more than `z_threshold` standard deviations from the baseline mean.
    The check uses integer arithmetic, so rounding never flags a day exactly at the threshold.
    """
    baseline_start = start_date - timedelta(days=baseline_days)
    in_range = F.col("date").between(baseline_start, end_date)

    # Out-of-range rows only establish that a class exists, so collapse them to one row per class.
    clip_day = F.when(in_range, F.struct("date", *CLIP_KEY))
    daily_counts = (
        detections.select("class_name", clip_day.alias("clip_day"))
        .distinct()
        .groupBy("class_name", F.col("clip_day.date").alias("date"))
        .count()
    )
    map_entry = F.when(F.col("date").isNotNull(), F.struct("date", "count"))
    zero_filled_counts = (
        daily_counts.groupBy("class_name")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("clips_on"))
        .withColumn(
            "date", F.explode(F.sequence(F.lit(baseline_start), F.lit(end_date)))
        )
        .withColumn("clips", F.zeroifnull(F.try_element_at("clips_on", "date")))
    )

    window = (
        Window.partitionBy("class_name").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    clips, total = (F.col(name).cast("decimal(16,0)") for name in ("clips", "total"))
    scaled_variance = F.col("squares") * baseline_days - total * total
    scaled_difference = clips * baseline_days - total
    return (
        zero_filled_counts.withColumns(
            {
                "total": F.sum("clips").over(window),
                "squares": F.sum(clips * clips).over(window),
            }
        )
        .filter(F.col("date").between(start_date, end_date))
        .select(
            "class_name",
            "date",
            "clips",
            (F.col("total") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
            (
                scaled_difference * scaled_difference > scaled_variance * z_threshold**2
            ).alias("unusual"),
        )
    )


def sweep_confidence_thresholds(detections: DataFrame, step_pct: int = 5) -> DataFrame:
    """Count the hit and near-miss clips in which each class meets each confidence threshold.

    Confidences are compared at their stored precision of four decimal places, because the float
    representation of 0.7 is slightly below 0.7.
    """
    scaled_peak = F.floor(F.max("confidence").cast("double") * 10_000 + 0.5)
    meets_threshold = F.col("peak_pct") >= F.col("threshold_pct")

    def count_tier_clips(tier: str) -> Column:
        return F.sum(
            F.when(meets_threshold & (F.col("tier") == tier), F.col("count")).otherwise(
                0
            )
        )

    return (
        detections.filter(
            F.col("tier").isin(HITS, NEAR_MISSES) & has_valid_confidence()
        )
        .groupBy(*CLIP_KEY, "class_name")
        .agg(F.floor(scaled_peak / 100).alias("peak_pct"))
        .groupBy("class_name", "tier", "peak_pct")
        .count()
        .withColumn(
            "threshold_pct", F.explode(F.lit(list(range(step_pct, 100, step_pct))))
        )
        .groupBy("class_name", "threshold_pct")
        .agg(
            count_tier_clips(HITS).alias("hit_clips"),
            count_tier_clips(NEAR_MISSES).alias("near_miss_clips"),
        )
        .withColumn(
            "hit_share",
            F.try_divide("hit_clips", F.col("hit_clips") + F.col("near_miss_clips")),
        )
    )


def compute_class_cooccurrence(detections: DataFrame) -> DataFrame:
    """Count the frames and clips in which each pair of classes co-occurs, and compute its `lift`.

    Each class's frames are first encoded as bitmasks. Pairs are then generated from the few classes
    in each 64-frame block rather than from objects, and one bitwise AND finds their shared frames.
    """
    masks = materialize(build_frame_bitmasks(detections, [*CLIP_KEY, "class_name"]))
    blocks = masks.groupBy(*CLIP_KEY, "first_frame")
    remaining_classes = F.slice("classes", F.col("index") + 2, F.size("classes"))
    pairs = (
        blocks.agg(
            F.sort_array(F.collect_list(F.struct("class_name", "mask"))).alias(
                "classes"
            )
        )
        .select("*", F.posexplode("classes").alias("index", "a"))
        .withColumn("b", F.explode(remaining_classes))
        .withColumn("shared", F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask"))))
        .filter(F.col("shared") > 0)
        .groupBy(
            F.col("a.class_name").alias("class_a"),
            F.col("b.class_name").alias("class_b"),
        )
        .agg(
            F.sum("shared").alias("frames"), F.count_distinct(*CLIP_KEY).alias("clips")
        )
    )
    frame_count = F.sum(F.bit_count("mask")).cast("double")
    frames_per_class = masks.groupBy("class_name").agg(frame_count)
    total_frames = blocks.agg(F.bit_or("mask").alias("mask")).agg(frame_count).scalar()
    lift = F.col("frames") * total_frames / (F.col("frames_a") * F.col("frames_b"))
    return (
        pairs.join(frames_per_class.toDF("class_a", "frames_a"), "class_a")
        .join(frames_per_class.toDF("class_b", "frames_b"), "class_b")
        .select("class_a", "class_b", "frames", "clips", lift.alias("lift"))
    )
