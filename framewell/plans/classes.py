"""Plans that compute exact and approximate aggregates by object class."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from framewell.analytics import classes, estimates
from framewell.plans.inputs import TODAY, detections
from framewell.sources.scratch import create_scratch_folder


def class_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count detections per class, most frequent first."""
    return classes.class_counts(detections(spark, snapshot))


def class_tier_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count detections per class and tier."""
    return classes.count_by_class_and_tier(detections(spark, snapshot))


def activity_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count by day, tier and class, with subtotals and a grand total."""
    return classes.build_activity_rollup(detections(spark, snapshot))


def weekly_activity_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each class's activity by day of week and hour."""
    return classes.build_weekly_profile(detections(spark, snapshot))


def daily_volume_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag unusually high or low daily volumes per class, from 10 July to yesterday."""
    yesterday = TODAY - timedelta(days=1)
    return classes.detect_volume_anomalies(
        detections(spark, snapshot), date(2026, 7, 10), yesterday
    )


def confidence_threshold_sweep(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the hits and near misses that meet each trigger threshold, per class."""
    return classes.sweep_confidence_thresholds(detections(spark, snapshot))


def class_cooccurrence(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find classes that co-occur in a frame and compute the lift of each pair."""
    return classes.compute_class_cooccurrence(detections(spark, snapshot))


def approx_distinct_tracks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store daily sketches and estimate trailing 7-day distinct tracks and sessions per class."""
    sketches = estimates.DistinctCountSketches(create_scratch_folder(spark))
    sketches.update(detections(spark, snapshot))
    return sketches.trailing(days=7)


def approx_confidence_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate confidence quantiles per class and tier."""
    return estimates.estimate_confidence_quantiles(detections(spark, snapshot))


def approx_heavy_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the (session, class) pairs that account for at least 0.5% of catalog rows."""
    return estimates.find_heavy_hitter_sessions(
        detections(spark, snapshot), min_share=0.005
    )
