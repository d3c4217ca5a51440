"""Plans that check for data quality issues and drift."""

from pyspark.sql import DataFrame, SparkSession

from framewell.analytics import quality
from framewell.functions.keys import RAW_PREFIX, discover_clips
from framewell.plans.inputs import NOW, detections, listing, raw_area
from framewell.sources.snapshot import read_table


def catalog_quality_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily counts of suspect values that pass load validation."""
    return quality.count_suspect_values(detections(spark, snapshot), now=NOW)


def clip_name_collisions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find clip IDs used in multiple tiers on the same day."""
    return quality.find_clip_id_collisions(detections(spark, snapshot))


def frame_clock_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check each clip for skipped frames and out-of-order timestamps."""
    return quality.check_frame_timing(detections(spark, snapshot))


def time_text_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the timestamp formats used in each camera session."""
    return quality.profile_timestamp_formats(read_table(spark, snapshot, "edge_feed"))


def packet_path_mismatch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find files whose packets and key refer to different clips, which links the wrong video."""
    files_df = raw_area(spark, snapshot).clip_files(RAW_PREFIX)
    return quality.find_path_mismatches(files_df, listing(spark, snapshot))


def packet_tag_census(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count all packet tags, including unknown ones, to detect wire format drift."""
    return quality.count_tags(
        discover_clips(read_table(spark, snapshot, "raw_objects"))
    )


def camera_fault_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarise the types and frequency of file faults per camera."""
    return quality.summarize_faults(raw_area(spark, snapshot).clip_files(RAW_PREFIX))
