"""Plans that analyze tracked objects and their positions in the frame."""

from pyspark.sql import DataFrame, SparkSession

from framewell.analytics import scenes, tracks
from framewell.analytics.reassociation import rebuild_tracks
from framewell.analytics.stitching import stitch_tracks
from framewell.analytics.suppression import suppress_boxes
from framewell.plans.inputs import detections


def track_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per track with its class, lifetime and best frame."""
    return tracks.summarize_tracks(detections(spark, snapshot))


def track_motion(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the distance traveled and speed of each tracked object."""
    return tracks.track_motion(detections(spark, snapshot))


def track_gap_fill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Interpolate bounding boxes across gaps of up to ten frames to keep overlays stable."""
    return tracks.fill_gaps(detections(spark, snapshot))


def track_class_switches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count class switches within tracks to show which classes the detector confuses."""
    return tracks.count_class_switches(detections(spark, snapshot))


def line_crossings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the objects that cross the frame's center line, by session, day and direction."""
    return tracks.line_crossings(detections(spark, snapshot))


def track_stitching(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stitch together track fragments that belong to the same object."""
    return stitch_tracks(detections(spark, snapshot))


def track_reassociation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reassign a track ID to every detection using only the bounding boxes."""
    return rebuild_tracks(detections(spark, snapshot))


def box_suppression(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply non-maximum suppression to keep one bounding box per object."""
    return suppress_boxes(detections(spark, snapshot))


def frame_occupancy(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each clip's peak-occupancy frame and mean object count."""
    return scenes.compute_frame_occupancy(detections(spark, snapshot))


def position_heatmap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a heatmap of detection positions and confidence for each class."""
    return scenes.build_position_heatmap(detections(spark, snapshot))


def hotspot_regions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find each camera's high-activity regions, such as lanes and doorways."""
    return scenes.find_hotspot_regions(detections(spark, snapshot))


def close_encounters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find events where a person and a vehicle come within 100 pixels of each other."""
    return scenes.close_encounters(detections(spark, snapshot))
