"""Plans that search, list and correlate clips."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from framewell.analytics import clips, sessions
from framewell.jobs.report import write_listing
from framewell.plans.inputs import NOW, TODAY, detections
from framewell.schema import HITS
from framewell.sources.scratch import create_scratch_folder
from framewell.sources.snapshot import read_table

# Parquet statistics exclude NaN, so without the isnan check, predicate pushdown on confidence
# could skip row groups that contain it.
DAILY_CONFIDENT_DETECTIONS_SQL = """
    SELECT date, class_name, count(*) AS detections, count(DISTINCT session_id) AS sessions
    FROM detections
    WHERE class_name IN (:first_class, :second_class)
      AND (confidence >= :least_confidence OR isnan(confidence))
      AND timestamp >= :since
      AND date >= CAST(:since AS DATE)
    GROUP BY date, class_name
"""


def clip_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """List every clip with its time span, row count, peak confidence, classes and video."""
    return clips.find_clips(detections(spark, snapshot))


def near_miss_clips(spark: SparkSession, snapshot: str) -> DataFrame:
    """List near-miss clips from the last seven days."""
    return clips.find_recent_near_misses(detections(spark, snapshot), days=7, now=NOW)


def near_miss_calendar(spark: SparkSession, snapshot: str) -> DataFrame:
    """List near-miss clips since the start of the day seven days ago."""
    return clips.find_near_misses_by_calendar_days(
        detections(spark, snapshot), days=7, today=TODAY
    )


def clips_by_class(spark: SparkSession, snapshot: str) -> DataFrame:
    """List clips containing a person, aggregating only the person detections."""
    return clips.find_clips(detections(spark, snapshot), class_name="person")


def clips_in_range(spark: SparkSession, snapshot: str) -> DataFrame:
    """List clips captured between noon on 10 July and noon on 20 July (UTC)."""
    since = datetime(2026, 7, 10, 12, tzinfo=UTC)
    until = datetime(2026, 7, 20, 12, tzinfo=UTC)
    return clips.find_clips(detections(spark, snapshot), since=since, until=until)


def clips_combined(spark: SparkSession, snapshot: str) -> DataFrame:
    """Combine tier, class and time filters to list hits containing a car in the last 30 days."""
    since = clips.days_before(30, NOW)
    return clips.find_clips(
        detections(spark, snapshot), tier=HITS, class_name="car", since=since
    )


def clip_search_batch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run all saved searches in a single scan."""
    searches_df = read_table(spark, snapshot, "clip_searches")
    return clips.run_searches(detections(spark, snapshot), searches_df)


def clip_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the printable clip listing for the last 30 days and return its lines."""
    recent_df = clips.filter_detections(
        detections(spark, snapshot), since=clips.days_before(30, NOW)
    )
    return write_listing(
        clips.summarize_clips(recent_df), create_scratch_folder(spark) / "listing"
    )


def top_clips_per_class(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top 10 clips by confidence per class and tier."""
    return clips.rank_top_clips(detections(spark, snapshot), places=10)


def detections_preview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the first 100 catalog rows in a deterministic order."""
    return clips.preview(detections(spark, snapshot), rows=100)


def bound_sql_query(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count daily high-confidence detections of two classes using parameterized SQL."""
    params = {
        "first_class": "person",
        "second_class": "cart, 'flat'",
        "least_confidence": 0.5,
        "since": datetime(2026, 7, 20, 12, tzinfo=UTC),
    }
    return clips.run_sql(
        detections(spark, snapshot), DAILY_CONFIDENT_DETECTIONS_SQL, params
    )


def session_overview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarise each camera session."""
    return sessions.summarize_sessions(detections(spark, snapshot))


def activity_episodes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge clips at most five minutes apart into episodes, so each event is reviewed once."""
    return sessions.build_activity_episodes(detections(spark, snapshot))


def overlapping_clips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find clips in the same session whose time spans overlap."""
    return sessions.overlapping_clips(detections(spark, snapshot))


def near_miss_next_hit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the next hit within 10 minutes of each near miss, if any."""
    return sessions.find_next_hits(detections(spark, snapshot))
