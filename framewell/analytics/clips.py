"""Clip search and summary queries.

Filters are applied to detections before aggregation. With a class filter, a clip's count, peak
confidence and time span cover only that class, and a time bound inside a clip truncates its summary.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.instants import (
    MICROS_PER_MINUTE,
    as_utc,
    resolve_now,
    time_bucket,
    resolve_today,
)
from framewell.functions.keys import RAW_PREFIX, video_key
from framewell.functions.numbers import has_valid_confidence
from framewell.schema import CLIP_KEY, CLIP_DAY_KEY, DETECTIONS, NEAR_MISSES
from framewell.session import configure

# Pre-aggregate by minute only if saved-search time bounds split at most this many minute buckets.
MAX_CUT_MINUTES = 1000


def days_before(days: int, now: datetime | None = None) -> datetime:
    """Return the timestamp `days` * 24 hours before `now`."""
    return resolve_now(now) - timedelta(days=days)


def filter_detections(
    detections: DataFrame,
    *,
    tier: str | None = None,
    class_name: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return rows matching all given filters; `since` is inclusive and `until` is exclusive.

    Only None disables a filter. Time bounds are also applied to `date` to enable partition
    pruning on a stored catalog.
    """
    filtered = detections
    if tier is not None:
        filtered = filtered.filter(F.col("tier") == tier)
    if class_name is not None:
        filtered = filtered.filter(F.col("class_name") == class_name)
    if since is not None:
        since = as_utc(since)
        filtered = filtered.filter(
            (F.col("timestamp") >= since) & (F.col("date") >= since.date())
        )
    if until is not None:
        until = as_utc(until)
        filtered = filtered.filter(
            (F.col("timestamp") < until) & (F.col("date") <= until.date())
        )
    return filtered


def span_and_count_aggs() -> list[Column]:
    """Return aggregate expressions for `started_at`, `ended_at` and `detections`."""
    return [
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("detections"),
    ]


def _summarize_clip_classes(
    detections: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    # Fixed-width aggregates stay in whole-stage codegen, so class names are collected later.
    return detections.groupBy(*CLIP_KEY, "class_name", *extra_group_cols).agg(
        *span_and_count_aggs(), F.max("confidence").alias("peak_confidence")
    )


def merge_summaries(
    partial_summaries: DataFrame, group_cols: Sequence[str], raw_prefix: str
) -> DataFrame:
    """Merge partial summaries, each covering a single `class_name`, into clip summaries."""
    return (
        partial_summaries.groupBy(*group_cols)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("detections").alias("detections"),
            F.max("peak_confidence").alias("peak_confidence"),
            F.sort_array(F.collect_set("class_name")).alias("classes"),
        )
        .withColumn("ts_key", video_key(raw_prefix))
    )


def summarize_clips(detections: DataFrame, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """Return each clip's time span, row count, peak confidence, sorted classes and video key."""
    return merge_summaries(_summarize_clip_classes(detections), CLIP_KEY, raw_prefix)


def summarize_clip_days(detections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `detections`, `first_at`, `last_at` and any `extra_aggs` per clip and date."""
    return detections.groupBy(*CLIP_DAY_KEY).agg(
        F.count("*").alias("detections"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        *extra_aggs,
    )


def sort_newest_first(clips: DataFrame) -> DataFrame:
    """Sort by `started_at` descending, breaking ties by the available clip key columns."""
    key_cols = [name for name in CLIP_KEY if name in clips.columns]
    return clips.orderBy(F.desc("started_at"), *key_cols)


def find_clips(
    detections: DataFrame,
    *,
    tier: str | None = None,
    class_name: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    raw_prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Summarize the clips with rows matching the filters, newest first."""
    filtered = filter_detections(
        detections, tier=tier, class_name=class_name, since=since, until=until
    )
    return sort_newest_first(summarize_clips(filtered, raw_prefix))


def find_recent_near_misses(
    detections: DataFrame,
    days: int = 7,
    now: datetime | None = None,
    raw_prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Summarize near misses from the last `days` * 24 hours, including any future-dated ones."""
    since = days_before(days, now)
    return find_clips(detections, tier=NEAR_MISSES, since=since, raw_prefix=raw_prefix)


def find_near_misses_by_calendar_days(
    detections: DataFrame, days: int = 7, today: date | None = None
) -> DataFrame:
    """List near misses since the start of the UTC day `days` days ago, newest first."""
    start_date = resolve_today(today) - timedelta(days=days)
    return sort_newest_first(
        detections.filter(
            (F.col("tier") == NEAR_MISSES) & (F.col("date") >= start_date)
        )
        .groupBy("session_id", "clip_id")
        .agg(
            F.count("*").alias("detections"),
            F.max("confidence").alias("peak_confidence"),
            F.min("timestamp").alias("started_at"),
        )
    )


def _search_time_bucket(searches: DataFrame) -> Column:
    """Bucket `timestamp` so that no search's time bound splits a bucket."""
    bound_micros = F.unix_micros("bound")
    row_micros = F.unix_micros("timestamp")
    split_minutes = (
        searches.select(F.explode(F.array("since_at", "until_at")).alias("bound"))
        .filter(bound_micros % MICROS_PER_MINUTE != 0)
        .select(time_bucket(bound_micros, MICROS_PER_MINUTE))
        .distinct()
        .take(MAX_CUT_MINUTES + 1)
    )
    if len(split_minutes) > MAX_CUT_MINUTES:
        return row_micros
    minute = time_bucket(row_micros, MICROS_PER_MINUTE)
    return F.when(minute.isin([m for (m,) in split_minutes]), row_micros).otherwise(
        minute * MICROS_PER_MINUTE
    )


def run_searches(
    detections: DataFrame, searches: DataFrame, raw_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Run multiple saved searches in one scan, returning a summary per `search_id` and clip.

    Within a time bucket that no bound splits, all rows of a clip and class match the same searches.
    Rows are therefore pre-aggregated per bucket, then equi-joined to the searches on the four
    combinations of exact and wildcard tier and class.
    """

    def build_join_key(tier: Column, class_name: Column) -> Column:
        return F.struct(tier.alias("tier"), class_name.alias("class_name"))

    tier = F.col("tier")
    class_name = F.col("class_name")
    wildcard = F.lit(None).cast("string")
    join_keys = [
        build_join_key(t, c) for t in (tier, wildcard) for c in (class_name, wildcard)
    ]
    search_filters = searches.select(
        "search_id",
        build_join_key(tier, class_name).alias("pattern"),
        "since_at",
        "until_at",
    )
    matches = (
        _summarize_clip_classes(
            detections, _search_time_bucket(searches).alias("period")
        )
        .withColumn("pattern", F.explode(F.array(*join_keys)))
        .join(search_filters, "pattern")
        .filter(F.col("since_at").isNull() | (F.col("started_at") >= F.col("since_at")))
        .filter(F.col("until_at").isNull() | (F.col("started_at") < F.col("until_at")))
    )
    return merge_summaries(matches, ["search_id", *CLIP_KEY], raw_prefix)


def peak_detection_agg() -> Column:
    """Aggregate to a struct of the highest valid `confidence` and the earliest frame that has it."""
    candidate = F.struct(
        "confidence", (-F.col("frame_id")).alias("earliness"), "frame_id"
    )
    return F.max(F.when(has_valid_confidence(), candidate))


def rank_top_clips(
    detections: DataFrame, places: int = 10, raw_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Return the top `places` clips by peak confidence per class and tier, with their peak frames."""
    # Spark applies the limit in each task before the shuffle, so frequent classes don't cause skew.
    rank_window = Window.partitionBy("class_name", "tier").orderBy(
        F.desc("peak_confidence"), "session_id", "clip_id"
    )
    return (
        detections.filter(has_valid_confidence())
        .groupBy(*CLIP_KEY, "class_name")
        .agg(peak_detection_agg().alias("best"))
        .withColumn("peak_confidence", F.col("best.confidence"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "class_name",
            "tier",
            "place",
            "session_id",
            "clip_id",
            "peak_confidence",
            "best.frame_id",
            video_key(raw_prefix).alias("ts_key"),
        )
    )


def preview(detections: DataFrame, rows: int = 100) -> DataFrame:
    """Return the first rows sorted by all columns, so the result is independent of storage order."""
    return detections.orderBy(*DETECTIONS.names).limit(rows)


def run_sql(
    detections: DataFrame, statement: str, parameters: Mapping | Sequence | None = None
) -> DataFrame:
    """Run a SQL statement against the `detections` view in UTC, binding `:name` or `?` parameters.

    Values are never interpolated into the SQL text. Naive datetimes are treated as UTC.
    """

    def normalize_param(value: object) -> object:
        return as_utc(value) if isinstance(value, datetime) else value

    if isinstance(parameters, Mapping):
        values = {name: normalize_param(value) for name, value in parameters.items()}
    else:
        values = [normalize_param(value) for value in parameters or ()]
    detections.createOrReplaceTempView("detections")
    return configure(detections.sparkSession).sql(statement, args=values)
