"""Raw area storage and ingestion metrics, computed from listings and ledger entries."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.functions.instants import (
    MICROS_PER_SECOND,
    as_utc,
    micros_between,
    utc_day,
)
from framewell.functions.keys import (
    CLIP_EXTENSION,
    RAW_PREFIX,
    VIDEO_EXTENSION,
    normalize_prefix,
    clip_key,
    is_clip_key,
    is_video_key,
    split_key,
    strip_extension,
)
from framewell.operators.ranks import exact_percentiles
from framewell.schema import CLIP_KEY
from framewell.sources.scratch import materialize

_LATENCY_PERCENTILES = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}


def summarize_storage_usage(
    listing: DataFrame, keep_from: datetime, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Aggregate object counts and sizes by session and kind (clip, video or other).

    Objects modified before `keep_from` are also counted as expired.
    """
    key = F.col("key")
    is_expired = F.col("modified_at") < as_utc(keep_from)
    kind = (
        F.when(is_clip_key(key, prefix), "clip")
        .when(is_video_key(key, prefix), "video")
        .otherwise("other")
    )
    return (
        listing.filter(key.startswith(normalize_prefix(prefix)))
        .groupBy(split_key(key, prefix)[0].alias("session_id"), kind.alias("kind"))
        .agg(
            F.count("*").alias("objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(is_expired).alias("expired_objects"),
            F.sum(F.when(is_expired, F.col("size_bytes")).otherwise(0)).alias(
                "expired_bytes"
            ),
            F.max("modified_at").alias("last_upload"),
        )
    )


def pair_uploads(listing: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the upload times `clip_at` and `video_at` per `stem` (key without its extension)."""
    key = F.col("key")
    is_clip = key.endswith(CLIP_EXTENSION)
    return (
        listing.filter(is_clip_key(key, prefix) | is_video_key(key, prefix))
        .groupBy(strip_extension(key).alias("stem"))
        .agg(
            F.max(F.when(is_clip, F.col("modified_at"))).alias("clip_at"),
            F.max(F.when(~is_clip, F.col("modified_at"))).alias("video_at"),
        )
    )


def find_unpaired_objects(listing: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """List clip files without a video and videos without a clip file."""
    has_clip = F.col("clip_at").isNotNull()
    clip_file_key, video_file_key = (
        F.concat("stem", F.lit(ext)) for ext in (CLIP_EXTENSION, VIDEO_EXTENSION)
    )
    return (
        pair_uploads(listing, prefix)
        .filter(has_clip != F.col("video_at").isNotNull())
        .select(
            F.when(has_clip, clip_file_key).otherwise(video_file_key).alias("key"),
            F.when(has_clip, "video").otherwise("clip_file").alias("missing"),
            F.when(has_clip, video_file_key)
            .otherwise(clip_file_key)
            .alias("expected_key"),
            F.coalesce("clip_at", "video_at").alias("modified_at"),
        )
    )


def reconcile(
    listing: DataFrame,
    ledger_entries: DataFrame,
    detections: DataFrame,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Reconcile the raw area, ledger and catalog by key, without decoding any files.

    The `finding` is `unrecorded` (catalog rows but no ledger entry), `pending` (no ledger entry),
    `source_gone` (no raw file), `rows_missing` (a non-empty file in the ledger with no catalog
    rows) or `ok`.
    """
    clip_files = listing.filter(is_clip_key(F.col("key"), prefix)).select(
        "key", "size_bytes"
    )
    ledger_keys = ledger_entries.select("key", F.lit(True).alias("marked"))
    catalog_counts = (
        detections.groupBy(*CLIP_KEY)
        .count()
        .select(clip_key(prefix).alias("key"), "count")
    )
    has_rows = F.col("catalog_rows") > 0
    finding = (
        F.when(~F.col("in_ledger") & has_rows, "unrecorded")
        .when(~F.col("in_ledger"), "pending")
        .when(~F.col("in_raw"), "source_gone")
        .when(~has_rows & (F.col("size_bytes") > 0), "rows_missing")
        .otherwise("ok")
    )
    return (
        clip_files.unionByName(ledger_keys, allowMissingColumns=True)
        .unionByName(catalog_counts, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            (F.count("size_bytes") > 0).alias("in_raw"),
            (F.count("marked") > 0).alias("in_ledger"),
            F.zeroifnull(F.sum("count")).alias("catalog_rows"),
            F.max("size_bytes").alias("size_bytes"),
        )
        .select("key", "in_raw", "in_ledger", "catalog_rows", finding.alias("finding"))
    )


def compute_load_latency(
    listing: DataFrame, ledger_entries: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum load latency per upload date."""
    clip_files = listing.filter(is_clip_key(F.col("key"), prefix))
    clip_files = clip_files.withColumn("upload_date", utc_day("modified_at"))
    latencies = materialize(
        clip_files.join(ledger_entries.distinct(), "key")
        .filter(F.col("processed_at") >= F.col("modified_at"))
        .groupBy("key", "upload_date")
        .agg(F.min(micros_between("modified_at", "processed_at")).alias("wait"))
        .drop("key")
    )
    counts = (
        clip_files.unionByName(latencies, allowMissingColumns=True)
        .groupBy("upload_date")
        .agg(F.count("key").alias("files"), F.count("wait").alias("loaded"))
    )
    latency_aggs = [
        F.max(
            F.when(F.col("percent") == percent, F.col("wait") / MICROS_PER_SECOND)
        ).alias(name)
        for name, percent in _LATENCY_PERCENTILES.items()
    ]
    percentiles = exact_percentiles(
        latencies, "upload_date", "wait", list(_LATENCY_PERCENTILES.values())
    )
    return counts.join(
        percentiles.groupBy("upload_date").agg(*latency_aggs), "upload_date", "left"
    )


def compute_load_backlog(
    listing: DataFrame,
    ledger_entries: DataFrame,
    start_date: date,
    end_date: date,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Compute the end-of-day backlog of pending clip files for each day in an inclusive range.

    A ledger entry without a timestamp is treated as loaded before the range. Files with the same
    first and last pending day are aggregated before being exploded into one row per day.
    """
    load_date = F.coalesce(utc_day("processed_at"), F.lit(start_date))
    last_pending_dates = ledger_entries.groupBy("key").agg(
        F.date_sub(F.min(load_date), 1).alias("eve_of_load")
    )
    pending_intervals = (
        listing.filter(is_clip_key(F.col("key"), prefix))
        .join(last_pending_dates, "key", "left")
        .groupBy(
            F.greatest(utc_day("modified_at"), F.lit(start_date)).alias("first_day"),
            F.least("eve_of_load", F.lit(end_date)).alias("last_day"),
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("modified_at").alias("oldest_upload"),
        )
    )
    full_range = listing.sparkSession.range(1, numPartitions=1).select(
        F.lit(start_date).alias("first_day"), F.lit(end_date).alias("last_day")
    )
    return (
        pending_intervals.unionByName(full_range, allowMissingColumns=True)
        .filter(F.col("first_day") <= F.col("last_day"))
        .withColumn("date", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("date")
        .agg(
            F.zeroifnull(F.sum("files")).alias("files"),
            F.zeroifnull(F.sum("total_bytes")).alias("total_bytes"),
            F.min("oldest_upload").alias("oldest_upload"),
        )
    )
