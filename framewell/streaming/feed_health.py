"""Hourly counts of rejected, late and resent records in the live feed.

A record counts as resent if a duplicate with a smaller `feed_id` exists, and that duplicate may
arrive later. The job therefore stores the first occurrence of each payload. When a batch contains
an earlier one, the previous first occurrence is reclassified as a resend in its own hour.
Duplicates share a capture date, so each batch only reads the stored records for its own dates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.functions.instants import (
    truncate_to_hour,
    duration_to_micros,
    micros_between,
    utc_day,
)
from framewell.operators.validate import validate_loadable
from framewell.schema import EDGE_FEED
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import Location
from framewell.sources.scratch import materialize
from framewell.streaming.runner import RunningJob, start_stream

_INGEST_METADATA_COLUMNS = ("feed_id", "received_at")
_DEDUP_KEY = ["date", "fingerprint"]
_COUNT_COLUMNS = ("received", "rejected", "late", "resent")


def _fingerprint() -> Column:
    """Hash the camera payload, excluding ingest metadata. Adding zero normalizes -0.0 to 0.0."""
    payload = {
        name: F.col(name)
        for name in EDGE_FEED.names
        if name not in _INGEST_METADATA_COLUMNS
    }
    payload["confidence"] += 0.0
    payload["bbox"] = F.transform("bbox", lambda coord: coord + 0.0)
    payload_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in payload.items()))
    )
    return F.unhex(F.sha2(payload_json, 256))


def _count_by_hour(records_df: DataFrame) -> DataFrame:
    """Count records per hour, provisionally counting every loadable record as a resend."""
    return records_df.groupBy("hour_start").agg(
        F.count("*").alias("received"),
        F.count_if(F.col("fingerprint").isNull()).alias("rejected"),
        F.count_if("is_late").alias("late"),
        F.count("fingerprint").alias("resent"),
    )


def _find_new_first_occurrences(
    records_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return each new first occurrence, with the hour of the record it supersedes, if any."""
    earliest_df = (
        records_df.dropna(subset="fingerprint")
        .groupBy(*_DEDUP_KEY)
        .agg(
            *(
                F.min_by(name, "feed_id").alias(name)
                for name in ("feed_id", "hour_start")
            )
        )
    )
    previous_df = existing_df.select(
        *_DEDUP_KEY,
        F.col("feed_id").alias("former_id"),
        F.col("hour_start").alias("former_hour"),
    )
    return (
        earliest_df.join(previous_df, _DEDUP_KEY, "left")
        .filter(F.col("former_id").isNull() | (F.col("feed_id") < F.col("former_id")))
        .drop("former_id")
    )


def _compute_resend_corrections(first_seen_df: DataFrame) -> DataFrame:
    """Return hourly `resent` deltas: -1 per new first occurrence, +1 per superseded record."""
    superseded_df = first_seen_df.dropna(subset="former_hour").select(
        "former_hour", F.lit(1)
    )
    return first_seen_df.select("hour_start", F.lit(-1).alias("resent")).union(
        superseded_df
    )


def _apply_count_deltas(counts_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Add the deltas to the stored counts and return only the affected hours."""
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        deltas_df.withColumn("changed", F.lit(True))
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(*sum_exprs, F.bool_or("changed").alias("changed"))
        .filter("changed")
    )


def follow_feed_health(
    feed: DataFrame,
    location: str | Location,
    max_delay: timedelta = timedelta(minutes=10),
    **trigger: bool | str,
) -> RunningJob:
    """Maintain `received`, `rejected`, `late` and `resent` counts per UTC hour of arrival.

    Only loadable records count as resent or late. A record is late if it was received more than
    `max_delay` after capture.
    """
    location = Location(feed.sparkSession, location)
    is_loadable = F.col("reason").isNull()
    is_late = micros_between("time.instant", "received_at") > duration_to_micros(
        max_delay
    )
    validated_df = validate_loadable(feed).select(
        utc_day("time.instant").alias("date"),
        F.when(is_loadable, _fingerprint()).alias("fingerprint"),
        "feed_id",
        truncate_to_hour("received_at").alias("hour_start"),
        (is_loadable & is_late).alias("is_late"),
    )
    template_df = validated_df.drop("is_late").withColumn(
        "former_hour", F.col("hour_start")
    )
    first_seen_table = KeyedTable(
        location / "originals", template_df.schema, _DEDUP_KEY
    )
    counts_table = KeyedTable(
        location / "hours", _count_by_hour(validated_df).schema, ["hour_start"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        existing_df = first_seen_table.read(before=batch_id, keys=batch_df)
        first_seen_df = first_seen_table.upsert(
            _find_new_first_occurrences(batch_df, existing_df), batch_id
        )
        deltas_df = _count_by_hour(batch_df).unionByName(
            _compute_resend_corrections(first_seen_df), allowMissingColumns=True
        )
        counts_table.upsert(
            _apply_count_deltas(counts_table.read(before=batch_id), deltas_df), batch_id
        )

    return RunningJob(
        start_stream(validated_df, upsert_batch, location / "_progress", **trigger),
        counts_table.read,
    )
