"""Dwell-time alerts: one alert per object that stays in a monitored zone of the frame."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.functions.boxes import Zone, select_boxes_with_centres
from framewell.functions.instants import duration_to_micros, micros_between
from framewell.functions.keys import RAW_PREFIX, video_key
from framewell.schema import TRACK_KEY
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import Location
from framewell.sources.scratch import materialize
from framewell.streaming.runner import RunningJob, start_stream


def follow_dwell_alerts(
    detections: DataFrame,
    location: str | Location,
    zone: Zone,
    min_dwell: timedelta = timedelta(seconds=2),
    raw_prefix: str = RAW_PREFIX,
    **trigger: bool | str,
) -> RunningJob:
    """Maintain one alert per track whose detections in `zone` span at least `min_dwell`.

    An alert is inserted by the micro-batch in which its track first qualifies, and that batch ID is
    stored in `raised_in_batch`. Later rows update its timestamps and count but never re-raise it.
    """
    location = Location(detections.sparkSession, location)
    dwell_df = (
        select_boxes_with_centres(detections, zone)
        .groupBy(*TRACK_KEY)
        .agg(
            F.min("timestamp").alias("entered_at"),
            F.max("timestamp").alias("last_seen_at"),
            F.count("*").alias("detections"),
        )
        .filter(
            micros_between("entered_at", "last_seen_at")
            >= duration_to_micros(min_dwell)
        )
        .withColumn("ts_key", video_key(raw_prefix))
    )
    schema = dwell_df.withColumn("raised_in_batch", F.lit(None).cast("long")).schema
    alerts_table = KeyedTable(location, schema, TRACK_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        existing_df = alerts_table.read(before=batch_id, keys=batch_df).select(
            *TRACK_KEY, "raised_in_batch"
        )
        updates_df = batch_df.join(existing_df, list(TRACK_KEY), "left").fillna(
            batch_id, "raised_in_batch"
        )
        alerts_table.upsert(updates_df, batch_id)

    query = start_stream(dwell_df, upsert_batch, location / "_progress", **trigger)
    return RunningJob(query, alerts_table.read)
