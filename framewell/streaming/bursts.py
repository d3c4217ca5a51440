"""Sessionize each camera's detections into bursts separated by inactivity gaps.

Spark's session windows process all of a camera's rows in one task, and without a watermark they
only support complete output mode. This job instead aggregates by clip and time slot, which avoids
skew. Slot aggregates and bursts are stored by period (a fixed number of slots), and each
micro-batch recomputes only the bursts that overlap the periods around its rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.analytics.clips import span_and_count_aggs
from framewell.functions.instants import duration_to_micros, time_bucket
from framewell.operators.spans import span_merge_aggregates, assign_run_ids
from framewell.schema import CLIP_KEY
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import Location
from framewell.sources.scratch import materialize
from framewell.streaming.runner import RunningJob, start_stream

SLOTS_PER_PERIOD = 128

_SESSION_PERIOD_KEY = ["period", "session_id"]
_BURST_KEY = [*_SESSION_PERIOD_KEY, "started_at"]


def _period(timestamp_col: str, gap_micros: int, offset_micros: int = 0) -> Column:
    return time_bucket(
        F.unix_micros(timestamp_col) + offset_micros, SLOTS_PER_PERIOD * gap_micros
    )


def _explode_periods(
    spans_df: DataFrame, gap_micros: int, margin: int = 0
) -> DataFrame:
    """Explode each distinct span into one row per `period` within `margin` microseconds of it."""
    periods = F.sequence(
        _period("started_at", gap_micros, -margin),
        _period("ended_at", gap_micros, margin),
    )
    return spans_df.drop("period").distinct().withColumn("period", F.explode(periods))


def _aggregate_bursts(slots_df: DataFrame, gap_micros: int) -> DataFrame:
    runs_df = assign_run_ids(slots_df, "session_id", gap_micros, totals=[]).select(
        "session_id", "slot", "run"
    )
    return (
        slots_df.join(runs_df, ["session_id", "slot"])
        .groupBy("session_id", "run")
        .agg(
            *span_merge_aggregates(["detections"]),
            F.count_distinct("clip_id", "tier").alias("clips"),
        )
        .drop("run")
    )


def follow_bursts(
    detections: DataFrame,
    location: str | Location,
    inactivity_gap: timedelta = timedelta(seconds=30),
    **trigger: bool | str,
) -> RunningJob:
    """Maintain each session's bursts with their time span, row count and distinct clip count.

    A new burst starts after at least `inactivity_gap` with no detections. Bursts extended or merged
    by a late-arriving row are tombstoned in the same upsert that writes their replacement.
    """
    location = Location(detections.sparkSession, location)
    gap_micros = duration_to_micros(inactivity_gap)
    slot = time_bucket(F.unix_micros("timestamp"), gap_micros).alias("slot")
    totals_df = detections.groupBy(*CLIP_KEY, slot).agg(*span_and_count_aggs())
    totals_df = totals_df.withColumn("period", _period("started_at", gap_micros))
    slots_table = KeyedTable(
        location / "slots", totals_df.schema, ["period", *CLIP_KEY, "slot"]
    )
    schema = _explode_periods(
        _aggregate_bursts(slots_table.read(), gap_micros), gap_micros
    ).schema
    bursts_table = KeyedTable(location / "bursts", schema, _BURST_KEY)

    def read_live_rows(**filters: DataFrame | int) -> DataFrame:
        return bursts_table.read(**filters).dropna(subset="ended_at")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = (
            slots_table.upsert(batch_df, batch_id)
            .groupBy(*_SESSION_PERIOD_KEY)
            .agg(*span_merge_aggregates([]))
        )
        affected_periods_df = materialize(
            _explode_periods(spans_df, gap_micros, margin=gap_micros).select(
                *_SESSION_PERIOD_KEY
            )
        )
        existing_keys_df = materialize(
            _explode_periods(
                read_live_rows(before=batch_id, keys=affected_periods_df), gap_micros
            ).select(*_BURST_KEY)
        )

        # An affected burst consists of changed slots and existing bursts, so reading the periods
        # of both recomputes it in full.
        slots_df = materialize(
            slots_table.read(
                keys=affected_periods_df.unionByName(
                    existing_keys_df.select(*_SESSION_PERIOD_KEY)
                )
            )
        )
        recomputed_df = _explode_periods(
            _aggregate_bursts(slots_df, gap_micros), gap_micros
        ).join(affected_periods_df, _SESSION_PERIOD_KEY, "left_semi")
        bursts_table.upsert(
            _explode_periods(recomputed_df, gap_micros).join(
                existing_keys_df, _BURST_KEY, "full"
            ),
            batch_id,
        )

    def read_bursts() -> DataFrame:
        return (
            read_live_rows()
            .filter(F.col("period") == _period("started_at", gap_micros))
            .drop("period")
        )

    return RunningJob(
        start_stream(totals_df, upsert_batch, location / "_progress", **trigger),
        read_bursts,
    )
