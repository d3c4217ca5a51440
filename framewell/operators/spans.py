"""Merge and join time spans with inclusive `started_at` and `ended_at` bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.instants import micros_between, time_bucket
from framewell.operators.skew import join_aggregate

_BITS_PER_LEVEL = 4


def start_slot(gap_micros: int) -> Column:
    """Return the index of the time bucket, `gap_micros` wide, in which a span starts."""
    return time_bucket(F.unix_micros("started_at"), gap_micros)


def assign_run_ids(
    spans_df: DataFrame, key_col: str, gap_micros: int, totals: Sequence[str]
) -> DataFrame:
    """Sessionize spans into runs at least `gap_micros` apart, numbered from 1 per key.

    Spans starting in the same time bucket of that width always belong to the same run, so they are
    pre-aggregated, summing the `totals` columns. The window then sorts at most one row per bucket,
    however many spans a key has. Returns those pre-aggregated rows: `key_col`, `slot`, the span
    bounds, `totals` and `run`.
    """
    slots_df = spans_df.groupBy(key_col, start_slot(gap_micros).alias("slot")).agg(
        *span_merge_aggregates(totals)
    )
    window = Window.partitionBy(key_col).orderBy("slot")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(
        micros_between(max_previous_end, "started_at") >= gap_micros, F.lit(True)
    )
    return slots_df.withColumn("run", is_run_start).withColumn(
        "run", F.count_if("run").over(window)
    )


def span_merge_aggregates(totals: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that merge spans into one and sum the `totals` columns."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in totals),
    ]


def find_overlapping_pairs(
    spans_df: DataFrame, key_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Return each pair of overlapping spans within a key once, as `earlier` and `later`.

    Two spans overlap when the later one starts inside the earlier one. This range join uses time
    bins at several levels of increasing width. Each span is indexed by the one or two bins it
    overlaps at the finest level whose bins are wider than the span, and each start time is probed
    at every level its key uses. A span is therefore compared only with nearby start times, and even
    one that lasts decades because of a clock error produces at most two index rows.
    """
    start = F.unix_micros("span.started_at")
    end = F.unix_micros("span.ended_at")

    def to_bin(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("level") * _BITS_PER_LEVEL)

    level = F.ceil(F.length(F.bin(end - start)) / _BITS_PER_LEVEL).cast("int")
    spans_df = spans_df.select(
        key_col, F.struct("started_at", *id_cols, "ended_at").alias("span")
    )
    index_df = spans_df.withColumn("level", level).select(
        key_col,
        "level",
        F.explode(F.sequence(to_bin(start), to_bin(end))).alias("cell"),
        F.col("span").alias("earlier"),
    )
    levels_df = spans_df.groupBy(key_col).agg(F.collect_set(level).alias("levels"))
    probe_df = (
        join_aggregate(spans_df, levels_df, [key_col])
        .withColumn("level", F.explode("levels"))
        .select(
            key_col, "level", to_bin(start).alias("cell"), F.col("span").alias("later")
        )
    )
    return (
        index_df.join(probe_df, [key_col, "level", "cell"])
        .filter(F.col("earlier") < F.col("later"))
        .filter(F.col("later.started_at") <= F.col("earlier.ended_at"))
        .select(key_col, "earlier", "later")
    )
