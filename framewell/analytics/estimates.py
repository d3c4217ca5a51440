"""Queries backed by sketches whose size does not grow with the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructType

from framewell.functions.numbers import is_finite
from framewell.schema import TRACK_KEY
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import Location

# A sketch has 2**14 registers: at most 16 KB, and a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_SKETCH_KEY_COLUMNS = {"tracks": TRACK_KEY, "sessions": ("session_id",)}
_DAILY_SKETCH_SCHEMA = (
    StructType()
    .add("date", DateType())
    .add("class_name", StringType())
    .add("tracks", BinaryType())
    .add("sessions", BinaryType())
)


class DistinctCountSketches:
    """Persisted HyperLogLog sketches of tracks and sessions per date and class."""

    def __init__(self, location: Location) -> None:
        self._table = KeyedTable(location, _DAILY_SKETCH_SCHEMA, ["date"])

    def update(self, detections: DataFrame) -> None:
        """Build and upsert sketches by date. `detections` must contain all rows for its dates."""
        sketches = [
            F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
            for name, columns in _SKETCH_KEY_COLUMNS.items()
        ]
        tracks = detections.select("date", "class_name", *TRACK_KEY).distinct()
        self._table.upsert(tracks.groupBy("date", "class_name").agg(*sketches))

    def trailing(self, days: int = 7) -> DataFrame:
        """Estimate distinct `tracks` and `sessions` over the `days` days ending on each stored date."""
        estimates = [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_KEY_COLUMNS
        ]
        return (
            self._table.read()
            .withColumn("age", F.explode(F.lit(list(range(days)))))
            .groupBy(F.date_add("date", "age").alias("date"), "class_name")
            .agg(*estimates, F.min("age").alias("age"))
            .filter(F.col("age") == 0)
            .drop("age")
        )


def estimate_confidence_quantiles(
    detections: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of finite confidences per class and tier, with 1/`accuracy` rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        detections.filter(is_finite("confidence"))
        .groupBy("class_name", "tier")
        .agg(
            F.count("*").alias("detections"),
            F.percentile_approx("confidence", fractions, accuracy).alias("confidence"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "class_name",
            "tier",
            "detections",
            F.inline(F.arrays_zip("pct", "confidence")),
        )
        .select("class_name", "tier", "pct", "detections", "confidence")
    )


def find_heavy_hitter_sessions(
    detections: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the (session, class) pairs that account for at least `min_share` of all rows.

    The first scan finds candidates with about 2/`min_share` counters (Misra and Gries, 1982) and
    has no false negatives. The second counts the candidates exactly and all other rows as one group.
    """
    pair_hash = F.xxhash64("session_id", "class_name")
    (candidate_hashes,) = (
        detections.select(pair_hash.alias("pair"))
        .freqItems(["pair"], min_share / 2)
        .first()
    )
    candidate_key = F.when(
        pair_hash.isin(candidate_hashes), F.struct("session_id", "class_name")
    )
    counts = detections.groupBy(candidate_key.alias("pair")).agg(
        F.count("*").alias("detections")
    )
    total = F.sum("detections").over(Window.partitionBy()).alias("total_rows")
    return (
        counts.select("*", total)
        .filter(
            F.isnotnull("pair")
            & (F.col("detections") / F.col("total_rows") >= min_share)
        )
        .select("pair.*", "detections", "total_rows")
    )
