"""Ranks clips by how anomalous they are relative to their camera's baseline.

Each tracked object has four features: class, hour, position in the frame and speed. A camera's
baseline is the frequency of each feature value, smoothed towards the fleet-wide baseline when the
camera has little data. Baselines are leave-one-out, so a large clip cannot mask its own anomalies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.boxes import grid_cell, has_valid_box, length, midpoint
from framewell.functions.instants import utc_hour
from framewell.functions.keys import RAW_PREFIX, video_key
from framewell.operators.skew import join_aggregate
from framewell.schema import CLIP_KEY, TRACK_KEY
from framewell.sources.scratch import materialize

FEATURES = ("class", "hour", "position", "speed")

_HOURS_PER_BUCKET = 3
_CELL_PX = 240

# Weight of the fleet-wide prior, as a pseudocount of a camera's own objects.
_FLEET_PRIOR_WEIGHT = 10


def _count_clip_features(detections: DataFrame) -> DataFrame:
    """Count each clip's objects per `trait` and `value`."""
    x = F.when(has_valid_box(), midpoint("x1", "x2"))
    y = F.when(has_valid_box(), midpoint("y1", "y2"))
    extent = length(F.max(x) - F.min(x), F.max(y) - F.min(y))
    speed = F.try_divide(extent, F.max("frame_id") - F.min("frame_id"))
    cell = F.concat_ws(
        ",", grid_cell(F.avg(x), _CELL_PX), grid_cell(F.avg(y), _CELL_PX)
    )
    feature_exprs = {
        "class": F.col("class_name"),
        "hour": F.floor(utc_hour(F.min("timestamp")) / _HOURS_PER_BUCKET),
        "position": F.when(F.count(x) > 0, cell),
        "speed": F.floor(F.log2(1 + speed)),
    }
    return (
        detections.groupBy(*TRACK_KEY, "class_name")
        .agg(
            *(
                feature_exprs[feature].cast("string").alias(feature)
                for feature in FEATURES
            )
        )
        .unpivot(list(CLIP_KEY), list(FEATURES), "trait", "value")
        .dropna(subset="value")
        .groupBy(*CLIP_KEY, "trait", "value")
        .agg(F.count("*").alias("clip_count"))
        .withColumn(
            "clip_total",
            F.sum("clip_count").over(Window.partitionBy(*CLIP_KEY, "trait")),
        )
    )


def _compute_baseline_counts(
    feature_counts: DataFrame, scope: str, *keys: str
) -> DataFrame:
    """Count objects per value, as `{scope}_count`, and over all values, as `{scope}_total`."""
    count_col = f"{scope}_count"
    total_col = f"{scope}_total"
    return (
        feature_counts.groupBy(*keys, "trait", "value")
        .agg(F.sum("clip_count").alias(count_col))
        .withColumn(
            total_col, F.sum(count_col).over(Window.partitionBy(*keys, "trait"))
        )
    )


def _leave_one_out_frequency(
    scope: str, prior: Column | float, weight: float
) -> Column:
    count = F.col(f"{scope}_count") - F.col("clip_count")
    total = F.col(f"{scope}_total") - F.col("clip_total")
    return (count + prior * weight) / (total + weight)


def _with_rank(clips: DataFrame) -> DataFrame:
    """Rank clips within each session, sorting only the distinct scores (low cardinality)."""
    window = Window.partitionBy("session_id").orderBy(F.desc("score"))
    rank = F.sum("count").over(window) - F.col("count") + 1
    ranks = (
        clips.groupBy("session_id", "score")
        .count()
        .withColumn("place", rank)
        .drop("count")
    )
    return join_aggregate(clips, ranks, ["session_id", "score"])


def rank_unusual_clips(
    detections: DataFrame, raw_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Return every clip with its anomaly score, highest first.

    `{feature}_bits` is the mean surprisal of the clip's objects for one feature: each extra bit
    means the value is half as frequent for that camera. It is null if the feature can't be
    measured. `score` is the sum over features, `main_reason` is the feature that contributes most,
    and `place` is the clip's rank within its session.
    """
    feature_counts = materialize(_count_clip_features(detections))
    fleet_frequency = _leave_one_out_frequency("fleet", prior=0.1, weight=1)
    surprisal = -F.log2(
        _leave_one_out_frequency(
            "camera", prior=fleet_frequency, weight=_FLEET_PRIOR_WEIGHT
        )
    )
    weighted_surprisal = surprisal * F.col("clip_count") / F.col("clip_total")
    surprisal_cols = {feature: f"{feature}_bits" for feature in FEATURES}
    clips = materialize(
        feature_counts.join(
            _compute_baseline_counts(feature_counts, "fleet"), ["trait", "value"]
        )
        .join(
            _compute_baseline_counts(feature_counts, "camera", "session_id"),
            ["session_id", "trait", "value"],
        )
        .groupBy(*CLIP_KEY)
        .agg(
            *(
                F.round(
                    F.sum(F.when(F.col("trait") == feature, weighted_surprisal)), 3
                ).alias(name)
                for feature, name in surprisal_cols.items()
            )
        )
        .withColumn(
            "score", F.round(sum(map(F.zeroifnull, surprisal_cols.values())), 3)
        )
    )
    contributions = [
        F.struct(F.col(name).alias("bits"), F.lit(feature).alias("trait"))
        for feature, name in surprisal_cols.items()
    ]
    return (
        _with_rank(clips)
        .select(
            *CLIP_KEY,
            "score",
            "place",
            F.greatest(*contributions)["trait"].alias("main_reason"),
            *surprisal_cols.values(),
            video_key(raw_prefix).alias("ts_key"),
        )
        .orderBy(F.desc("score"), *CLIP_KEY)
    )
