"""Greedy non-maximum suppression (NMS), which keeps one box per object.

Whether a box is kept depends on all higher-confidence boxes of the same frame and class, which no
built-in function can express. Spark therefore sorts each group by confidence and NumPy runs NMS.

Very dense frames are first split into independent clusters of overlapping boxes using a grid
index. A cluster that is still too large for one task is processed in multiple passes. The result
is the same either way.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.boxes import has_valid_box, intersection_over_union
from framewell.functions.numbers import has_valid_confidence
from framewell.operators.components import connected_components
from framewell.operators.skew import split_hot_keys
from framewell.schema import CLIP_KEY, CORNER_COLUMNS, DETECTIONS, FRAME_KEY
from framewell.sources.scratch import materialize

# The largest rank limit that Spark pushes down into each task before a window's shuffle.
BOXES_PER_PASS = 1000

# Neighbouring frames are shuffled together, because their rows compress well.
_FRAMES_PER_BUCKET = 16

# Each box is compared with many others, so it counts as this many rows when detecting hot keys.
_BOX_WEIGHT = 128

# For clustering, boxes whose corners match at this precision (relative to box size) form one stack.
_STACK_BITS = 3

_GROUP_COLUMNS = [*FRAME_KEY, "class_name", "cluster"]
_PRIORITY_COLUMNS = ["weakness", "track_id", *CORNER_COLUMNS, "timestamp"]


def _compute_iou(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute element-wise `intersection_over_union` for two (4, n) arrays of box corners."""
    intersection = (
        (np.minimum(a[2:], b[2:]) - np.maximum(a[:2], b[:2])).clip(min=0).prod(axis=0)
    )
    return intersection / (
        (a[2:] - a[:2]).prod(axis=0) + (b[2:] - b[:2]).prod(axis=0) - intersection
    )


def _greedy_nms(
    group_ids: np.ndarray, corners: np.ndarray, max_overlap: float
) -> np.ndarray:
    """Return the NMS keep mask for all groups at once, given boxes sorted by group and priority."""
    keep_mask = np.zeros(len(group_ids), bool)
    remaining = np.arange(len(group_ids))
    while len(remaining):
        is_best = np.append(True, group_ids[remaining[1:]] != group_ids[remaining[:-1]])
        keep_mask[remaining[is_best]] = True
        best = remaining[is_best][is_best.cumsum()[~is_best] - 1]
        others = remaining[~is_best]
        remaining = others[
            _compute_iou(corners[:, others], corners[:, best]) <= max_overlap
        ]
    return keep_mask


def _frame_bucket_keys() -> list[Column | str]:
    return [*CLIP_KEY, F.floor(F.col("frame_id") / _FRAMES_PER_BUCKET)]


def _apply_nms(boxes: DataFrame, max_overlap: float) -> DataFrame:
    def compute_keep_masks(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        group_ids = np.empty(0, np.int64)
        corners = np.empty((len(CORNER_COLUMNS), 0))
        for batch_group_ids, *batch_corners in batches:
            carryover_count = len(group_ids)
            group_ids = np.append(group_ids, batch_group_ids)
            corners = np.append(corners, batch_corners, axis=1)
            keep_mask = _greedy_nms(group_ids, corners, max_overlap)
            yield pa.array(keep_mask[carryover_count:])

            # The last group may continue in the next batch, where its kept boxes can suppress others.
            carryover_mask = keep_mask & (group_ids == group_ids[-1:])
            group_ids = group_ids[carryover_mask]
            corners = corners[:, carryover_mask]

    # The result depends on preceding rows, so Spark must not push this filter below the sort.
    nms_udf = F.arrow_udf(compute_keep_masks, "boolean").asNondeterministic()

    # A numeric sort prefix avoids most string comparisons and keeps a clip's rows together.
    sort_prefix = F.shiftleft(F.hash(*CLIP_KEY).cast("long"), 32) + F.col("frame_id")
    return (
        boxes.repartition(*_frame_bucket_keys(), "class_name", "cluster")
        .withColumn("sort_prefix", sort_prefix)
        .sortWithinPartitions("sort_prefix", *_GROUP_COLUMNS, *_PRIORITY_COLUMNS)
        .filter(nms_udf(F.xxhash64(*_GROUP_COLUMNS), *CORNER_COLUMNS))
        .select(*DETECTIONS.names, "cluster")
    )


def _apply_nms_in_passes(
    boxes: DataFrame, max_overlap: float, boxes_per_pass: int
) -> Iterator[DataFrame]:
    """Run NMS on each group's top-ranked boxes, drop all boxes they suppress, and repeat."""
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(*_PRIORITY_COLUMNS)
    )
    group_key = F.struct(*_GROUP_COLUMNS)
    box = F.struct(*CORNER_COLUMNS)
    overlaps_kept_box = (group_key == F.col("group")) & (
        intersection_over_union(box, F.col("kept")) > max_overlap
    )
    while not boxes.isEmpty():
        top_boxes = boxes.withColumn("place", rank).filter(
            F.col("place") <= boxes_per_pass
        )
        kept_boxes = materialize(_apply_nms(top_boxes, max_overlap))
        suppressors = kept_boxes.select(group_key.alias("group"), box.alias("kept"))
        boxes = materialize(boxes.join(suppressors, overlaps_kept_box, "left_anti"))
        yield kept_boxes


def _find_candidate_stack_pairs(stacks: DataFrame, max_overlap: float) -> DataFrame:
    """Return pairs of stacks whose boxes may have an IoU above `max_overlap`.

    Each stack is indexed in a grid with cell size `2 ** level`. It probes that grid and any coarser
    ones whose boxes can still be small enough to exceed the threshold.
    """

    def explode_to_cells(df: DataFrame, alias: str) -> DataFrame:
        cell_size = F.pow(2.0, "level")
        for axis in "xy":
            first, last = (
                F.floor(F.col(f"{axis}{suffix}") / cell_size) for suffix in "12"
            )
            df = df.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
        cell = F.xxhash64("scene", "level", "cell_x", "cell_y").alias("cell")
        return df.select(cell, F.struct("stack", "area", *CORNER_COLUMNS).alias(alias))

    (max_level,) = stacks.agg(F.max("level")).first()
    max_level_diff = 1 + math.floor(-math.log2(max_overlap or math.ulp(0)))
    levels = F.sequence(
        "level", F.least(F.col("level") + max_level_diff, F.lit(max_level))
    )
    probes = explode_to_cells(stacks.withColumn("level", F.explode(levels)), "a")
    width, height = (
        F.expr(
            f"greatest(least(a.{axis}2, b.{axis}2) - greatest(a.{axis}1, b.{axis}1), 0)"
        )
        for axis in "xy"
    )
    max_intersection = width * height * (1 + 1e-9)
    min_union = F.col("a.area") + F.col("b.area") - max_intersection
    return (
        probes.join(explode_to_cells(stacks, "b"), "cell")
        .filter(
            (F.col("a.stack") != F.col("b.stack"))
            & (max_intersection > max_overlap * min_union)
        )
        .select(F.col("a.stack").alias("one"), F.col("b.stack").alias("other"), "cell")
    )


def _with_clusters(boxes: DataFrame, max_overlap: float) -> DataFrame:
    """Put boxes with IoU above `max_overlap` in one `cluster`, without comparing near-duplicates."""
    x1, y1, x2, y2 = corners = [F.col(name).cast("double") for name in CORNER_COLUMNS]
    level = F.ceil(F.log2(F.greatest(x2 - x1, y2 - y1)))
    frame_class_key = F.xxhash64(*FRAME_KEY, "class_name")
    quantized_corners = (
        F.floor(corner / F.pow(2.0, level - _STACK_BITS)) for corner in corners
    )
    boxes = boxes.withColumn(
        "stack", F.xxhash64(frame_class_key, level, *quantized_corners)
    )
    stacks = materialize(
        boxes.groupBy("stack", frame_class_key, level)
        .agg(F.min((x2 - x1) * (y2 - y1)), F.min(x1), F.min(y1), F.max(x2), F.max(y2))
        .toDF("stack", "scene", "level", "area", *CORNER_COLUMNS)
    )
    roots = connected_components(_find_candidate_stack_pairs(stacks, max_overlap)).toDF(
        "stack", "root"
    )
    clustered = boxes.join(roots, "stack", "left").withColumn(
        "cluster", F.coalesce("root", "stack")
    )
    return materialize(clustered.drop("stack", "root"))


def suppress_boxes(
    detections: DataFrame,
    max_overlap: float = 0.5,
    boxes_per_pass: int = BOXES_PER_PASS,
) -> DataFrame:
    """Drop detections that overlap a kept, higher-confidence one of the same frame and class.

    Suppression requires an intersection over union (IoU) above `max_overlap`. Confidence ties are
    broken by track ID, corners and timestamp. Rows with an invalid box or confidence are dropped.
    """
    if not 0 <= max_overlap < 1:
        raise ValueError(
            f"max_overlap must be at least 0 and below 1, not {max_overlap}"
        )
    boxes = detections.filter(has_valid_box() & has_valid_confidence())
    boxes = boxes.withColumns(
        {"weakness": -F.col("confidence"), "cluster": F.lit(0).cast("long")}
    )
    sparse, dense = split_hot_keys(boxes, _frame_bucket_keys(), weight=_BOX_WEIGHT)
    results = [_apply_nms(sparse, max_overlap)]
    if not dense.isEmpty():
        small, large = split_hot_keys(
            _with_clusters(dense, max_overlap), _GROUP_COLUMNS, weight=_BOX_WEIGHT
        )
        results.append(_apply_nms(small, max_overlap))
        results.extend(_apply_nms_in_passes(large, max_overlap, boxes_per_pass))
    return reduce(DataFrame.unionByName, results).drop("cluster")
