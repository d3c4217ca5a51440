"""Rebuilds tracks from bounding boxes alone to repair ID switches and track fragmentation.

An online tracker must process frames sequentially. Offline, all frames are matched at once:

1. Estimate each box's velocity from the most similar nearby box in the previous frame.
2. Propose a match from each box to the earlier box whose motion predicts it best, which keeps
   crossing objects separate. Accepting the best proposal per earlier box forms track fragments.
3. Extrapolate each fragment for a few frames and match it to one that starts near the prediction.

Tracks never span clips, so a regular clip is shuffled once and processed entirely in one task.
Clips that are too long or too crowded for that are distributed across tasks. For those, matching is
a distance join that feeds directly into a partial aggregate, so candidate pairs are never shuffled
or materialized. Clips and boxes are keyed by 64-bit hashes of their identifying columns.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from framewell.analytics.clip_matching import (
    MAX_MATCH_COST,
    COST_PER_SKIPPED_FRAME,
    label_clips,
)
from framewell.functions.boxes import distance, grid_cell, has_valid_box, midpoint
from framewell.operators.components import connected_components
from framewell.operators.proximity import (
    cell_radii_for_crowding,
    join_within_radius,
    flag_crowded_clips,
    split_crowded_clips,
)
from framewell.operators.sequences import frame_block
from framewell.operators.skew import split_hot_keys
from framewell.schema import CLIP_KEY, CORNER_COLUMNS
from framewell.session import is_known_empty
from framewell.sources.scratch import materialize, temporary_folder

# Block sizes used to partition a crowded clip's edges across tasks. They do not affect results.
_CROWDED_BLOCK_SIZES = {"frame_id": 64, "x": 256, "y": 256}

_GEOMETRY_COLUMNS = ("x", "y", "log_width", "log_height")
_BOX_COLUMNS = ("node", "clip", "crowded", "frame_id", *_GEOMETRY_COLUMNS)


def _with_clip_and_node_ids(detections: DataFrame) -> DataFrame:
    """Add hashed `clip` and `node` (box) IDs. Identical boxes in a frame share a node ID."""
    node = F.shiftrightunsigned(F.xxhash64("clip", "frame_id", *CORNER_COLUMNS), 1)
    return detections.withColumn("clip", F.xxhash64(*CLIP_KEY)).withColumn("node", node)


def _box_geometry_columns() -> list[Column]:
    """Return columns for a box's frame ID, centre, log width and log height."""
    return [
        F.expr("bigint(frame_id) AS frame_id"),
        midpoint("x1", "x2").cast("float").alias("x"),
        midpoint("y1", "y2").cast("float").alias("y"),
        F.expr("float(ln(double(x2) - x1)) AS log_width"),
        F.expr("float(ln(double(y2) - y1)) AS log_height"),
    ]


def _init_stationary_boxes(detections: DataFrame) -> DataFrame:
    boxes = (
        _with_clip_and_node_ids(detections)
        .filter(has_valid_box())
        .select("node", "clip", *_box_geometry_columns())
    )
    return flag_crowded_clips(boxes, ["clip"]).withColumns(
        {"vx": F.lit(0.0), "vy": F.lit(0.0)}
    )


def _match_cost() -> Column:
    position_cost = distance("box", "guess") / F.exp(
        (F.col("box.log_width") + F.col("box.log_height")) / 2
    )
    size_cost = sum(
        F.abs(F.col("box")[dim] - F.col("guess")[dim]) for dim in _GEOMETRY_COLUMNS[2:]
    )
    return position_cost + size_cost + (F.col("ahead") - 1) * COST_PER_SKIPPED_FRAME


def _propose_matches(
    boxes: DataFrame, earlier_boxes: DataFrame, radius: float, max_gap: int = 0
) -> DataFrame:
    """Find each box's lowest-cost `parent` among earlier boxes, if any, and the implied velocity.

    `rank` orders proposals by cost. Its low bits break ties deterministically.
    """
    predictions = earlier_boxes.withColumn(
        "ahead", F.explode(F.lit(list(range(1, max_gap + 2))))
    ).selectExpr(
        "clip",
        "crowded",
        "frame_id + ahead AS frame_id",
        "ahead",
        "node AS parent",
        "struct(x + vx * ahead AS x, y + vy * ahead AS y, log_width, log_height, vx, vy) AS guess",
    )
    boxes = boxes.select(
        "node", "clip", "crowded", "frame_id", F.struct(*_GEOMETRY_COLUMNS).alias("box")
    )
    tie_break = F.pmod(F.xxhash64("node", "parent"), F.lit(2**32))
    rank = F.shiftleft(F.floor(F.col("cost") * 2**24), 32) + tie_break

    def velocity(axis: str) -> Column:
        observed = F.expr(f"guess.v{axis} + (box.{axis} - guess.{axis}) / ahead")
        return F.zeroifnull(F.min_by(observed, "rank")).alias(f"v{axis}")

    pairs = join_within_radius(
        boxes,
        predictions,
        on=["clip", "frame_id"],
        positions=("box", "guess"),
        radius=radius,
        how="left",
        cell_radii=cell_radii_for_crowding(),
        crowded=F.col("crowded"),
    )
    return (
        pairs.select("*", "box.*", _match_cost().alias("cost"))
        .withColumn("rank", F.when(F.col("cost") <= MAX_MATCH_COST, rank))
        .groupBy(*_BOX_COLUMNS)
        .agg(
            F.min_by("parent", "rank").alias("parent"),
            F.min("rank").alias("rank"),
            velocity("x"),
            velocity("y"),
        )
    )


def _accept_best_proposals(proposals: DataFrame, locality_key: Column) -> DataFrame:
    """Return one edge per parent, linking it to the box with the lowest-cost proposal."""
    return (
        proposals.dropna(subset="parent")
        .groupBy("parent", "clip")
        .agg(
            F.min_by("node", "rank").alias("node"),
            F.min_by(locality_key, "rank").alias("vicinity"),
        )
        .select("node", "parent", "vicinity")
    )


def _assign_fragment_ids(proposals: DataFrame) -> DataFrame:
    """Label each chain of matches with a fragment ID, splitting long or crowded clips across tasks."""
    tile = F.struct(
        *(grid_cell(F.col(axis), size) for axis, size in _CROWDED_BLOCK_SIZES.items())
    )
    block_key = F.xxhash64(
        "clip", frame_block(F.col("frame_id")), F.when(F.col("crowded"), tile)
    )
    with_roots = proposals.join(
        connected_components(_accept_best_proposals(proposals, block_key)),
        "node",
        "left",
    )
    return with_roots.select(
        *_BOX_COLUMNS, F.coalesce("root", "node").alias("fragment")
    )


def _link_fragments(boxes: DataFrame, radius: float, max_gap: int) -> DataFrame:
    """Match fragments one-to-one by extrapolating each at its mean velocity."""

    def velocity(axis: str) -> Column:
        displacement = F.col(f"last.{axis}").cast("double") - F.col(f"first.{axis}")
        return F.zeroifnull(
            F.try_divide(displacement, F.col("last.frame_id") - F.col("first.frame_id"))
        )

    fields = ("frame_id", *_GEOMETRY_COLUMNS)
    fragments = boxes.groupBy(F.col("fragment").alias("node"), "clip", "crowded").agg(
        F.struct(*(F.min_by(name, "frame_id").alias(name) for name in fields)).alias(
            "first"
        ),
        F.struct(*(F.max_by(name, "frame_id").alias(name) for name in fields)).alias(
            "last"
        ),
    )
    last_boxes = fragments.select(
        "*", "last.*", velocity("x").alias("vx"), velocity("y").alias("vy")
    )
    proposals = _propose_matches(
        fragments.select("*", "first.*"), last_boxes, radius, max_gap
    )
    return _accept_best_proposals(proposals, F.col("clip"))


def _rebuild_per_partition(
    detections: DataFrame, radius: float, max_gap: int
) -> DataFrame:
    """Repartition by clip and stream each partition, with no other shuffle or materialization."""
    node = F.when(has_valid_box(), F.col("node")).alias("node")
    output_schema = StructType(
        [*detections.schema, StructField("rebuilt_track_id", LongType())]
    )
    return (
        _with_clip_and_node_ids(detections.repartition(F.xxhash64(*CLIP_KEY)))
        .sortWithinPartitions("clip")
        .select(
            *detections.columns,
            F.struct("clip", node, *_box_geometry_columns()).alias("node"),
        )
        .mapInArrow(partial(label_clips, radius=radius, max_gap=max_gap), output_schema)
    )


def _rebuild_by_joins(detections: DataFrame, radius: float, max_gap: int) -> DataFrame:
    """Distribute each clip across tasks, at the cost of several shuffles per step."""
    stationary = _init_stationary_boxes(detections)
    with temporary_folder(detections.sparkSession) as temp_dir:
        with_velocity = _propose_matches(stationary, stationary, radius).select(
            *_BOX_COLUMNS, "vx", "vy"
        )
        with_velocity = materialize(with_velocity, temp_dir / "moving")
        proposals = materialize(
            _propose_matches(with_velocity, with_velocity, radius),
            temp_dir / "proposals",
        )
        boxes = materialize(_assign_fragment_ids(proposals))
    roots = connected_components(_link_fragments(boxes, radius, max_gap)).toDF(
        "fragment", "root"
    )
    labels = boxes.join(roots, "fragment", "left").select(
        "node", "clip", F.coalesce("root", "fragment").alias("rebuilt_track_id")
    )
    labelled = _with_clip_and_node_ids(detections).join(
        labels, ["node", "clip"], "left"
    )
    return labelled.select(*detections.columns, "rebuilt_track_id")


def rebuild_tracks(
    detections: DataFrame, radius: float = 64, max_gap: int = 15
) -> DataFrame:
    """Return every detection with a `rebuilt_track_id`, which is null if it has no valid box.

    The new ID is an arbitrary number, unique within its clip. Matching ignores `track_id` and
    class. An object is matched within `radius` pixels of its predicted position and may be
    missing for up to `max_gap` frames.
    """
    sparse_clips, crowded_clips = split_crowded_clips(detections, CLIP_KEY)
    regular_clips, long_clips = split_hot_keys(sparse_clips, CLIP_KEY)
    rebuilt = _rebuild_per_partition(regular_clips, radius, max_gap)
    large_clips = crowded_clips.unionByName(long_clips)
    if is_known_empty(large_clips):
        return rebuilt
    return rebuilt.unionByName(
        _rebuild_by_joins(materialize(large_clips), radius, max_gap)
    )
