"""Skew-aware operations on the frame sequences of clips and tracks.

A regular sequence is shuffled and sorted once. A sequence too long for one task is first
deduplicated to one row per frame by a partial aggregate, then split into blocks of frames that are
processed in parallel. Boundary rows are replicated to neighbouring blocks, so splitting does not
affect the results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from framewell.functions.boxes import has_valid_box, midpoint
from framewell.operators.skew import split_hot_keys
from framewell.schema import CORNER_COLUMNS, TRACK_KEY

FRAMES_PER_BLOCK = 4096

# If a track has several valid boxes in a frame, its point is the first when sorted by these columns.
POINT_COLUMNS = ("timestamp", *CORNER_COLUMNS)

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def frame_block(frame_id: Column) -> Column:
    """Return the index of the block containing a frame."""
    return F.floor(frame_id / FRAMES_PER_BLOCK)


def build_frame_bitmasks(
    df: DataFrame, keys: Sequence[str], width: int = 64
) -> DataFrame:
    """Encode each group's frames as bitmasks, with `width` frames (at most 64) per row.

    Bit b of `mask` represents frame `first_frame` + b. Shuffling bitmasks instead of one row per
    frame makes counting distinct or shared frames much cheaper.
    """
    offset = F.col("frame_id") % width
    frame_bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    return df.groupBy(*keys, (F.col("frame_id") - offset).alias("first_frame")).agg(
        F.bit_or(frame_bit).alias("mask")
    )


def _apply_frame_window(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    window_columns: WindowColumns,
    split_into_blocks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate to one row per group and frame, then add window columns in frame order.

    Among duplicates, the first row when sorted by `value_cols` is kept.
    """
    regular_df, hot_df = split_hot_keys(df.select(*keys, "frame_id", *value_cols), keys)
    deduped_hot_df = hot_df.groupBy(*keys, "frame_id").agg(
        F.min(F.struct(*value_cols)).alias("least")
    )
    blocks_df = split_into_blocks(deduped_hot_df.select(*keys, "frame_id", "least.*"))

    # Session names share long prefixes, so sorting by a hash first avoids most string comparisons.
    window = Window.partitionBy("hash", *keys, "block").orderBy("frame_id", *value_cols)
    frame_id = F.col("frame_id")
    block = F.col("block")
    return (
        regular_df.unionByName(blocks_df, allowMissingColumns=True)
        .withColumn("hash", F.xxhash64(*keys))
        .withColumn("is_surplus", F.lag(frame_id).over(window).eqNullSafe(frame_id))
        .filter(~F.col("is_surplus"))
        .withColumns(window_columns(window))
        .filter(block.isNull() | (block == frame_block(frame_id)))
        .drop("hash", "block", "is_surplus")
    )


def pair_consecutive_frames(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pair each frame with the previous frame in its group, regardless of gaps.

    If a frame has several rows, the first when sorted by `value_cols` is used. Returns the keys and
    two structs, `current` and `previous`, each holding `frame_id` and `value_cols`. The fields of
    `previous` are null for a group's first frame.
    """
    fields = ["frame_id", *value_cols]

    def split_into_blocks(frames_df: DataFrame) -> DataFrame:
        frames_df = frames_df.withColumn("block", frame_block(F.col("frame_id")))
        next_block = F.lead("block").over(Window.partitionBy(*keys).orderBy("block"))
        block_ends_df = frames_df.groupBy(*keys, "block").agg(
            F.max(F.struct(*fields)).alias("last")
        )
        boundary_df = block_ends_df.select(*keys, "last.*", next_block.alias("block"))
        return frames_df.unionByName(boundary_df.dropna(subset="block"))

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.struct(
                *(F.lag(name).over(window).alias(name) for name in fields)
            )
        }

    paired_df = _apply_frame_window(
        df, keys, value_cols, build_lag_columns, split_into_blocks
    )
    return paired_df.select(*keys, "previous", F.struct(*fields).alias("current"))


def _with_centre(point_col: str) -> Column:
    x = midpoint(f"{point_col}.x1", f"{point_col}.x2")
    y = midpoint(f"{point_col}.y1", f"{point_col}.y2")
    return F.col(point_col).withField("x", x).withField("y", y).alias(point_col)


def get_track_steps(detections_df: DataFrame) -> DataFrame:
    """Pair each track's consecutive points, adding the box centre `x`, `y` to both."""
    paired_df = pair_consecutive_frames(
        detections_df.filter(has_valid_box()), TRACK_KEY, POINT_COLUMNS
    )
    return paired_df.select(
        *TRACK_KEY, _with_centre("previous"), _with_centre("current")
    )


def get_track_points(
    detections_df: DataFrame, window_columns: WindowColumns, reach: int
) -> DataFrame:
    """Return track points with window columns that look at most `reach` frames back or ahead."""

    def split_into_blocks(points_df: DataFrame) -> DataFrame:
        frame_id = F.col("frame_id").cast("long")
        block_ids = F.sequence(
            frame_block(frame_id - reach), frame_block(frame_id + reach)
        )
        return points_df.withColumn("block", F.explode(block_ids))

    return _apply_frame_window(
        detections_df.filter(has_valid_box()),
        TRACK_KEY,
        POINT_COLUMNS,
        window_columns,
        split_into_blocks,
    )


def get_track_endpoints(detections_df: DataFrame) -> DataFrame:
    """Return each track's `first` and `last` point without shuffling the intermediate points."""
    negated_frame_id = F.negative("frame_id").alias("frame_id")
    return (
        detections_df.filter(has_valid_box())
        .groupBy(*TRACK_KEY)
        .agg(
            F.min(F.struct("frame_id", *POINT_COLUMNS)).alias("first"),
            F.min(F.struct(negated_frame_id, *POINT_COLUMNS)).alias("last"),
        )
        .withColumn(
            "last", F.col("last").withField("frame_id", -F.col("last.frame_id"))
        )
        .select(*TRACK_KEY, _with_centre("first"), _with_centre("last"))
    )
