"""A distance join that compares a position only with those in nearby grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.functions.boxes import distance, grid_cell
from framewell.operators.skew import get_max_group_rows, split_hot_keys
from framewell.session import fixed_task_count, is_known_empty
from framewell.sources.scratch import materialize_likely_empty

# A clip is crowded if a segment of this many frames contains more than about 8,000 boxes.
_FRAMES_PER_SEGMENT = 64
_CROWD_WEIGHT = 32

# Comparing this many pairs costs a task about as much as processing one row of a group.
_PAIRS_PER_ROW = 16


def split_crowded_clips(
    boxes: DataFrame, clip_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split boxes into those from sparse clips and those from clips with many boxes per frame."""
    segment = F.floor(F.col("frame_id") / _FRAMES_PER_SEGMENT)
    return split_hot_keys(boxes, clip_cols, per=[segment], weight=_CROWD_WEIGHT)


def flag_crowded_clips(boxes: DataFrame, clip_cols: Sequence[str]) -> DataFrame:
    """Add a `crowded` flag for clips with many boxes per frame, and deduplicate their rows."""
    sparse, crowded = split_crowded_clips(boxes, clip_cols)
    return sparse.withColumn("crowded", F.lit(False)).unionByName(
        crowded.distinct().withColumn("crowded", F.lit(True))
    )


def cell_radii_for_crowding() -> Column:
    """Return the cell width in radii: narrow for `crowded` clips, otherwise wider than a frame."""
    return F.when(F.col("crowded"), 1).otherwise(64)


def _salt_dense_cells(
    left: DataFrame, right: DataFrame, on: Sequence[str], crowded: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the left rows of each dense `cell`, and replicate its right rows for every salt."""
    if is_known_empty(left.filter(crowded)):
        return left, right
    num_tasks = fixed_task_count(left.sparkSession)
    pair_count = F.count_if("is_left") * F.count_if(~F.col("is_left"))
    required_salts = F.ceil(
        pair_count / (_PAIRS_PER_ROW * get_max_group_rows(left.sparkSession))
    )
    dense_cells = materialize_likely_empty(
        left.filter(crowded)
        .select("cell", F.lit(True).alias("is_left"))
        .union(right.filter(crowded).select("cell", F.lit(False)))
        .groupBy("cell")
        .agg(F.least(required_salts, F.lit(4 * num_tasks)).alias("shares"))
        .filter(F.col("shares") > 1)
    )
    if dense_cells.isEmpty():
        return left, right

    # These rows are small but expensive to join, so AQE must not coalesce their partitions.
    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt = df.join(dense_cells, "cell", "left").withColumn("share", salt)
        salted = with_salt.withColumn("cell", F.xxhash64("cell", "share")).drop(
            "share", "shares"
        )
        return salted.repartition(num_tasks, "cell", *on)

    num_salts = F.coalesce("shares", F.lit(1))
    return (
        apply_salt(left, F.pmod(F.xxhash64(*left.columns), num_salts)),
        apply_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    positions: tuple[str, str],
    radius: float,
    cell_radii: Column | float = 2,
    crowded: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal `on` keys that are at most `radius` apart; `how` is `inner` or `left`.

    `positions` names a struct column with `x` and `y` on each side. Right rows are replicated to
    every cell within their radius, so the smaller table should be on the right.

    `cell_radii` is the cell width in multiples of `radius`. Narrow cells reduce comparisons and
    wide cells reduce replication. If it is a column, it is evaluated on both sides and must be
    constant per `on` key. The same applies to `crowded`, which flags the rows whose cells are
    counted eagerly and, if dense, salted across multiple tasks.
    """
    cell_size = cell_radii * radius
    padded_radius = radius * (1 + 1e-9)
    left_pos, right_pos = (F.col(name) for name in positions)

    def to_cell(coordinate: Column) -> Column:
        return grid_cell(coordinate + radius, cell_size)

    def explode_nearby_cells(coordinate: Column) -> Column:
        return F.explode(
            F.sequence(
                to_cell(coordinate - padded_radius), to_cell(coordinate + padded_radius)
            )
        )

    left = left.withColumn(
        "cell", F.xxhash64(*on, to_cell(left_pos["x"]), to_cell(left_pos["y"]))
    )
    right_keys = {name: f"right_{name}" for name in ("cell", *on)}
    right = (
        right.withColumn("cell_x", explode_nearby_cells(right_pos["x"]))
        .withColumn("cell_y", explode_nearby_cells(right_pos["y"]))
        .withColumn("cell", F.xxhash64(*on, "cell_x", "cell_y"))
    )
    if crowded is not None:
        left, right = _salt_dense_cells(left, right, on, crowded)
    right = right.withColumnsRenamed(right_keys).drop("cell_x", "cell_y", *left.columns)
    keys_match = F.expr(
        " AND ".join(
            f"{left_key} = {right_key}" for left_key, right_key in right_keys.items()
        )
    )
    pairs = left.join(right, keys_match & (distance(*positions) <= radius), how)
    return pairs.drop("cell", *right_keys.values())
