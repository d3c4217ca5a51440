"""Bounding box geometry, in pixels and double precision."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.schema import CORNER_COLUMNS


class Zone(NamedTuple):
    """A rectangle with inclusive left and top edges and exclusive right and bottom edges."""

    left: float
    top: float
    right: float
    bottom: float

    def contains(self, x: Column, y: Column) -> Column:
        """Check whether a point is inside the rectangle."""
        return (x >= self.left) & (x < self.right) & (y >= self.top) & (y < self.bottom)


FRAME_BOUNDS = Zone(0, 0, 1280, 720)


def has_valid_box() -> Column:
    """Check whether a row's bounding box has finite coordinates and a positive width and height."""
    return F.expr(
        "x1 < x2 AND y1 < y2 AND least(x1, y1) > float('-inf') AND greatest(x2, y2) < float('inf')"
    )


def midpoint(min_col: str, max_col: str) -> Column:
    """Return the midpoint of two coordinate columns."""
    return F.expr(f"(double({min_col}) + double({max_col})) / 2")


def select_boxes_with_centres(
    detections: DataFrame, zone: Zone | None = None
) -> DataFrame:
    """Filter to valid boxes and add their centres as `x` and `y`.

    If `zone` is given, keep only boxes whose centre is inside it.
    """
    boxes = detections.filter(has_valid_box()).withColumns(
        {"x": midpoint("x1", "x2"), "y": midpoint("y1", "y2")}
    )
    return (
        boxes if zone is None else boxes.filter(zone.contains(F.col("x"), F.col("y")))
    )


def grid_cell(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the grid cell index of a coordinate, clamped to [-2**30, 2**30]."""
    max_index = F.lit(2.0**30)
    return F.floor(
        F.greatest(-max_index, F.least(max_index, coordinate / cell_size))
    ).cast("int")


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of a displacement vector."""
    return F.sqrt(dx * dx + dy * dy)


def distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two struct columns with fields `x` and `y`."""
    return length(F.expr(f"{a}.x - {b}.x"), F.expr(f"{a}.y - {b}.y"))


def intersection_over_union(a: Column, b: Column) -> Column:
    """Return the IoU of two valid bounding boxes, given as structs of corner coordinates."""
    ax1, ay1, ax2, ay2 = (a[name].cast("double") for name in CORNER_COLUMNS)
    bx1, by1, bx2, by2 = (b[name].cast("double") for name in CORNER_COLUMNS)
    width = F.greatest(F.least(ax2, bx2) - F.greatest(ax1, bx1), F.lit(0.0))
    height = F.greatest(F.least(ay2, by2) - F.greatest(ay1, by1), F.lit(0.0))
    intersection = width * height
    return intersection / (
        (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - intersection
    )
