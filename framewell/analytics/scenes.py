"""Spatial scene analytics: frame occupancy, heatmaps, hotspots and close encounters."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewell.functions.boxes import (
    FRAME_BOUNDS,
    select_boxes_with_centres,
    distance,
    grid_cell,
)
from framewell.functions.keys import RAW_PREFIX, video_key
from framewell.functions.numbers import has_valid_confidence
from framewell.operators.proximity import (
    cell_radii_for_crowding,
    join_within_radius,
    flag_crowded_clips,
)
from framewell.operators.sequences import build_frame_bitmasks
from framewell.schema import CLIP_KEY, FRAME_KEY, MAX_FRAME_ID, NEAR_MISSES, TRACK_KEY

PEOPLE = ("person",)
VEHICLES = ("car", "van", "truck", "bus", "motorcycle")

# Counting tracks takes one sum per bit of the frame bitmask, so wider masks are slow to compile.
_FRAMES_PER_MASK = 16


def compute_frame_occupancy(
    detections: DataFrame, raw_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Return each clip's peak frame and mean track count per frame, including empty frames."""
    counts = F.array(
        *(F.expr(f"sum(getbit(mask, {bit}))") for bit in range(_FRAMES_PER_MASK))
    )
    frame_count = F.max("frame_id").cast("long") - F.min("frame_id") + 1
    peak_sort_key = F.col("objects") * (MAX_FRAME_ID + 1) - F.col("frame_id")
    return (
        build_frame_bitmasks(detections, TRACK_KEY, _FRAMES_PER_MASK)
        .groupBy(*CLIP_KEY, "first_frame")
        .agg(counts.alias("counts"))
        .select(
            *CLIP_KEY, "first_frame", F.posexplode("counts").alias("bit", "objects")
        )
        .filter(F.col("objects") > 0)
        .withColumn("frame_id", F.col("first_frame") + F.col("bit"))
        .groupBy(*CLIP_KEY)
        .agg(
            F.max("objects").alias("peak_objects"),
            F.max_by("frame_id", peak_sort_key).alias("peak_frame"),
            (F.sum("objects") / frame_count).alias("mean_objects"),
        )
        .withColumn("ts_key", video_key(raw_prefix))
    )


def _with_grid_cells(detections: DataFrame, cell_size: int) -> DataFrame:
    return select_boxes_with_centres(detections, FRAME_BOUNDS).withColumns(
        {
            "cell_x": grid_cell(F.col("x"), cell_size),
            "cell_y": grid_cell(F.col("y"), cell_size),
        }
    )


def build_position_heatmap(detections: DataFrame, cell_size: int = 64) -> DataFrame:
    """Count box centres and average their valid confidences per class and grid cell."""
    return (
        _with_grid_cells(detections, cell_size)
        .groupBy("class_name", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("detections"),
            F.count_if(F.col("tier") == NEAR_MISSES).alias("near_miss_rows"),
            F.avg(F.when(has_valid_confidence(), F.col("confidence"))).alias(
                "mean_confidence"
            ),
        )
    )


def _flood_fill_regions(cells: Sequence[Sequence[int]]) -> Iterator[list[int]]:
    """Flood-fill (x, y, count) cells, yielding each region's smallest (x, y), size and total count."""
    unvisited = {(x, y): count for x, y, count in cells}
    for seed in sorted(unvisited):
        frontier, counts = [seed], []
        while frontier:
            x, y = frontier.pop()
            if (x, y) in unvisited:
                counts.append(unvisited.pop((x, y)))
                frontier += [(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)]
        if counts:
            yield [*seed, len(counts), sum(counts)]


def find_hotspot_regions(detections: DataFrame, cell_size: int = 32) -> DataFrame:
    """Find 4-connected regions of cells whose detection count is at least the session mean.

    Spark aggregates a session to one count per cell, at most 920 at the default cell size. That
    small grid is then flood-filled in a single UDF call, which avoids distributed iteration.
    """
    session_window = Window.partitionBy("session_id")
    is_hotspot = F.col("count") * F.count("*").over(session_window) >= F.sum(
        "count"
    ).over(session_window)
    regions_udf = F.udf(
        lambda cells: list(_flood_fill_regions(cells)),
        "array<array<long>>",
        useArrow=True,
    )
    region = F.col("region")
    return (
        _with_grid_cells(detections, cell_size)
        .groupBy("session_id", "cell_x", "cell_y")
        .count()
        .withColumn("is_busy", is_hotspot)
        .filter("is_busy")
        .groupBy("session_id")
        .agg(F.collect_list(F.array("cell_x", "cell_y", "count")).alias("cells"))
        .select("session_id", F.explode(regions_udf("cells")).alias("region"))
        .select(
            "session_id",
            region[0].cast("int").alias("cell_x"),
            region[1].cast("int").alias("cell_y"),
            region[2].alias("cells"),
            region[3].alias("detections"),
        )
    )


def close_encounters(
    detections: DataFrame,
    max_distance: float = 100,
    person_classes: Sequence[str] = PEOPLE,
    vehicle_classes: Sequence[str] = VEHICLES,
    raw_prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Find person-vehicle track pairs whose centres come within `max_distance` pixels in a frame."""
    boxes = select_boxes_with_centres(
        detections.filter(F.col("class_name").isin(*person_classes, *vehicle_classes))
    )
    boxes = flag_crowded_clips(
        boxes.select(*FRAME_KEY, "class_name", "track_id", "x", "y"), CLIP_KEY
    )

    def select_positions(role: str, classes: Sequence[str]) -> DataFrame:
        position = F.struct("track_id", "x", "y").alias(role)
        return boxes.filter(F.col("class_name").isin(*classes)).select(
            *FRAME_KEY, "crowded", position
        )

    person_track = F.col("person.track_id")
    vehicle_track = F.col("vehicle.track_id")
    pairs = join_within_radius(
        select_positions("vehicle", vehicle_classes),
        select_positions("person", person_classes),
        on=FRAME_KEY,
        positions=("vehicle", "person"),
        radius=max_distance,
        cell_radii=cell_radii_for_crowding(),
        crowded=F.col("crowded"),
    )
    return (
        pairs.filter(person_track != vehicle_track)
        .groupBy(
            *FRAME_KEY,
            person_track.alias("person_track"),
            vehicle_track.alias("vehicle_track"),
        )
        .agg(F.min(distance("person", "vehicle")).alias("distance"))
        .groupBy(*CLIP_KEY, "person_track", "vehicle_track")
        .agg(
            F.count("*").alias("frames"),
            F.min("distance").alias("min_distance"),
            F.min(F.struct("distance", "frame_id"))["frame_id"].alias("closest_frame"),
        )
        .withColumn("ts_key", video_key(raw_prefix))
    )
