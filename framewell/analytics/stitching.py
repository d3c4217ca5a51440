"""Stitches track fragments together where a camera lost an object and assigned it a new ID.

Track end points are matched to start points with a distance join. Each point is its own *site*,
except that points in a dense spatiotemporal grid cell are grouped into one site to avoid pairwise
comparison. Two sites are a definite match if even their farthest members match. Members are only
compared for sites that are a possible match and are not already connected.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.functions.boxes import length
from framewell.functions.instants import MICROS_PER_DAY, duration_to_micros, time_bucket
from framewell.operators.components import connected_components
from framewell.operators.proximity import join_within_radius
from framewell.operators.sequences import get_track_endpoints
from framewell.operators.skew import join_aggregate, split_hot_keys
from framewell.schema import TRACK_KEY
from framewell.sources.scratch import materialize

_ENDPOINTS = ("first", "last")
_AXES = ("micros", "x", "y")

# At the default hot-key threshold, a cell with four points counts as dense.
_CROWD_WEIGHT = 2**16


def _extract_endpoints(tracks: DataFrame) -> DataFrame:
    def endpoint_struct(end: str) -> Column:
        point = F.struct(
            F.unix_micros(f"{end}.timestamp").alias("micros"), f"{end}.x", f"{end}.y"
        )
        return F.struct(F.lit(end).alias("end"), point.alias("point"))

    points = tracks.select(
        "session_id", "node", F.inline(F.array(*map(endpoint_struct, _ENDPOINTS)))
    )
    day = time_bucket(F.col("point.micros"), MICROS_PER_DAY)
    return points.withColumn("vicinity", F.xxhash64("session_id", day))


def _group_into_sites(
    points: DataFrame, cell_micros: int, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Return the sites with their `low` and `high` bounds, and all points with their `site`."""
    grid_coords = (F.rint(F.col("point")[axis] / cell_size) for axis in "xy")
    cell = F.struct(
        "session_id",
        "end",
        time_bucket(F.col("point.micros"), cell_micros),
        *grid_coords,
    )
    points = points.withColumns(
        {"cell": cell, "low": F.col("point"), "high": F.col("point")}
    )
    sparse, dense = split_hot_keys(points, ["cell"], weight=_CROWD_WEIGHT)
    sparse = sparse.withColumn("site", F.col("node"))
    dense_sites = dense.groupBy("cell", "session_id", "end").agg(
        F.min("node").alias("site"),
        F.min("vicinity").alias("vicinity"),
        F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )
    return (
        sparse.unionByName(dense_sites, allowMissingColumns=True),
        sparse.unionByName(
            join_aggregate(dense, dense_sites.select("cell", "site"), ["cell"])
        ),
    )


def _select_endpoint(
    df: DataFrame, end: str, *extra_columns: Column | str
) -> DataFrame:
    """Filter to one endpoint type, aliasing its site as `{end}_site` and its bounds as `{end}`."""
    bounds = F.struct("low", "high", "low.x", "low.y").alias(end)
    return df.filter(F.col("end") == end).select(
        F.col("site").alias(f"{end}_site"), bounds, *extra_columns
    )


def _continuation_conditions(
    max_gap_micros: int, max_distance: float
) -> tuple[Column, Column]:
    """Return predicates for a possible and a definite match between the `first` and `last` bounds."""
    min_delta = {
        axis: F.col("first.low")[axis] - F.col("last.high")[axis] for axis in _AXES
    }
    max_delta = {
        axis: F.col("first.high")[axis] - F.col("last.low")[axis] for axis in _AXES
    }
    nearest = length(
        *(F.greatest(min_delta[axis], -max_delta[axis], F.lit(0.0)) for axis in "xy")
    )
    farthest = length(*(F.greatest(max_delta[axis], -min_delta[axis]) for axis in "xy"))
    return (
        (max_delta["micros"] > 0)
        & (min_delta["micros"] <= max_gap_micros)
        & (nearest <= max_distance),
        (min_delta["micros"] > 0)
        & (max_delta["micros"] <= max_gap_micros)
        & (farthest <= max_distance),
    )


def _join_neighbouring_sites(
    sites: DataFrame, max_gap_micros: int, cell_micros: int, radius: float
) -> DataFrame:
    bucket_width = 2 * max_gap_micros
    earliest = F.col("last.low.micros") - cell_micros
    latest = F.col("last.high.micros") + max_gap_micros
    candidate_buckets = F.sequence(
        time_bucket(earliest, bucket_width), time_bucket(latest, bucket_width)
    )
    start_bucket = time_bucket(F.col("first.low.micros"), bucket_width)
    return join_within_radius(
        _select_endpoint(sites, "first", "session_id", "vicinity").withColumn(
            "slot", start_bucket
        ),
        _select_endpoint(sites, "last", "session_id").withColumn(
            "slot", F.explode(candidate_buckets)
        ),
        on=["session_id", "slot"],
        positions=_ENDPOINTS,
        radius=radius,
    )


def _filter_unconnected_pairs(
    pairs: DataFrame, definite_pairs: DataFrame, roots: DataFrame
) -> DataFrame:
    """Drop site pairs whose members are already all in one component through definite matches."""
    for end in _ENDPOINTS:
        matched_sites = definite_pairs.select(
            F.col(f"{end}_site").alias("node")
        ).distinct()
        site_roots = matched_sites.join(roots, "node", "left").select(
            "node", F.coalesce("root", "node")
        )
        site_roots = site_roots.toDF(f"{end}_site", f"{end}_root")
        pairs = join_aggregate(pairs, site_roots, [f"{end}_site"], "left")
    return pairs.filter("first_root = last_root IS NOT TRUE")


def _find_component_roots(
    tracks: DataFrame, max_gap_micros: int, max_distance: float
) -> DataFrame:
    # Cells are small enough for neighbours to be definite matches. Dividing by a power of two is exact.
    cell_micros = math.ceil(max_gap_micros / 4)
    cell_size = 2.0 ** math.floor(math.log2(max_distance / 3))
    sites, points = _group_into_sites(
        _extract_endpoints(tracks), cell_micros, cell_size
    )
    is_possible_match, is_definite_match = _continuation_conditions(
        max_gap_micros, max_distance
    )
    pairs = materialize(
        _join_neighbouring_sites(
            sites, max_gap_micros, cell_micros, max_distance + 1.5 * cell_size
        )
        .filter(is_possible_match)
        .select(
            "first_site", "last_site", "vicinity", is_definite_match.alias("is_sure")
        )
    )

    edges = definite_pairs = pairs.filter("is_sure").drop("is_sure")
    for end in _ENDPOINTS:
        members = _select_endpoint(
            points.filter("node <> site"), end, "node", "vicinity"
        ).drop(end)
        matched_sites = definite_pairs.select(f"{end}_site").distinct()
        edges = edges.union(
            join_aggregate(members, matched_sites, matched_sites.columns)
        )
    roots = connected_components(edges)

    uncertain_pairs = pairs.filter("NOT is_sure")
    if uncertain_pairs.isEmpty():
        return roots
    candidates = _filter_unconnected_pairs(uncertain_pairs, definite_pairs, roots)
    for end in _ENDPOINTS:
        members = _select_endpoint(points, end, F.col("node").alias(f"{end}_node"))
        candidates = candidates.join(members, f"{end}_site")
    extra_edges = candidates.filter(is_definite_match).select(
        "first_node", "last_node", "vicinity"
    )
    return connected_components(edges.union(extra_edges))


def stitch_tracks(
    detections: DataFrame,
    max_gap: timedelta = timedelta(seconds=1),
    max_distance: float = 64,
) -> DataFrame:
    """Label each track with the smallest track key and the track count of its object.

    A track continues another in the same session, in any clip, if it starts within `max_gap` after
    the other ends and within `max_distance` pixels of its last point. Matches are transitive.
    """
    tracks = materialize(
        get_track_endpoints(detections).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    roots = _find_component_roots(tracks, duration_to_micros(max_gap), max_distance)
    members = tracks.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    track_key = F.struct(*(F.col(name).alias(f"root_{name}") for name in TRACK_KEY[1:]))
    objects = members.groupBy("root").agg(
        F.min(track_key).alias("name"), F.count("*").alias("object_tracks")
    )
    return join_aggregate(members, objects, ["root"]).select(
        *TRACK_KEY, "name.*", "object_tracks"
    )
