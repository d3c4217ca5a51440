"""Finds common routes through the frame by clustering track start and end points."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.models.scored import ModelResult
from framewell.operators.sequences import get_track_endpoints
from framewell.schema import TRACK_KEY
from framewell.sources.scratch import materialize

# k-means stops once no centroid moves by more than this many pixels.
_CONVERGENCE_TOLERANCE_PX = 2.0


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to `endpoints`, without k-means' approximations."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(
            "endpoints", centroid, lambda a, b: (a - b) * (a - b)
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance, index.alias("route"))

    return F.array_min(F.transform(_centroids_literal(centroids), distance_with_index))[
        "route"
    ]


def _centroids_literal(centroids: Sequence[Sequence[float]]) -> Column:
    return F.lit(list(centroids)).cast("array<array<double>>")


def cluster_routes(
    detections: DataFrame,
    routes: int = 8,
    max_runs: int = 5,
    target_unexplained: float = 0.25,
) -> ModelResult:
    """Assign each track with at least two points to a `route`, using k-means on its `endpoints`.

    The quality metric is `unexplained`, the ratio of within-cluster to total endpoint variance.
    k-means can converge to a local minimum, so up to `max_runs` seeds are tried until that ratio is
    at most `target_unexplained`.
    """
    tracks = materialize(
        get_track_endpoints(detections)
        .filter(F.col("first.frame_id") < F.col("last.frame_id"))
        .select(
            *TRACK_KEY,
            F.array("first.x", "first.y", "last.x", "last.y").alias("endpoints")
        )
    )
    variance = sum(F.var_pop(F.col("endpoints")[axis]) for axis in range(4))
    track_count, total_sum_squares = tracks.agg(
        F.count("*"), variance * F.count("*")
    ).first()

    vectors = tracks.select(array_to_vector("endpoints").alias("features"))
    best_ratio, centroids = None, []
    for seed in range(max_runs if track_count else 0):
        model = KMeans(k=routes, tol=_CONVERGENCE_TOLERANCE_PX, seed=seed).fit(vectors)
        ratio = (
            model.summary.trainingCost / total_sum_squares if total_sum_squares else 0.0
        )
        if best_ratio is None or ratio < best_ratio:
            best_ratio = ratio
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        if best_ratio <= target_unexplained:
            break

    assignments = tracks.withColumn("route", _nearest_centroid(centroids))
    assignments = assignments.withColumn(
        "centre", F.get(_centroids_literal(centroids), "route")
    )
    return ModelResult(assignments, {"scored": track_count, "unexplained": best_ratio})
