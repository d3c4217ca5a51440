"""Tests for model accuracy on held-out data, label leakage and edge-case handling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewell.models.geometry import predict_classes
from framewell.models.motion import predict_positions
from framewell.models.novelty import rank_unusual_clips
from framewell.models.routes import cluster_routes
from framewell.models.tiers import score_clips
from framewell.operators.sequences import FRAMES_PER_BLOCK
from framewell.plans.inputs import MONTH_START, detections
from framewell.schema import CLIP_KEY
from tests.builders import NOON, at, make_bbox, make_detection, table
from tests.compare import collect_rows

EARLIER = at(days=-1)


@pytest.fixture
def sample(spark, sample_snapshot):
    return detections(spark, sample_snapshot)


@pytest.fixture
def awkward(spark, awkward_snapshot):
    return detections(spark, awkward_snapshot)


def test_held_out_hits_score_higher_than_near_misses(sample):
    predictions, metrics = score_clips(sample, MONTH_START)
    is_hit, scores = np.transpose(
        collect_rows(predictions, F.col("tier") == "hits", "hit_score")
    )
    auc = (
        np.sign(np.subtract.outer(scores[is_hit == 1], scores[is_hit == 0])).mean() + 1
    ) / 2
    assert auc >= 0.9
    assert metrics["auc"] == pytest.approx(auc)


def test_tier_label_does_not_leak_into_clip_score(spark):
    tiers = {"hits": 0.9, "near_misses": 0.3}
    train_rows = [
        make_detection(tier=tier, confidence=tiers[tier], timestamp=EARLIER)
        for tier in tiers
    ]
    test_rows = [
        make_detection(clip_id="c2", tier=tier, confidence=0.9) for tier in tiers
    ]
    first, second = collect_rows(
        score_clips(table(spark, train_rows + test_rows), NOON).rows, "hit_score"
    )
    assert first == second > (0.5,)


def test_held_out_accuracy_exceeds_majority_class_baseline(sample):
    predictions, metrics = predict_classes(sample, MONTH_START)
    accuracy = np.mean(
        [a == b for a, b in collect_rows(predictions, "main_class", "predicted_class")]
    )
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= metrics["baseline_accuracy"] + 0.25


def test_detects_mislabeled_track_from_bbox_geometry(spark):
    train_rows = [
        make_detection(
            clip_id=name,
            track_id=n,
            class_name=name,
            timestamp=EARLIER,
            **make_bbox(0, 0, width),
        )
        for name, width in {"person": 20, "car": 90}.items()
        for n in range(20)
    ]
    mislabeled = [make_detection(class_name="person", **make_bbox(0, 0, 88))]
    for rows, expected in [
        (train_rows + mislabeled, "car"),
        (train_rows[:1] + mislabeled, "person"),
    ]:
        predictions = predict_classes(table(spark, rows), NOON).rows
        assert collect_rows(predictions, "main_class", "predicted_class") == [
            ("person", expected)
        ]
    untrained_predictions = predict_classes(table(spark, mislabeled), NOON).rows
    assert collect_rows(untrained_predictions, "predicted_class") == [(None,)]


def test_held_out_position_error_is_well_below_stationary_baseline(sample):
    predictions, metrics = predict_positions(sample, MONTH_START)
    pairs = collect_rows(
        predictions,
        F.array("actual_x", "actual_y"),
        F.array("predicted_x", "predicted_y"),
    )
    error = np.mean([math.dist(*pair) for pair in pairs])
    assert metrics["mean_error_px"] == pytest.approx(error)
    assert error <= metrics["baseline_error_px"] / 4


@pytest.mark.usefixtures("as_if_large")
def test_position_prediction_spans_block_boundaries_without_lookahead(spark):
    train_rows = [
        make_detection(frame_id=n, timestamp=EARLIER, **make_bbox(3 * n, 50))
        for n in range(20)
    ]
    trajectory = {0: 0, 1: 10, 2: 20, 3: 30, 7: 500, 8: 600, 9: 700}
    first_frame = FRAMES_PER_BLOCK - 3
    test_rows = [
        make_detection(track_id=2, frame_id=first_frame + n, **make_bbox(x, 50))
        for n, x in trajectory.items()
    ]
    predictions = predict_positions(
        table(spark, train_rows + test_rows * 2), NOON
    ).rows.orderBy("frame_id")
    assert collect_rows(predictions, "frame_id", "actual_x", "predicted_x") == [
        (first_frame + 2, 500, pytest.approx(70)),
        (first_frame + 3, 600, pytest.approx(80)),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_route_clustering_assigns_nearest_centroid_and_explains_most_variance(
    request, data
):
    assignments = cluster_routes(request.getfixturevalue(data)).rows
    points, routes, centroids = map(
        np.array, zip(*collect_rows(assignments, "endpoints", "route", "centre"))
    )
    unique_centroids = np.unique(centroids, axis=0)
    assert len(unique_centroids) == len(set(routes)) and set(routes) <= set(range(8))
    squared_errors = ((points - centroids) ** 2).sum(axis=1)
    assert squared_errors == pytest.approx(
        ((points[:, None] - unique_centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert squared_errors.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()


def test_anomalous_clips_rank_first_and_report_main_reason(spark):
    def make_clip(clip_id, x=100, speed=2, **overrides):
        return [
            make_detection(
                clip_id=clip_id,
                frame_id=n,
                **make_bbox(x + speed * (n - 1), 100),
                **overrides,
            )
            for n in range(3)
        ]

    rows = [row for n in range(40) for row in make_clip(f"usual {n}")]
    rows += [
        row
        for n in range(40)
        for row in make_clip(str(n), session_id="zoo", class_name="bear")
    ]
    rows += make_clip("class", class_name="bear") + make_clip(
        "hour", timestamp=at(9 * 3600)
    )
    rows += make_clip("position", x=1000) + make_clip("speed", speed=60)
    ranked = collect_rows(
        rank_unusual_clips(table(spark, rows)), "clip_id", "main_reason", "place"
    )
    features = ["class", "hour", "position", "speed"]
    assert sorted(row[:2] for row in ranked[:4]) == [
        (feature, feature) for feature in features
    ]
    assert {rank for clip_id, _, rank in ranked if clip_id.startswith("usual")} == {5}


def test_model_outputs_are_finite_on_edge_cases(awkward):
    def collect_and_assert_finite(df, *columns):
        values = np.array(collect_rows(df, *columns), float)
        assert values.size and np.isfinite(values).all()
        return values

    scores = collect_and_assert_finite(
        score_clips(awkward, MONTH_START).rows, "hit_score"
    )
    assert 0 <= scores.min() and scores.max() <= 1
    collect_and_assert_finite(
        predict_positions(awkward, MONTH_START).rows, "predicted_x", "predicted_y"
    )
    collect_and_assert_finite(
        predict_classes(awkward, MONTH_START).rows, F.length("predicted_class")
    )
    clip_count = awkward.select(*CLIP_KEY).distinct().count()
    assert (
        len(collect_and_assert_finite(rank_unusual_clips(awkward), "score"))
        == clip_count
    )
