"""Predicts the position of a tracked object a few frames ahead."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from framewell.functions.boxes import FRAME_BOUNDS, length, midpoint
from framewell.functions.instants import as_utc
from framewell.models.scored import ModelResult
from framewell.operators.sequences import get_track_points
from framewell.schema import CORNER_COLUMNS, TRACK_KEY
from framewell.sources.scratch import materialize_split

# Velocity is computed at each of these lags (in points), if the lagged point is recent enough.
_LOOKBACKS = (2, 4, 8)
_RECENT_FRAMES = 16
_AXES = ("x", "y")


def _velocity_columns(axis: str) -> list[Column]:
    return [F.col(f"velocity_{axis}_{lag}") for lag in _LOOKBACKS]


def _build_examples(detections: DataFrame, horizon: int) -> DataFrame:
    """Build examples from points tracked in the two previous frames and `horizon` frames ahead."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def frame_delta(offset: int) -> Column:
            return F.lead("frame_id", offset).over(window) - F.col("frame_id")

        columns = {"has_history": frame_delta(-2) == -2}
        for axis in _AXES:
            centre = columns[axis] = midpoint(f"{axis}1", f"{axis}2")
            columns[f"actual_{axis}"] = F.coalesce(
                *(
                    F.when(
                        frame_delta(offset) == horizon,
                        F.lead(centre, offset).over(window),
                    )
                    for offset in range(1, horizon + 1)
                )
            )
            velocity = F.lit(None)
            for lag in _LOOKBACKS:
                displacement = centre - F.lag(centre, lag).over(window)
                frames = -frame_delta(-lag)
                velocity = F.when(
                    frames <= _RECENT_FRAMES, displacement / frames
                ).otherwise(velocity)
                columns[f"velocity_{axis}_{lag}"] = velocity
        return columns

    return (
        get_track_points(
            detections, build_window_columns, reach=max(horizon, _RECENT_FRAMES)
        )
        .filter(F.col("has_history") & F.col("actual_x").isNotNull())
        .drop("has_history", *CORNER_COLUMNS)
    )


def _fit_velocity_weights(examples: DataFrame, outlier_scale_px: float) -> list[float]:
    """Fit velocity weights shared by both axes, using weighted least squares in a single scan."""
    terms = {
        axis: [*_velocity_columns(axis), F.col(f"actual_{axis}") - F.col(axis)]
        for axis in _AXES
    }

    # Keep every example, but downweight outliers so a bad box's squared error cannot dominate.
    max_motion = F.greatest(*(F.abs(term) for axis in _AXES for term in terms[axis]))
    sample_weight = 1 / (1 + (max_motion / outlier_scale_px) ** 4)
    num_features = len(_LOOKBACKS)
    sums = [
        F.zeroifnull(
            F.sum(
                sample_weight
                * sum(terms[axis][row] * terms[axis][column] for axis in _AXES)
            )
        )
        for row in range(num_features)
        for column in range(num_features + 1)
    ]
    normal_equations = np.reshape(
        examples.agg(*sums).first(), (num_features, num_features + 1)
    )
    return np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[
        0
    ].tolist()


def predict_positions(
    detections: DataFrame,
    train_before: datetime,
    horizon: int = 5,
    outlier_scale_px: float = FRAME_BOUNDS.right / 4,
) -> ModelResult:
    """Train on points before `train_before` and predict the rest `horizon` frames ahead.

    The prediction is the current position plus a fitted linear combination of recent velocities.
    The quality metrics are `mean_error_px` and `baseline_error_px`, the error of predicting no
    movement. All training examples are used, but one that moves `outlier_scale_px` pixels gets half
    weight, and larger outliers get far less.
    """
    train_df, test_df = materialize_split(
        _build_examples(detections, horizon), F.col("timestamp") < as_utc(train_before)
    )
    weights = _fit_velocity_weights(train_df, outlier_scale_px)

    def predict_coordinate(axis: str) -> Column:
        return F.col(axis) + sum(
            v * w for v, w in zip(_velocity_columns(axis), weights, strict=True)
        )

    def mean_error(x: str, y: str) -> Column:
        return F.avg(length(F.col("actual_x") - F.col(x), F.col("actual_y") - F.col(y)))

    scored = test_df.withColumns(
        {f"predicted_{axis}": predict_coordinate(axis) for axis in _AXES}
    )
    metrics = scored.agg(
        F.count("*").alias("scored"),
        mean_error("predicted_x", "predicted_y").alias("mean_error_px"),
        mean_error("x", "y").alias("baseline_error_px"),
    )
    predictions = scored.select(
        *TRACK_KEY, "frame_id", "actual_x", "actual_y", "predicted_x", "predicted_y"
    )
    return ModelResult(predictions, metrics.first().asDict())
