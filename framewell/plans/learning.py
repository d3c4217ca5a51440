"""Machine learning plans on the catalog. Supervised models train on data before this month."""

import logging

from pyspark.sql import DataFrame, SparkSession

from framewell.models.geometry import predict_classes
from framewell.models.motion import predict_positions
from framewell.models.novelty import rank_unusual_clips
from framewell.models.routes import cluster_routes
from framewell.models.scored import ModelResult
from framewell.models.tiers import score_clips
from framewell.plans.inputs import MONTH_START, detections

logger = logging.getLogger(__name__)


def _report_metrics(model_name: str, scored: ModelResult) -> DataFrame:
    logger.info("quality of the %s model: %s", model_name, dict(scored.quality))
    return scored.rows


def tier_classifier(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score this month's clips by their likelihood of being hits."""
    return _report_metrics(
        "tier", score_clips(detections(spark, snapshot), MONTH_START)
    )


def class_from_geometry(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict the class of this month's tracks using only box shape and motion features."""
    return _report_metrics(
        "class", predict_classes(detections(spark, snapshot), MONTH_START)
    )


def next_position_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict the positions of this month's tracked objects five frames ahead."""
    return _report_metrics(
        "position", predict_positions(detections(spark, snapshot), MONTH_START)
    )


def route_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster all tracks into eight typical routes."""
    return _report_metrics(
        "route", cluster_routes(detections(spark, snapshot), routes=8)
    )


def unusual_clips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank all clips by deviation from their camera's baseline."""
    return rank_unusual_clips(detections(spark, snapshot))
