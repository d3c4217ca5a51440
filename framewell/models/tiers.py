"""Trains a hit vs. near-miss classifier so that hit-like near misses are reviewed first."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.functions.boxes import has_valid_box
from framewell.functions.instants import as_utc
from framewell.functions.numbers import has_valid_confidence
from framewell.models.scored import ModelResult
from framewell.schema import CLIP_KEY, HITS, NEAR_MISSES
from framewell.sources.scratch import materialize_split


def _extract_clip_features(detections: DataFrame) -> DataFrame:
    """Build a vector of finite features for each clip, without leaking its tier or IDs."""
    confidence = F.when(has_valid_confidence(), F.col("confidence").cast("double"))
    features = [
        F.max(confidence),
        F.avg(confidence),
        F.min(confidence),
        F.stddev_pop(confidence),
        F.count(confidence) / F.count("*"),
        F.count_if(has_valid_box()) / F.count("*"),
        F.log(F.count("*")),
    ]
    return (
        detections.filter(F.col("tier").isin(HITS, NEAR_MISSES))
        .groupBy(*CLIP_KEY)
        .agg(
            F.min("timestamp").alias("started_at"),
            array_to_vector(F.array(*map(F.zeroifnull, features))).alias("features"),
        )
        .withColumn("label", (F.col("tier") == HITS).cast("double"))
    )


def _count_labels(clips: DataFrame) -> tuple[int, int]:
    return clips.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()


def score_clips(detections: DataFrame, train_before: datetime) -> ModelResult:
    """Train on clips that started before `train_before` and add `hit_score` to the rest.

    The model is a logistic regression. If either tier is missing from the training set, every clip
    gets the smoothed hit rate instead. The quality metric is `auc`, the probability that a scored
    hit ranks above a scored near miss.
    """
    train_df, test_df = materialize_split(
        _extract_clip_features(detections), F.col("started_at") < as_utc(train_before)
    )
    hits, near_misses = _count_labels(train_df)
    if hits and near_misses:
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "hit_score", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn(
            "hit_score", F.lit((hits + 1) / (hits + near_misses + 2))
        )

    test_label_counts = _count_labels(test_df)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="hit_score")
    metrics = {
        "trained_on": hits + near_misses,
        "scored": sum(test_label_counts),
        "auc": evaluator.evaluate(scored) if all(test_label_counts) else None,
    }
    return ModelResult(scored.select(*CLIP_KEY, "hit_score"), metrics)
