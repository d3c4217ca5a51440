"""Classifies tracks from bounding box and motion features to flag likely mislabeled tracks."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.functions.boxes import select_boxes_with_centres, length
from framewell.functions.instants import MICROS_PER_SECOND, as_utc, micros_between
from framewell.models.scored import ModelResult
from framewell.operators.ranks import most_frequent
from framewell.schema import CORNER_COLUMNS, TRACK_KEY
from framewell.sources.scratch import materialize_split


def _extract_track_features(detections: DataFrame) -> DataFrame:
    """Compute each track's most frequent class, mean box shape, mean y position and speed."""
    x1, y1, x2, y2 = (F.col(name).cast("double") for name in CORNER_COLUMNS)
    class_stats = (
        select_boxes_with_centres(detections)
        .groupBy(*TRACK_KEY, "class_name")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.log(x2 - x1)).alias("log_widths"),
            F.sum(F.log(y2 - y1)).alias("log_heights"),
            F.sum("y").alias("ys"),
            *(F.min(name).alias(f"min_{name}") for name in ("x", "y", "timestamp")),
            *(F.max(name).alias(f"max_{name}") for name in ("x", "y", "timestamp")),
        )
    )
    log_width, log_height, y = (
        F.sum(name) / F.sum("rows") for name in ("log_widths", "log_heights", "ys")
    )
    extent = length(F.max("max_x") - F.min("min_x"), F.max("max_y") - F.min("min_y"))
    seconds = (
        micros_between(F.min("min_timestamp"), F.max("max_timestamp"))
        / MICROS_PER_SECOND
    )
    speed = F.coalesce(F.try_divide(extent, seconds), F.lit(-1.0))
    return class_stats.groupBy(*TRACK_KEY).agg(
        most_frequent("class_name", "rows").alias("main_class"),
        F.min("min_timestamp").alias("started_at"),
        array_to_vector(
            F.array(log_width, log_height, log_width - log_height, y, speed)
        ).alias("features"),
    )


def predict_classes(
    detections: DataFrame, train_before: datetime, seed: int = 0
) -> ModelResult:
    """Train on tracks that started before `train_before` and add `predicted_class` to the rest.

    The model is a small random forest. The quality metrics are `accuracy` on the scored tracks and
    `baseline_accuracy`, the accuracy of always predicting the most frequent training class.
    """
    train_df, test_df = materialize_split(
        _extract_track_features(detections), F.col("started_at") < as_utc(train_before)
    )
    if train_df.isEmpty():
        majority_class = None
        scored = test_df.withColumn("predicted_class", F.lit(None).cast("string"))
    else:
        indexer = StringIndexer(inputCol="main_class", outputCol="label").fit(train_df)
        forest = RandomForestClassifier(
            numTrees=8, maxDepth=8, minInstancesPerNode=3, seed=seed
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=indexer.labels
        )
        majority_class = indexer.labels[0]
        scored = label_converter.transform(
            forest.fit(indexer.transform(train_df)).transform(test_df)
        )

    metrics = scored.agg(
        F.count("*").alias("scored"),
        F.avg((F.col("main_class") == F.col("predicted_class")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("main_class") == majority_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return ModelResult(
        scored.select(*TRACK_KEY, "main_class", "predicted_class"),
        metrics.first().asDict(),
    )
