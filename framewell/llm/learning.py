"""Shared classifier utilities: bounded sampling of labelled texts, and logistic regression."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.llm.rows import checkpoint_and_free_shuffles

_NEWTON_STEPS = 30


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    max_label = F.max(F.struct(*labels.drop("doc_id").columns)).alias("label")
    deduplicated_df = labels.dropna().groupBy("doc_id").agg(max_label)
    return deduplicated_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)


def _build_examples(
    docs: DataFrame,
    sampled_labels_df: DataFrame,
    feature_fn: Callable[[Column], Column],
) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            F.xxhash64(text).alias("text_hash"),
            feature_fn(text).alias("example"),
            "label",
        )
        .groupBy("text_hash")
        .agg(F.first("example").alias("example"), F.max("label").alias("label"))
    )


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    feature_fn: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Deterministically sample up to `max_rows` distinct texts with their labels.

    `labels` has a `doc_id` plus label columns; rows containing a null are dropped. Ids are sampled
    first and broadcast, so only sampled texts are shuffled. Conflicting labels for the same text
    resolve to the maximum, and null text is treated as empty.

    Returns the label columns and `example`, the result of `feature_fn` on the text's UTF-8 bytes.
    """
    examples_df = _build_examples(docs, _sample_labels(labels, max_rows), feature_fn)
    return examples_df.orderBy("text_hash").limit(max_rows).select("example", "label.*")


def sample_stratified(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample full texts like `sample_labelled`, stratified by the boolean column `label_col`.

    Each class is limited to `max_rows` texts and `max_bytes` bytes. Documents are scanned once and
    selection uses only their sizes, so no task collects texts that exceed the budget.

    Returns the label columns, the text as `example`, and its `text_hash`.
    """

    def sample_per_class(
        df: DataFrame, sample_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return sample_fn(df.filter(F.col(label_col))).unionByName(
            sample_fn(df.filter(~F.col(label_col)))
        )

    sampled_labels_df = sample_per_class(
        labels, lambda df: _sample_labels(df, max_rows)
    )
    examples_df = checkpoint_and_free_shuffles(
        _build_examples(docs, sampled_labels_df, lambda text: text).select(
            "text_hash", "example", "label.*", F.octet_length("example").alias("size")
        )
    )
    sizes_df = examples_df.select("text_hash", "size", label_col).filter(
        F.col("size") <= max_bytes
    )
    selected_df = (
        sample_per_class(sizes_df, lambda df: df.orderBy("text_hash").limit(max_rows))
        .withColumn(
            "reached",
            F.sum("size").over(Window.partitionBy(label_col).orderBy("text_hash")),
        )
        .filter(F.col("reached") <= max_bytes)
    )
    return examples_df.join(F.broadcast(selected_df), "text_hash", "left_semi").drop(
        "size"
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method and return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - ridge * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
