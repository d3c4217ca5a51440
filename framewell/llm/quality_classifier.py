"""A quality classifier that combines text features with hierarchical site priors.

A small model scores each text from its surface features. The scores are aggregated into a posterior
rate of good documents for each host, shrunk toward the corpus rate, and for each path, shrunk
toward its host's rate. The shrinkage strength at each level is estimated from the variance between
its groups. The final score combines the document's likelihood ratio with its path's posterior.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.llm.learning import fit_logistic, sample_labelled
from framewell.llm.rows import (
    checkpoint_and_free_shuffles,
    document_key,
    join_decisions,
    unnest_columns,
    nest_columns,
)

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
    "\n",
)
_CLASS_OF_BYTE = bytes(
    next((i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars), 255)
    for byte in range(256)
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 7
_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98, 1.0)

# Bounds on each level's prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6

# Clamp site priors away from 0 and 1 so they cannot override strong evidence from the text.
_MIN_PRIOR = 0.02


def _extract_features(text: bytes) -> list[float]:
    """Extract character-class, word-length and repetition features from the full text."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_classes = text.translate(_CLASS_OF_BYTE)
    n_bytes = max(1, len(text))
    n_words = max(1, len(words))
    return [
        *(byte_classes.count(i) / n_bytes for i in range(len(_BYTE_CLASSES))),
        math.log(n_words),
        math.log(n_bytes / n_words),
        sum(n for word, n in word_counts.items() if len(word) <= 3 and word.isalpha())
        / n_words,
        max(word_counts.values(), default=0) / n_words,
        len(word_counts) / n_words,
        (len(set(pairwise(words))) + 1) / n_words,
        sum(map(len, set(lines))) / max(1, sum(map(len, lines))),
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_extract_features(text.as_py() or b"") for text in texts]).reshape(
        -1, _NUM_FEATURES
    )


def _expand_ramp_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand features into an intercept and ramps that rise from 0 to 1 between adjacent knots."""
    ramps = [
        (features - low) / np.maximum(high - low, 1e-3) for low, high in pairwise(knots)
    ]
    return np.hstack([np.ones((len(features), 1)), *ramps]).clip(0, 1)


@dataclass(frozen=True)
class QualityModel:
    """An additive model with one piecewise linear function per text feature."""

    knots: np.ndarray
    weights: np.ndarray
    good_share: float

    def log_odds(self, text: Column) -> Column:
        """Compute the log odds that the full text is good. Null text is treated as empty."""

        @F.arrow_udf("double")
        def quality_log_odds(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _expand_ramp_basis(_build_feature_matrix(texts), self.knots)
                    * self.weights
                ).sum(axis=1)
            )

        return quality_log_odds(text.cast("binary"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Train on at most `max_rows` documents whose `quality` in `labels` is 1 (good) or 0.

    Null labels are ignored. With no labels at all, the model gives every text a neutral score.
    """

    @F.arrow_udf("array<double>")
    def extract_text_features(texts: pa.Array) -> pa.Array:
        return pa.array(_build_feature_matrix(texts).tolist(), pa.list_(pa.float64()))

    quality_labels = labels.select("doc_id", "quality")
    sample = sample_labelled(
        docs, quality_labels, max_rows, extract_text_features
    ).toArrow()
    features = (
        sample["example"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    is_good = sample["quality"].to_numpy() > 0
    quantile_input = features if len(features) else np.zeros((1, _NUM_FEATURES))
    knots = np.quantile(quantile_input, _KNOT_QUANTILES, axis=0)
    weights = fit_logistic(_expand_ramp_basis(features, knots), is_good, ridge=0.1)
    return QualityModel(knots, weights, float((is_good.sum() + 1) / (len(is_good) + 2)))


def url_levels(url: Column) -> list[Column]:
    """Extract the hierarchy levels of a URL: its host and first path segment."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return [F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)]


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the parent mean's weight, as a document pseudo-count, by the method of moments."""
    n, total = F.col("n"), F.col("total")
    n_groups, n_docs, ss_within, ss_between = groups.agg(
        F.count("*"),
        F.sum(n),
        F.sum(F.col("squares") - total**2 / n),
        F.sum(n * (total / n - F.col("parent")) ** 2),
    ).first()
    if not n_groups or n_docs == n_groups:
        return _MAX_STRENGTH
    var_within = ss_within / (n_docs - n_groups)
    var_between = (ss_between - n_groups * var_within) / n_docs
    return (
        min(max(var_within / var_between, _MIN_STRENGTH), _MAX_STRENGTH)
        if var_between > 0
        else _MAX_STRENGTH
    )


def _with_site_priors(
    scored: DataFrame, levels: Sequence[str], base_rate: float
) -> DataFrame:
    """Add `prior`: the posterior of each row's finest group, excluding the row's own `chance`."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    leaf_stats = checkpoint_and_free_shuffles(
        scored.groupBy(*levels, "identity.text_hash")
        .agg(F.min("chance").alias("total"))
        .withColumns({"n": F.lit(1), "squares": F.col("total") ** 2})
        .groupBy(*levels)
        .agg(*sum_exprs)
    )
    n, total, _ = leaf_stats.agg(*sum_exprs).first()
    global_mean = ((total or 0) + _MIN_STRENGTH * base_rate) / (
        (n or 0) + _MIN_STRENGTH
    )

    # A document's leave-one-out prior is a linear function of its own predicted probability.
    sites = leaf_stats.withColumns(
        {
            "parent": F.lit(global_mean),
            "intercept": F.lit(global_mean),
            "slope": F.lit(0.0),
        }
    )
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        groups = checkpoint_and_free_shuffles(
            sites.dropna(subset=keys)
            .groupBy(*keys)
            .agg(*sum_exprs, F.min("parent").alias("parent"))
        )
        strength = _estimate_prior_strength(groups)
        n, total = F.col("sums.n"), F.col("sums.total")
        updates = {
            "parent": (total + strength * F.col("parent")) / (n + strength),
            "intercept": (total + strength * F.col("intercept")) / (n - 1 + strength),
            "slope": (strength * F.col("slope") - 1) / (n - 1 + strength),
        }
        sites = sites.join(
            groups.select(*keys, F.struct("n", "total").alias("sums")), keys, "left"
        )
        sites = sites.withColumns(
            {name: F.coalesce(expr, name) for name, expr in updates.items()}
        )
        sites = sites.drop("sums")

    site = F.struct(*levels).alias("site")
    priors = checkpoint_and_free_shuffles(sites.select(site, "intercept", "slope"))
    prior = F.col("intercept") + F.col("slope") * F.col("chance")
    clamped_prior = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return (
        scored.select("*", site).join(priors, "site").withColumn("prior", clamped_prior)
    )


def _score_documents(
    docs: DataFrame, model: QualityModel, levels: Sequence[Column | str]
) -> DataFrame:
    if not levels:
        raise ValueError("name at least one level, such as the host")
    level_cols = [f"level_{depth}" for depth in range(len(levels))]
    scored = docs.select(document_key(), model.log_odds(F.col("text")), *levels)
    scored = checkpoint_and_free_shuffles(
        scored.toDF("identity", "log_odds", *level_cols)
    )
    scored = scored.withColumn("chance", 1 / (1 + F.exp(-F.col("log_odds"))))
    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(model.good_share))
    score = F.round(1 / (1 + F.exp(-log_likelihood_ratio - _logit(F.col("prior")))), 9)
    return _with_site_priors(scored, level_cols, model.good_share).withColumn(
        "score", score
    )


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    levels: Sequence[Column | str],
    threshold: float = 0.5,
) -> DataFrame:
    """Score each document from its text and its site prior.

    Returns `doc_id`, `text_score` (model only), `site_prior`, `score` (combined) and `kept` (whether
    `score` meets the threshold). All three scores are probabilities that the document is good.

    `levels` are ordered from coarsest to finest, such as host then path; see `url_levels`.
    Duplicate texts count once within their finest group, and a document is excluded from its own
    prior. A null level falls back to the prior of the parent level, or of the corpus. Null text is
    treated as empty. Returns one row per input row, including duplicates and rows with a null id.
    """
    return _score_documents(docs, model, levels).select(
        "identity.doc_id",
        F.col("chance").alias("text_score"),
        F.round("prior", 9).alias("site_prior"),
        "score",
        (F.col("score") >= threshold).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    levels: Sequence[Column | str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter to the rows that `classify_quality` marks as `kept`, preserving all columns."""
    rejected = _score_documents(docs, model, levels).filter(F.col("score") < threshold)
    rejected = checkpoint_and_free_shuffles(
        rejected.select("identity", "site").distinct()
    )
    site = F.struct(*levels).cast(rejected.schema["site"].dataType).alias("site")
    keyed_docs = nest_columns(docs, document_key(), site)
    return unnest_columns(
        join_decisions(keyed_docs, rejected, ["identity", "site"], "left_anti")
    )
