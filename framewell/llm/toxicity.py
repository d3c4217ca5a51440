"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF tags each token as toxic or non-toxic. Its forward-backward marginals identify toxic spans
and sum to the expected number of toxic tokens in any passage. A document is scored by its most
toxic passage, so surrounding clean text cannot mask it. Training uses a size-limited sample.
Inference is a single pass over the full texts, with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.llm.chain import TaggedBatch, fit_linear_chain_crf, compute_marginals
from framewell.llm.learning import fit_logistic, sample_stratified, sigmoid
from framewell.llm.token_labels import label_tokens
from framewell.llm.tokens import Tokens
from framewell.operators.batches import split_texts_by_size, slice_by_size

_PREDICTION_SCHEMA = (
    "struct<score double, toxic_tokens double, spans array<struct<start int, end int>>>"
)
_BYTES_PER_BATCH = 1 << 20
_TOKENS_PER_STEP = 20_000
_PASSAGE_TOKENS = 400


@dataclass(frozen=True)
class ToxicityTagger:
    """A trained CRF tagger. The default instance tags nothing as toxic.

    Attributes:
        weights: A mapping from feature value to weight for each type of word feature.
        bias: The log odds of a token with no known features.
        coupling: The transition weight that adjacent toxic tokens add to each other's log odds.
        calibration: Coefficients mapping a passage's expected toxic tokens and length to log odds.
    """

    weights: tuple[dict[str, float], ...] = ()
    bias: float = -30.0
    coupling: float = 0.0
    calibration: tuple[float, ...] = (-30.0, 0.0, 0.0)

    def _chances(self, tokens: Tokens) -> np.ndarray:
        log_odds = np.full(len(tokens.words), self.bias)
        for feature, weights in zip(tokens.features(), self.weights):
            indices = pc.index_in(
                feature, pa.array(weights.keys(), pa.string())
            ).fill_null(-1)
            log_odds += np.array([*weights.values(), 0.0])[indices.to_numpy()]
        return compute_marginals(
            log_odds[tokens.kinds], self.coupling * tokens.continues
        )[0]

    def _tag(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        probs = self._chances(tokens)
        expected_counts, features = _aggregate_token_scores(tokens, probs)
        scores = sigmoid((features * self.calibration).sum(axis=1))
        return pa.StructArray.from_arrays(
            [
                pa.array(scores.round(6)),
                pa.array(expected_counts.round(6)),
                _extract_spans(tokens, probs > 0.5),
            ],
            ["score", "toxic_tokens", "spans"],
        )

    def verdict(self, text: Column) -> Column:
        """Tag the full text and return a struct of the three predictions in `score_toxicity`."""

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                map(self._tag, split_texts_by_size(texts, _BYTES_PER_BATCH))
            )

        return toxicity(text.cast("binary"))


def _aggregate_token_scores(
    tokens: Tokens, probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's expected number of toxic tokens and its calibration features."""
    num_texts = len(tokens.text_starts)
    lengths = np.bincount(tokens.texts, minlength=num_texts)
    first_tokens = np.cumsum(lengths) - lengths
    prefix_sums = np.append(0.0, np.cumsum(probs))
    window_starts = np.maximum(
        np.arange(len(probs)) + 1 - _PASSAGE_TOKENS, first_tokens[tokens.texts]
    )
    max_window_sums = np.zeros(num_texts)
    max_window_sums[lengths > 0] = np.maximum.reduceat(
        prefix_sums[1:] - prefix_sums[window_starts], first_tokens[lengths > 0]
    )
    features = [
        np.ones(num_texts),
        np.log1p(10 * max_window_sums),
        np.minimum(lengths / _PASSAGE_TOKENS, 1),
    ]
    return prefix_sums[first_tokens + lengths] - prefix_sums[
        first_tokens
    ], np.column_stack(features)


def _extract_spans(tokens: Tokens, toxic_mask: np.ndarray) -> pa.ListArray:
    """Return the start and end offsets of each run of consecutive toxic tokens, per text."""
    continues_span = toxic_mask & np.roll(toxic_mask, 1) & tokens.continues
    first_tokens = np.flatnonzero(toxic_mask & ~continues_span)
    last_tokens = np.flatnonzero(toxic_mask & ~np.roll(continues_span, -1))
    bounds = [tokens.offsets(first_tokens)[:, 0], tokens.offsets(last_tokens)[:, 1]]
    spans = pa.StructArray.from_arrays(
        [b.astype(np.int32) for b in bounds], ["start", "end"]
    )
    offsets = np.searchsorted(
        tokens.texts[first_tokens], np.arange(len(tokens.text_starts) + 1)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _tokens_in_spans(tokens: Tokens, spans_by_text: list[list[dict]]) -> np.ndarray:
    starts, ends = tokens.offsets(np.arange(len(tokens.kinds))).T
    text_offsets = np.searchsorted(tokens.texts, np.arange(len(spans_by_text) + 1))
    in_span = np.zeros(len(starts), bool)
    for text_id, spans in enumerate(spans_by_text):
        token_slice = slice(text_offsets[text_id], text_offsets[text_id + 1])
        for span in spans:
            in_span[token_slice] |= (starts[token_slice] < span["end"]) & (
                ends[token_slice] > span["start"]
            )
    return in_span


def _fit_crf(tokens: Tokens, toxic_mask: np.ndarray) -> ToxicityTagger:
    """Train the CRF on labeled tokens, using only features that occur on toxic tokens."""
    toxic_word_ids = np.unique(tokens.kinds[toxic_mask])
    index_maps, columns, next_index = [], [], 1
    for feature in tokens.features():
        vocab = feature.take(toxic_word_ids).drop_null().unique()
        index_maps.append(
            {value: next_index + n for n, value in enumerate(vocab.to_pylist())}
        )
        columns.append(
            pc.index_in(feature, vocab).fill_null(-next_index).to_numpy() + next_index
        )
        next_index += len(vocab)

    continues_text = tokens.continues
    text_offsets = np.append(np.flatnonzero(~continues_text), len(continues_text))
    batches = [
        TaggedBatch(
            tokens.kinds[token_slice],
            continues_text[token_slice],
            toxic_mask[token_slice],
        )
        for text_slice in slice_by_size(np.diff(text_offsets), _TOKENS_PER_STEP)
        for token_slice in [
            slice(text_offsets[text_slice.start], text_offsets[text_slice.stop])
        ]
    ]
    bias, weights, coupling = fit_linear_chain_crf(
        batches, np.column_stack(columns), ridge=0.1
    )
    feature_weights = tuple(
        {value: float(weights[n]) for value, n in index_map.items()}
        for index_map in index_maps
    )
    return ToxicityTagger(feature_weights, bias, coupling)


def _fit_sample(sample: pa.Table) -> ToxicityTagger:
    texts = sample["example"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    tokens = Tokens.of(texts)
    if "spans" in sample.column_names:
        token_labels = _tokens_in_spans(tokens, sample["spans"].to_pylist())
    else:
        token_labels = label_tokens(tokens, is_toxic)
    if not token_labels.any():
        return ToxicityTagger()
    tagger = _fit_crf(tokens, token_labels)

    # Add one empty non-toxic text to constrain the calibration if the sample has no short texts.
    batches = map(
        Tokens.of, [*split_texts_by_size(texts, _BYTES_PER_BATCH), pa.array([b""])]
    )
    features = np.vstack(
        [_aggregate_token_scores(batch, tagger._chances(batch))[1] for batch in batches]
    )
    calibration = fit_logistic(features, np.append(is_toxic, False), ridge=0.1)
    return replace(tagger, calibration=tuple(calibration))


def fit_toxicity_tagger(
    docs: DataFrame,
    labels: DataFrame,
    *,
    spans: str | None = None,
    max_rows: int = 2_500,
    max_bytes: int = 6_000_000,
) -> ToxicityTagger:
    """Train a tagger on `docs` joined to `labels` on `doc_id`, with `toxic` (1 or 0) as the label.

    Null labels are ignored. If no tokens are labeled toxic, the returned tagger detects nothing.

    Args:
        spans: Column in `labels` listing each text's toxic spans as `start` and `end` code point
            offsets. If omitted, token labels are inferred by `token_labels.label_tokens`.
        max_rows: Maximum number of texts to sample per class.
        max_bytes: Maximum bytes of text to sample per class. Texts are not truncated.
    """
    span_columns = [F.coalesce(spans, F.array()).alias("spans")] if spans else []
    targets_df = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic"), *span_columns
    )
    sample_df = sample_stratified(docs, targets_df, "toxic", max_rows, max_bytes)
    return _fit_sample(sample_df.toArrow().sort_by("text_hash"))


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Score the full text of each document. No other column affects the score.

    Returns `doc_id`, `score` (0 to 1, where 0.5 or above is toxic), `toxic_tokens` (the expected
    count) and `spans`: the 0-based `start` and `end` code point offsets of each run of tokens with
    a toxicity probability above 0.5. Null text is treated as empty and gets a low score and no
    spans. There is one output row per input row, including duplicates and rows with a null ID.
    """
    tagged_df = docs.select("doc_id", tagger.verdict(F.col("text")).alias("verdict"))
    return tagged_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows with a toxicity score below `threshold`, keeping all columns."""
    return docs.filter(tagger.verdict(F.col("text"))["score"] < threshold)
