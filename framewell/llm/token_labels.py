"""Infer token-level toxicity labels from document-level labels.

A word or prefix is a cue if it is far more frequent in toxic texts than in clean ones, and the
difference is significant after correcting for multiple comparisons. Near-duplicates are counted
once, as they would otherwise turn every rare word in one toxic text into a cue. Words that are
already cues are excluded when testing a prefix so they do not inflate its counts. Cues that occur
in toxic texts are labeled as toxic tokens.

A toxic text that contains a cue is considered covered. The search is repeated without the covered
texts, because rare insults and those in low-resource languages can reach significance among the
few toxic texts that remain.
"""

import numpy as np
import pyarrow as pa

from framewell.llm.tokens import Tokens

# Minimum ratio of a cue's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 8

# Maximum expected number of words that score as high as a cue by chance.
_MAX_FALSE_CUE_RATE = 0.1

_MINHASH_BANDS, _MINHASHES_PER_BAND = 8, 3


def _distinct_pairs(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids.astype(np.int64) << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _unique_text_mask(tokens: Tokens) -> np.ndarray:
    """Return a mask of texts that have tokens and are not MinHash duplicates of an earlier text."""
    first_tokens = np.flatnonzero(~tokens.continues)
    rng = np.random.default_rng(0)
    is_first = np.ones(len(first_tokens), bool)
    for _ in range(_MINHASH_BANDS):
        band = []
        for _ in range(_MINHASHES_PER_BAND):
            hashes = rng.integers(2**32, size=len(tokens.words), dtype=np.uint32)[
                tokens.kinds
            ]
            band.append(
                np.minimum.reduceat(hashes + 3 * np.roll(hashes, 1), first_tokens)
            )
        _, first_occurrences = np.unique(band, axis=1, return_index=True)
        is_first &= np.isin(np.arange(len(first_tokens)), first_occurrences)
    return np.isin(
        np.arange(len(tokens.text_starts)), tokens.texts[first_tokens[is_first]]
    )


def _select_cue_features(
    toxic_counts: np.ndarray, total_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return a mask of cue features, given their toxic and total document frequencies."""
    clean_counts = total_counts - toxic_counts
    has_lift = toxic_counts * (1 - base_rate) > _MIN_LIFT * clean_counts * base_rate

    # Chernoff bound on the binomial tail, times the number of features that could score as high.
    log_likelihood_ratio = sum(
        observed
        * np.log(np.maximum(observed, 1) / (np.maximum(total_counts, 1) * rate))
        for observed, rate in [(toxic_counts, base_rate), (clean_counts, 1 - base_rate)]
    )
    num_comparisons = np.cumsum(np.bincount(total_counts)[::-1])[::-1][toxic_counts]
    return has_lift & (
        num_comparisons * np.exp(-log_likelihood_ratio) <= _MAX_FALSE_CUE_RATE
    )


def _find_cue_words(
    features: list[pa.Array],
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return a mask of words that have a cue feature, given distinct (text ID, word ID) pairs."""
    has_cue = np.zeros(len(features[0]), bool)
    if is_toxic[text_ids].any() and not is_toxic[text_ids].all():
        for feature in features:
            feature_ids = feature.dictionary_encode().indices.fill_null(-1).to_numpy()
            is_candidate = (feature_ids >= 0) & ~has_cue
            pair_texts, pair_features = _distinct_pairs(
                text_ids[is_candidate[word_ids]],
                feature_ids[word_ids[is_candidate[word_ids]]],
            )
            counts = (
                np.bincount(f, None, len(feature_ids))
                for f in (pair_features[is_toxic[pair_texts]], pair_features)
            )
            has_cue |= (
                _select_cue_features(*counts, is_toxic[text_ids].mean())[feature_ids]
                & is_candidate
            )
    return has_cue


def label_tokens(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of toxic tokens. Finds none unless both toxic and clean texts contain words."""
    in_unique_text = _unique_text_mask(tokens)[tokens.texts]
    features = tokens.features()
    text_ids, word_ids = _distinct_pairs(
        tokens.texts[in_unique_text], tokens.kinds[in_unique_text]
    )
    has_cue = np.zeros(len(tokens.words), bool)
    while (cue_mask := _find_cue_words(features, text_ids, word_ids, is_toxic)).any():
        has_cue |= cue_mask
        is_covered = is_toxic & (
            np.bincount(text_ids[cue_mask[word_ids]], None, len(is_toxic)) > 0
        )
        text_ids, word_ids = (
            text_ids[~is_covered[text_ids]],
            word_ids[~is_covered[text_ids]],
        )
    return has_cue[tokens.kinds] & is_toxic[tokens.texts]
