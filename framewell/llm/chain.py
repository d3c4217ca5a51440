"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

The score of a tag sequence is the sum of the `log_odds` of its positive tokens, plus the `coupling`
of each positive token that follows another. With two tags, this is as expressive as a full
transition matrix. The coupling is 0 at the first token of each sequence, which keeps the sequences
independent. See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

import math
from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 30.0
_LEARNING_RATE = 1.0
_MIN_STEPS = 120
_MIN_PASSES = 2


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which preceding tokens scale each token's odds.

    Each step is a 2x2 matrix. Tokens are split into about sqrt(n) chunks and the matrix products
    are vectorised across chunks, so even one long sequence needs only O(sqrt(n)) array operations.
    """
    num_tokens = len(odds)
    chunk_size = math.isqrt(num_tokens) + 1
    odds, transitions = (
        np.pad(values, (0, -num_tokens % chunk_size), constant_values=1.0)
        .reshape(-1, chunk_size)
        .T.copy()
        for values in (odds, transitions)
    )

    negative, positive = np.eye(2)[:, :, None].repeat(odds.shape[1], axis=2)
    for token_odds, transition in zip(odds, transitions):
        negative, positive = negative + positive, token_odds * (
            negative + transition * positive
        )
        scale = 1 / negative[0]
        negative = negative * scale
        positive = positive * scale

    boundary_odds = [0.0]
    for a, b, c, d in zip(*positive.tolist(), *negative.tolist()):
        boundary_odds.append((a + b * boundary_odds[-1]) / (c + d * boundary_odds[-1]))

    messages = np.empty_like(odds)
    prev_odds = np.array(boundary_odds[:-1])
    for step, (token_odds, transition) in enumerate(zip(odds, transitions)):
        messages[step] = (1 + transition * prev_odds) / (1 + prev_odds)
        prev_odds = token_odds * messages[step]
    return messages.T.ravel()[:num_tokens]


def compute_marginals(
    log_odds: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(y[i] = 1) and P(y[i - 1] = y[i] = 1), using forward-backward."""
    odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.exp(coupling)
    forward_odds = odds * _forward_messages(odds, transitions)
    marginal_odds = (
        forward_odds
        * _forward_messages(odds[::-1], np.roll(transitions[::-1], 1))[::-1]
    )
    token_probs = marginal_odds / (1 + marginal_odds)
    prev_odds = transitions * np.append(0.0, forward_odds)[:-1]
    return token_probs, token_probs * prev_odds / (1 + prev_odds)


class TaggedBatch(NamedTuple):
    """A training batch of token type ids, sequence continuation flags and binary tags."""

    kinds: np.ndarray
    continues: np.ndarray
    is_marked: np.ndarray


def fit_linear_chain_crf(
    batches: Sequence[TaggedBatch], features: np.ndarray, ridge: float
) -> tuple[float, np.ndarray, float]:
    """Maximise the conditional likelihood of the tags with mini-batch AdaGrad.

    Row k of `features` holds the 1-based feature ids of token type k, padded with 0.
    Returns the bias, the weights indexed by feature id, and the coupling.
    """
    num_positive = sum(batch.is_marked.sum() for batch in batches)
    num_negative = sum(len(batch.kinds) for batch in batches) - num_positive
    num_weights = features.max() + 1
    parameters = np.zeros(num_weights + 2)
    parameters[-2] = math.log((num_positive + 1) / (num_negative + 1))
    squared_gradient_sum = np.ones_like(parameters)

    num_steps = max(_MIN_STEPS, _MIN_PASSES * len(batches))
    for token_types, is_continuation, is_positive in islice(cycle(batches), num_steps):
        (bias, coupling), feature_ids = parameters[-2:], features[token_types]
        token_probs, pair_probs = compute_marginals(
            bias + parameters[feature_ids].sum(axis=1), coupling * is_continuation
        )
        errors = is_positive - token_probs
        pair_errors = (is_positive & np.roll(is_positive, 1)) - pair_probs

        gradient = np.bincount(
            feature_ids.ravel(), errors.repeat(feature_ids.shape[1]), len(parameters)
        )
        gradient[-1] = pair_errors[is_continuation].sum()
        gradient -= ridge / len(batches) * parameters
        gradient[0], gradient[-2] = 0.0, errors.sum()
        squared_gradient_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return float(parameters[-2]), parameters[:num_weights], float(parameters[-1])
