"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary tags.

A tag sequence's score is the sum of the feature weights of tokens tagged 1, plus a transition weight for each
adjacent pair tagged 1. With two tags, any set of emission and transition scores can be written in this form.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from ledgersift.llm.ragged import mix64, window_hashes
from ledgersift.llm.texts import DIGIT, LETTER, TextBatch

PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 6)
# Keeps products of odds within floating-point range.
MAX_LOG_ODDS = 60
CURVATURE_PAIRS = 8
MAX_STEPS = 2000
TOLERANCE = 1e-4


class TokenFeatures:
    """Sparse hashed token features for a batch of texts: token ``holders[i]`` has the feature ``keys[i]``.

    The first ``own`` entries are the lowercased words and their proper prefixes and suffixes. The rest are
    bigrams, listed once for their first token and again for their second.
    """

    def __init__(self, texts: TextBatch) -> None:
        self.starts, self.ends, self.bounds = texts.spans(texts.are(LETTER | DIGIT))
        self.continues = np.ones(len(self), bool)
        self.continues[self.bounds[self.bounds < len(self)]] = False

        hasher = texts.hasher(texts.lower())
        lengths = self.ends - self.starts
        word_hashes = hasher(self.starts, self.ends)
        right_idx = np.flatnonzero(self.continues)
        features = [(np.arange(len(self)), word_hashes)]
        for length in PREFIX_LENGTHS:
            token_idx = np.flatnonzero(lengths > length)
            features.append(
                (
                    token_idx,
                    hasher(self.starts[token_idx], self.starts[token_idx] + length) + 1,
                )
            )
        for length in SUFFIX_LENGTHS:
            token_idx = np.flatnonzero(lengths > length)
            features.append(
                (
                    token_idx,
                    mix64(hasher(self.ends[token_idx] - length, self.ends[token_idx])),
                )
            )
        bigrams = window_hashes(word_hashes, 2)[right_idx - 1]
        self.holders, self.keys = map(
            np.concatenate,
            zip(*features, (right_idx - 1, bigrams), (right_idx, bigrams)),
        )
        self.own = len(self.keys) - 2 * len(bigrams)

    def __len__(self) -> int:
        return len(self.starts)


@dataclass(frozen=True)
class CRFModel:
    """A fitted CRF. ``weights`` holds one weight per entry in ``features``, then the transition weight and the bias."""

    features: pd.Index
    weights: np.ndarray

    def marginals(self, tokens: TokenFeatures) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full text."""
        feature_weights = np.append(self.weights[:-2], 0)[
            self.features.get_indexer(tokens.keys)
        ]
        emissions = (
            np.bincount(tokens.holders, feature_weights, len(tokens)) + self.weights[-1]
        )
        return forward_backward(emissions, self.weights[-2] * tokens.continues)[0]


def fit_crf(tokens: TokenFeatures, tags: np.ndarray, l2_reg: float) -> CRFModel:
    """Fit a CRF by maximizing the conditional log-likelihood minus the L2 penalty ``l2_reg / 2 * |weights|^2``."""
    feature_idx, features = pd.factorize(tokens.keys)
    positive_pairs = tags & np.roll(tags, 1) & tokens.continues
    # Precondition by feature frequency so frequent and rare features converge at similar rates.
    scale = (1 + np.append(np.bincount(feature_idx), [len(tags)] * 2)) ** -0.25

    def loss_fn(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        emissions = (
            np.bincount(tokens.holders, weights[feature_idx], len(tokens)) + weights[-1]
        )
        token_marginals, pair_marginals, log_z = forward_backward(
            emissions, weights[-2] * tokens.continues
        )
        loss = (
            log_z
            - emissions @ tags
            - weights[-2] * positive_pairs.sum()
            + l2_reg / 2 * weights @ weights
        )
        errors = token_marginals - tags
        shared_grad = [
            pair_marginals @ tokens.continues - positive_pairs.sum(),
            errors.sum(),
        ]
        return (
            loss,
            (
                np.append(np.bincount(feature_idx, errors[tokens.holders]), shared_grad)
                + l2_reg * weights
            )
            * scale,
        )

    return CRFModel(pd.Index(features), minimize(loss_fn, np.zeros(len(scale))) * scale)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals ``P(tag[t] = 1)`` and ``P(tag[t - 1] = tag[t] = 1)``, and the log partition function.

    ``transitions[t]`` is the transition weight between tokens ``t - 1`` and ``t``. A zero makes the two sides
    independent, so any number of texts can be concatenated.
    """
    odds, pair_odds = (
        np.exp(scores.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
        for scores in (emissions, transitions)
    )
    forward = _solve_recurrence(odds * pair_odds, odds, np.ones(len(odds)))
    backward = _solve_recurrence(
        (odds * np.roll(pair_odds, -1))[::-1], odds[::-1], np.ones(len(odds))
    )[::-1]
    prev_forward = np.append(0, forward)[:-1]
    joint = prev_forward * pair_odds * backward
    normalizer = 1 + prev_forward + backward + joint
    return (backward + joint) / normalizer, joint / normalizer, np.log1p(forward).sum()


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` with initial value 0.

    Two steps compose into one of the same form, so a sequence of length n takes O(log n) array operations.
    """
    if len(a) < 2:
        return b
    (a0, b0, c0), (a1, b1, c1) = (
        [coeffs[offset : len(a) // 2 * 2 : 2] for coeffs in (a, b, c)]
        for offset in (0, 1)
    )
    divisor = c1 * b0 + 1
    values = b.copy()
    values[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) / divisor,
        (a1 * b0 + b1) / divisor,
        (c1 * a0 + c0) / divisor,
    )
    values[2::2] = (a[2::2] * values[1:-1:2] + b[2::2]) / (c[2::2] * values[1:-1:2] + 1)
    return values


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function, starting from ``x``, using L-BFGS with backtracking line search."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=CURVATURE_PAIRS)
    for _ in range(MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad, curvature in reversed(history):
            alphas.append(delta_x @ step / curvature)
            step -= alphas[-1] * delta_grad
        step *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / max(np.linalg.norm(gradient), 1)
        )
        for delta_x, delta_grad, curvature in history:
            step += (alphas.pop() - delta_grad @ step / curvature) * delta_x
        if -(gradient @ step) <= TOLERANCE * max(loss, 1):
            return x
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient, step @ (trial[1] - gradient)))
        x, (loss, gradient) = x + step, trial
    raise RuntimeError(f"The tagger did not converge in {MAX_STEPS} steps")
