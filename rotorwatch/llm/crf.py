"""A linear-chain conditional random field (CRF) with two tags (Lafferty et al., 2001).

Sequences are concatenated into one array, and `is_start` marks the first token of each. Every token
has a fixed number of hashed features, whose weights sum to its score for tag 1 relative to tag 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

FEATURE_BITS = 23
SEGMENT_TOKENS = 16
BATCH_SEGMENTS = 512
EPOCHS = 2
REVISION_STEPS = 100
LEARNING_RATE = 1.0
# Damps early AdaGrad updates, which would otherwise take a full step however small the gradient.
_ADAGRAD_INITIAL_ACCUMULATOR = 0.05
_NEGLIGIBLE = 0.002
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class ChainModel:
    """A trained CRF: sparse `weights` for the listed `features`, a bias and transition scores."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return P(tag 1 | sequence) for each token. `features` has one column per token."""
        scores = self._table.take(features).sum(axis=0, dtype=float) + self.bias
        return Posterior.of(scores, self.transitions, is_start).marginals()


@dataclass(frozen=True)
class Posterior:
    """Forward-backward messages, stored as the odds of tag 1 versus tag 0.

    `forward` covers a token and all preceding tokens; `backward` covers all following tokens.
    Using odds avoids overflow and underflow regardless of sequence length.
    """

    own: np.ndarray
    steps: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ) -> Posterior:
        """Run the forward-backward algorithm on per-token scores."""
        unary = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        pairwise = np.exp(transitions)
        forward = _forward_pass(unary, pairwise, is_start)
        backward = (
            _forward_pass(unary[::-1], pairwise.T, np.roll(is_start, -1)[::-1])[::-1]
            / unary
        )
        return cls(unary, pairwise, forward, backward)

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of tag 1."""
        odds = self.forward * self.backward
        return odds / (1 + odds)

    def expected_transitions(self, next_idx: np.ndarray) -> np.ndarray:
        """Return the expected counts of tag transitions into the tokens at `next_idx`."""
        ones = np.ones(len(next_idx))
        prev_odds = np.stack([ones, self.forward[next_idx - 1]])
        next_odds = np.stack([ones, (self.own * self.backward)[next_idx]])
        joint = prev_odds[:, None] * self.steps[:, :, None] * next_odds[None]
        return (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def fit(
    features: np.ndarray,
    tokens: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    seed: int = 0,
) -> ChainModel:
    """Maximize the likelihood of `tags` with AdaGrad on mini-batches of shuffled sequence segments.

    `tokens` holds column indices into `features`. Most segments are tagged correctly early in
    training and stop contributing to the gradient, so each epoch is followed by `REVISION_STEPS`
    extra steps on the segments that had errors (hard example mining).
    """
    trainer = _AdagradTrainer(features, tokens, tags, is_start)
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        segments = rng.permutation(-(-len(tags) // SEGMENT_TOKENS))
        batches = np.split(
            segments, range(BATCH_SEGMENTS, len(segments), BATCH_SEGMENTS)
        )
        hard_segments = np.concatenate([trainer.step(batch) for batch in batches])
        for _ in range(REVISION_STEPS if len(hard_segments) else 0):
            trainer.step(rng.choice(hard_segments, BATCH_SEGMENTS))
    return trainer.model()


class _AdagradTrainer:
    """AdaGrad state. Parameter arrays hold values in row 0 and squared-gradient sums in row 1."""

    def __init__(
        self,
        features: np.ndarray,
        tokens: np.ndarray,
        tags: np.ndarray,
        is_start: np.ndarray,
    ) -> None:
        self._features = features
        self._tokens = tokens
        self._tags = tags
        self._opens = is_start
        self._weights = np.zeros((2, 1 << FEATURE_BITS), np.float32)
        self._transitions = np.zeros((2, 2, 2))
        self._bias = np.array(
            [[np.log((tags.sum() + 1e-3) / (np.sum(~tags) + 1))], [0]]
        )

    def step(self, segments: np.ndarray) -> np.ndarray:
        """Take one gradient step on `segments` and return those with non-negligible errors."""
        positions = (
            segments[:, None] * SEGMENT_TOKENS + np.arange(SEGMENT_TOKENS)
        ).ravel()
        positions = positions[positions < len(self._tags)]
        features = self._features[:, self._tokens[positions]]
        tags = self._tags[positions]
        is_start = self._opens[positions] | (positions % SEGMENT_TOKENS == 0)
        scores = (
            self._weights[0].take(features).sum(axis=0, dtype=float) + self._bias[0]
        )
        posterior = Posterior.of(scores, self._transitions[0], is_start)
        errors = tags - posterior.marginals()

        next_idx = np.flatnonzero(~is_start)
        observed = np.bincount(
            2 * tags[next_idx - 1] + tags[next_idx], minlength=4
        ).reshape(2, 2)
        _adagrad_step(
            self._transitions, observed - posterior.expected_transitions(next_idx)
        )
        _adagrad_step(self._bias, errors.sum())
        has_error = np.abs(errors) > _NEGLIGIBLE
        feature_ids, inverse = np.unique(
            features[:, has_error].ravel(), return_inverse=True
        )
        _adagrad_step(
            self._weights,
            np.bincount(inverse, np.tile(errors[has_error], len(features))),
            feature_ids,
        )
        return np.unique(positions[has_error] // SEGMENT_TOKENS)

    def model(self) -> ChainModel:
        weights = self._weights[0]
        features = np.flatnonzero(np.abs(weights) > _NEGLIGIBLE).astype(np.int32)
        return ChainModel(
            features, weights[features], self._bias[0].item(), self._transitions[0]
        )


def _adagrad_step(
    parameters: np.ndarray, grad: np.ndarray, idx: np.ndarray | slice = slice(None)
) -> None:
    values, grad_sq_sum = parameters
    grad_sq_sum[idx] += grad**2
    values[idx] += (
        LEARNING_RATE * grad / np.sqrt(_ADAGRAD_INITIAL_ACCUMULATOR + grad_sq_sum[idx])
    )


def _forward_pass(
    unary: np.ndarray, pairwise: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each token's odds given its sequence up to and including that token."""
    a = unary * (pairwise[0, 1] / pairwise[0, 0])
    b = unary * (pairwise[1, 1] / pairwise[0, 0])
    c = np.full(len(unary), pairwise[1, 0] / pairwise[0, 0])
    a[is_start], b[is_start], c[is_start] = unary[is_start], 0, 0
    return _solve_recurrence(a, b, c)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] + b[t] x[t-1]) / (1 + c[t] x[t-1]) with x[0] = a[0].

    Two consecutive steps compose into one step of the same form. Recursively halving the problem
    takes O(n) work in O(log n) vectorized operations, regardless of individual sequence lengths.
    """
    if len(a) < 2:
        return a
    (a0, a1), (b0, b1), (c0, c1) = (
        (coeffs[:-1:2], coeffs[1::2]) for coeffs in (a, b, c)
    )
    scale = 1 / (1 + c1 * a0)
    x = np.empty(len(a))
    x[0] = a[0]
    x[1::2] = _solve_recurrence(
        (a1 + b1 * a0) * scale, (a1 * c0 + b1 * b0) * scale, (c0 + c1 * b0) * scale
    )
    x[2::2] = (a[2::2] + b[2::2] * x[1:-1:2]) / (1 + c[2::2] * x[1:-1:2])
    return x
