"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) sequence tagging.

Sequences are passed as a flat token array with offsets. ``features`` has one row per feature template, holding the
index of the active feature for each token. Each sequence is implicitly padded with an ``OUTSIDE`` token at both ends.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

_NUM_TAGS = 3
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
_REGULARISATION = 0.002


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with weights ``emissions[feature, tag]`` and ``transitions[previous tag, next tag]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        return sum(self.emissions.take(feature_ids, axis=0) for feature_ids in features)

    def viterbi(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence using Viterbi decoding.

        If ``OUTSIDE`` leads by more than the transition scores can offset, every optimal path uses it for that token.
        This holds for nearly all tokens and leaves short ambiguous segments, which are decoded together as a
        vectorised batch, one position at a time.
        """
        transitions = self.transitions
        two_step_scores = transitions[:, :, None] + transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
        max_span_scores = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        ambiguous_indices = np.flatnonzero(max_span_scores >= scores[:, OUTSIDE])
        starts = np.flatnonzero(
            (np.diff(ambiguous_indices, prepend=-2) > 1)
            | np.isin(ambiguous_indices, offsets)
        )
        lengths = np.diff(starts, append=len(ambiguous_indices))
        starts = starts[np.argsort(-lengths)]
        lengths = -np.sort(-lengths)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

        best_scores = np.full((len(starts), _NUM_TAGS), -np.inf)
        best_scores[:, OUTSIDE] = 0
        backpointers = np.zeros((len(ambiguous_indices), _NUM_TAGS), np.int8)
        for step, num_active in enumerate(active_counts):
            positions = starts[:num_active] + step
            path_scores = best_scores[:num_active, :, None] + transitions
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[:num_active] = (
                path_scores.max(axis=1) + scores[ambiguous_indices[positions]]
            )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
        for step in range(len(active_counts) - 1, -1, -1):
            positions = starts[: active_counts[step]] + step
            tags[ambiguous_indices[positions]] = current_tags[: len(positions)]
            current_tags[: len(positions)] = backpointers[
                positions, current_tags[: len(positions)]
            ]
        return tags


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    epochs: int = 6,
) -> LinearChainCRF:
    """Train a CRF with AdaGrad, maximising the L2-regularised conditional log-likelihood of the tags."""
    model = LinearChainCRF(
        np.zeros((feature_count, _NUM_TAGS), np.float32),
        np.zeros((_NUM_TAGS, _NUM_TAGS), np.float32),
    )
    accumulators = [
        np.full(weights.shape, 1.0) for weights in (model.emissions, model.transitions)
    ]
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(lengths))
        for batch_start in range(0, len(order), _BATCH_SIZE):
            batch = order[batch_start : batch_start + _BATCH_SIZE]
            token_mask = np.arange(lengths[batch].max() + 1)[:, None] < lengths[batch]
            token_indices = (offsets[batch] + np.arange(len(token_mask))[:, None])[
                token_mask
            ]
            grads = gradient(
                model, features[:, token_indices], tags[token_indices], token_mask
            )
            for weights, grad, squared_grad_sum in zip(
                (model.emissions, model.transitions), grads, accumulators
            ):
                grad -= _REGULARISATION * weights
                squared_grad_sum += grad**2
                weights += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return model


def gradient(
    model: LinearChainCRF,
    features: np.ndarray,
    tags: np.ndarray,
    token_mask: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute emission and transition gradients (observed minus expected counts) with the forward-backward algorithm.

    Tokens map to the true entries of ``token_mask``, which has one column per sequence and must end with at least one
    padding row.
    """
    outside_one_hot = np.eye(_NUM_TAGS)[OUTSIDE]
    scores = model.scores(features).astype(np.float64)
    emission_potentials = np.tile(outside_one_hot, (*token_mask.shape, 1))
    emission_potentials[token_mask] = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_potentials = np.exp(model.transitions.astype(np.float64))

    forward = np.tile(outside_one_hot, (*token_mask.shape, 1))
    backward = emission_potentials.copy()
    for step in range(1, len(emission_potentials)):
        unnormalised_forward = (
            forward[step - 1] @ transition_potentials * emission_potentials[step - 1]
        )
        forward[step] = unnormalised_forward / unnormalised_forward.sum(
            axis=1, keepdims=True
        )
        unnormalised_backward = (
            backward[-step] @ transition_potentials.T * emission_potentials[-step - 1]
        )
        backward[-step - 1] = unnormalised_backward / unnormalised_backward.sum(
            axis=1, keepdims=True
        )
    pair_marginals = (
        forward[..., :, None] * transition_potentials * backward[..., None, :]
    )
    pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)

    padded_tags = np.full(
        (len(emission_potentials) + 1, emission_potentials.shape[1]), OUTSIDE
    )
    padded_tags[1:][token_mask] = tags
    observed_transitions = np.bincount(
        (padded_tags[:-1] * _NUM_TAGS + padded_tags[1:]).ravel(), minlength=_NUM_TAGS**2
    ).reshape(_NUM_TAGS, _NUM_TAGS)
    errors = np.eye(_NUM_TAGS)[tags] - pair_marginals[token_mask].sum(axis=1)
    emission_grads = [
        np.bincount(
            features.ravel(), np.tile(error, len(features)), len(model.emissions)
        )
        for error in errors.T
    ]
    return np.stack(emission_grads, axis=1), observed_transitions - pair_marginals.sum(
        axis=(0, 1)
    )
