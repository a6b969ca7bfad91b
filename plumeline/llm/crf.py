"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated. ``features`` holds indices into the weights, with one row per feature
slot and one column per token. Each timestep is vectorized across all sequences in the batch.
"""

from dataclasses import dataclass

import numpy as np

from plumeline.llm.hashing import counts_to_offsets
from plumeline.operators.kernels import concat_ranges


@dataclass(frozen=True)
class Crf:
    """A CRF with (feature, label) ``weights`` and (label, next label) ``transitions`` matrices."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for slot in features[1:]:
            scores += self.weights.take(slot, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on the most likely path, using the Viterbi algorithm."""
        order, steps = _pack_by_timestep(lengths)
        scores = self.emissions(features.take(order, axis=1)).T.copy()
        transitions = self.transitions[:, :, None]
        for prev, curr in steps:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(0)
        path = np.zeros(len(order), np.intp)
        is_last = np.ones(len(order), bool)
        for prev, _ in steps:
            is_last[prev] = False
        path[is_last] = scores[:, is_last].argmax(0)
        for prev, curr in reversed(steps):
            path[prev] = (
                scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(0)
        labels = np.empty_like(path)
        labels[order] = path
        return labels

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token label probabilities and expected transition counts."""
        order, steps = _pack_by_timestep(lengths)
        scores = self.emissions(features.take(order, axis=1))
        emissions = np.exp(scores - scores.max(1, keepdims=True))
        transitions = np.exp(self.transitions)
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for prev, curr in steps:
            forward[curr] = _normalize_rows(
                forward[prev] @ transitions * emissions[curr]
            )
        transition_sums = np.zeros_like(transitions)
        for prev, curr in reversed(steps):
            weighted_backward = emissions[curr] * backward[curr]
            unscaled_backward = weighted_backward @ transitions.T
            normalizer = (forward[prev] * unscaled_backward).sum(1, keepdims=True)
            transition_sums += (forward[prev] / normalizer).T @ weighted_backward
            backward[prev] = unscaled_backward / normalizer
        probabilities = np.empty_like(emissions)
        probabilities[order] = forward * backward
        return probabilities, transition_sums * transitions


def train_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    penalties: np.ndarray,
    label_count: int,
    epochs: int = 120,
    learning_rate: float = 0.3,
) -> Crf:
    """Fit a CRF with Adam, maximizing conditional log-likelihood with a per-feature L2 penalty."""
    feature_count = len(penalties)
    l2_penalty = np.pad(penalties, (0, label_count), "minimum")[:, None]
    params = np.zeros((feature_count + label_count, label_count))
    model = Crf(params[:feature_count], params[feature_count:])
    non_final = np.setdiff1d(np.arange(len(labels)), np.cumsum(lengths) - 1)
    observed_counts = np.zeros((label_count, label_count))
    np.add.at(observed_counts, (labels[non_final], labels[non_final + 1]), 1)
    feature_ids = features.ravel().astype(np.intp)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for epoch in range(1, epochs + 1):
        errors, expected_counts = model.marginals(features, lengths)
        errors[np.arange(len(labels)), labels] -= 1
        label_grads = [
            np.bincount(feature_ids, np.tile(e, len(features)), feature_count)
            for e in errors.T
        ]
        grad = (
            np.vstack([np.transpose(label_grads), expected_counts - observed_counts])
            + l2_penalty * params
        )
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.1 * (grad**2 - moment2)
        debias = 1 - 0.9**epoch
        params -= (
            learning_rate
            * (1 - epoch / (epochs + 1))
            * moment1
            / debias
            / (np.sqrt(moment2 / debias) + 1e-8)
        )
    return Crf(model.weights.astype(np.float32), model.transitions.astype(np.float32))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(1, keepdims=True)


def _pack_by_timestep(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Order tokens by timestep, longest sequence first, without padding.

    Also return the (previous, current) token slices for each timestep after the first.
    """
    starts = counts_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = starts[concat_ranges(np.zeros_like(n_active), n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    offsets = counts_to_offsets(n_active).tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
    ]
    return order, steps
