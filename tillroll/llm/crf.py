"""A linear-chain conditional random field (CRF) with batched training and decoding."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Sequences:
    """Concatenated token sequences, with one row of feature ids per template and sequence offsets in ``bounds``."""

    features: np.ndarray
    bounds: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the token indices at each time step, ordered by descending sequence length."""
        lengths = np.diff(self.bounds)
        starts = self.bounds[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        return [
            starts[:batch_size] + step
            for step, batch_size in enumerate(batch_sizes.tolist())
        ]


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with an emission weight per (feature, label) and a transition weight per pair of consecutive labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: list[tuple[Sequences, np.ndarray]],
        n_features: int,
        n_labels: int,
        epochs: int = 12,
        l2: float = 0.01,
    ) -> "ChainCRF":
        """Train on batches of (sequences, labels), maximising the conditional likelihood with AdaGrad."""
        model = cls(
            np.zeros((n_features, n_labels), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )
        params = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in params]
        for sequences, labels in batches * epochs:
            for param, acc, gradient in zip(
                params, accumulators, model.gradients(sequences, labels), strict=True
            ):
                gradient -= l2 * param
                acc += gradient**2
                param += 0.5 * gradient / np.sqrt(acc)
        return model

    def emissions(self, sequences: Sequences) -> np.ndarray:
        """Return the emission score for each token and label."""
        scores = self.weights.take(sequences.features[0], axis=0)
        for feature_ids in sequences.features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        best_scores = self.emissions(sequences)
        steps = sequences.steps()
        for tokens in steps[1:]:
            prev_scores = np.ascontiguousarray(best_scores[tokens - 1].T)
            prev_scores -= prev_scores.max(
                axis=0
            )  # Avoid losing float32 precision on long sequences.
            best_scores[tokens] += (
                (prev_scores[:, None] + self.transitions[:, :, None]).max(axis=0).T
            )
        labels = np.zeros(len(best_scores), np.int64)
        next_labels = np.zeros(0, np.int64)
        for tokens in reversed(steps):
            scores = best_scores[tokens]
            scores[: len(next_labels)] += self.transitions.T[next_labels]
            labels[tokens] = next_labels = scores.argmax(axis=1)
        return labels

    def gradients(
        self, sequences: Sequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for ``weights`` and ``transitions``.

        Each gradient is the observed counts minus the expected counts from the forward-backward algorithm.
        """
        scores = self.emissions(sequences).astype(float)
        steps = sequences.steps()
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.transitions, dtype=float)
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for tokens in steps[1:]:
            forward[tokens] = _normalize_rows(
                forward[tokens - 1] @ transitions * emissions[tokens]
            )

        transition_grads = np.zeros_like(transitions)
        for tokens, _ in pairwise(reversed(steps)):
            messages = emissions[tokens] * backward[tokens]
            messages /= (forward[tokens - 1] @ transitions * messages).sum(
                axis=1, keepdims=True
            )
            backward[tokens - 1] = messages @ transitions.T
            transition_grads -= transitions * (forward[tokens - 1].T @ messages)
            np.add.at(transition_grads, (labels[tokens - 1], labels[tokens]), 1)

        residuals = np.eye(len(transitions))[labels] - forward * backward
        feature_ids = sequences.features.ravel()
        n_templates = len(sequences.features)
        weight_grads = [
            np.bincount(feature_ids, np.tile(col, n_templates), len(self.weights))
            for col in residuals.T
        ]
        return np.column_stack(weight_grads).astype(float), transition_grads


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
