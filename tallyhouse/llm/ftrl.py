"""Multinomial logistic regression trained with follow-the-regularised-leader (FTRL), plus temperature scaling.

The update is FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.ngrams import SparseRows

TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL optimizer, configured by a learning rate schedule and elastic-net penalties.

    The state array has shape (2, classes, features) and holds adjusted gradient sums and sums of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. The L1 penalty sets many to exactly 0."""
        grad_sums, squared_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update ``state`` in place, one example at a time."""
        row_offsets = np.searchsorted(examples.rows, np.arange(examples.size + 1))
        for start, end, label in zip(
            row_offsets[:-1], row_offsets[1:], labels, strict=True
        ):
            features = examples.features[start:end]
            values = examples.values[start:end]
            grad_sums, squared_grad_sums = active_state = state[:, :, features]
            weights = self.weights(active_state)
            errors = softmax(weights @ values)
            errors[label] -= 1
            gradients = np.outer(errors, values)
            grad_sums += (
                gradients
                - weights
                * (
                    np.sqrt(squared_grad_sums + gradients**2)
                    - np.sqrt(squared_grad_sums)
                )
                / self.alpha
            )
            squared_grad_sums += gradients**2
            state[:, :, features] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    Uses Platt's label smoothing, since a sample with no errors would otherwise lead to overconfident predictions.
    """
    num_samples, num_classes = logits.shape
    if not num_samples:
        return 1.0
    targets = (1 + num_samples * (labels[:, None] == np.arange(num_classes))) / (
        num_samples + num_classes
    )

    def compute_log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    return float(min(TEMPERATURES, key=compute_log_loss))
