"""Sparse multinomial logistic regression: FTRL-Proximal training and temperature calibration."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.02, 50, 400)


class Example(NamedTuple):
    """A sparse feature vector (unique indices and their values) with its class label."""

    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader (FTRL) optimizer with an elastic-net penalty.

    See McMahan et al., "Ad click prediction: a view from the trenches", 2013.

    Attributes:
        alpha, beta: The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``.
        l1: L1 penalty. A weight is exactly zero until its accumulated gradient exceeds this value.
        l2: L2 penalty, which shrinks all weights.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit weights of shape (n_features, n_classes), updating only active features at each step."""
        z_sums, sq_sums = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                z_sum = z_sums.take(features, axis=0)
                sq_sum = sq_sums.take(features, axis=0)
                weights = self._weights(z_sum, sq_sum)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                sq_sums[features] = new_sq_sum = sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(sq_sum)) / self.alpha
                z_sums[features] = z_sum + gradient - sigma * weights
        return self._weights(z_sums, sq_sums)

    def _weights(self, z_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        denominator = (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        return (z_sums.clip(-self.l1, self.l1) - z_sums) / denominator


def fit_temperature(examples: Sequence[Example], weights: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Label smoothing, equivalent to one extra example with a random label, keeps a perfectly
    classified set from driving the temperature to zero.
    """
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[features] for features, values, _ in examples], np.float64
    )
    n_examples, n_classes = logits.shape
    one_hot = np.eye(n_classes)[[example.label for example in examples]]
    targets = (n_examples * one_hot + 1 / n_classes) / (n_examples + 1)
    losses = [
        (np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)).mean()
        for scaled in (logits / temperature for temperature in TEMPERATURES)
    ]
    return float(TEMPERATURES[np.argmin(losses)])
