"""Train a sparse second-order factorization machine (Rendle, ICDM 2010) on binary features.

An example's log-odds are the sum of a bias, the weight of each active feature, and the inner
product of the factor vectors of each pair of active features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.999
# Factors interact multiplicatively and have more degrees of freedom, so they use a lower learning
# rate and stronger regularisation.
_FACTOR_PACE, _FACTOR_COST = 0.1, 4
_PENALTY_HALVING_POINT = 2
# Matrix products this small run single-threaded, avoiding synchronisation stalls under CPU load.
_MATMUL_BLOCK_ROWS = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the factorization machine.

    ``penalty`` is roughly the log-likelihood gain required for a weight or factor vector to stay
    non-zero. Without it, thousands of small parameters would accumulate in every long text's score.
    """

    factors: int = 8
    penalty: float = 0.7
    steps: int = 3_000
    batch_size: int = 512
    learning_rate: float = 0.07
    seed: int = 0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def log_odds_terms(parameters: np.ndarray) -> np.ndarray:
    """Return the terms to sum over an example's active features for :func:`log_odds`.

    ``parameters`` has one row per feature: its weight, then its factors. Squaring the summed
    factors includes each feature's self-interaction, so that is subtracted from the weight here.
    """
    terms = parameters.copy()
    terms[:, 0] -= 0.5 * np.square(parameters[:, 1:]).sum(axis=1)
    return terms


def log_odds(bias: float, sums: np.ndarray) -> np.ndarray:
    """Compute each example's log-odds from its summed :func:`log_odds_terms`.

    This makes scoring linear in the number of active features.
    """
    return bias + sums[..., 0] + 0.5 * np.square(sums[..., 1:]).sum(axis=-1)


def fit(
    packed_features: np.ndarray,
    num_features: int,
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[float, np.ndarray]:
    """Minimise regularised log loss with proximal Adam and return the bias and parameters.

    ``packed_features`` has one row per example and one bit per feature.
    """
    rng = np.random.default_rng(config.seed)
    num_examples = len(labels)
    num_positives = labels.sum()
    bias = np.full(
        (1, 1),
        np.log((num_positives + 1) / (num_examples - num_positives + 1)),
        np.float32,
    )
    parameters = rng.normal(0, 0.01, (num_features, 1 + config.factors)).astype(
        np.float32
    )
    bias_opt, weight_opt, factor_opt = map(
        _Adam, (bias, parameters[:, :1], parameters[:, 1:])
    )
    num_blocks = math.ceil(min(num_examples, config.batch_size) / _MATMUL_BLOCK_ROWS)
    for progress in np.linspace(0, 1, config.steps, endpoint=False).tolist():
        indices = rng.choice(
            num_examples, min(num_examples, config.batch_size), replace=False
        )
        indices = np.resize(indices, (num_blocks, _MATMUL_BLOCK_ROWS))
        batch = np.unpackbits(
            packed_features[indices], axis=-1, count=num_features
        ).astype(np.float32)
        sums = batch @ log_odds_terms(parameters)
        errors = sigmoid(log_odds(bias.item(), sums)) - labels[indices].astype(
            np.float32
        )
        sums[..., 0] = 1
        gradient = ((errors[..., None] * sums).mT @ batch).sum(axis=0).T / indices.size
        gradient[:, 1:] -= gradient[:, :1] * parameters[:, 1:]

        learning_rate = config.learning_rate * min(1, 2 - 2 * progress)
        # Zeroed factors get no gradient, so warm up the penalty while interactions are learned.
        penalty = config.penalty / num_examples * min(1, 4 * progress)
        bias_opt.step(errors.mean(), learning_rate, 0)
        weight_opt.step(gradient[:, :1], learning_rate, penalty)
        factor_opt.step(
            gradient[:, 1:], learning_rate * _FACTOR_PACE, penalty * _FACTOR_COST
        )
    return bias.item(), parameters


class _Adam:
    """In-place proximal Adam optimiser with per-row step sizes and row-wise group sparsity."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = values
        self._mean = 0
        self._square = 0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float, penalty: float) -> None:
        """Take a gradient step, then apply a log penalty that shrinks large-norm rows less."""
        values = self._values
        gradient = np.atleast_2d(gradient)
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _MEMORY) * (
            np.square(gradient).mean(1, keepdims=True) - self._square
        )
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - _MEMORY**self._steps)) + 1e-6
        )
        values -= step_size * self._mean
        norm = np.linalg.norm(values, axis=1, keepdims=True) + 1e-12
        values *= np.maximum(
            0, 1 - step_size * penalty / (1 + norm / _PENALTY_HALVING_POINT) / norm
        )
