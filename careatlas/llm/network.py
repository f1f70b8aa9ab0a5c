"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 64

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_CALIBRATION_SHARE = 0.15
_TEMPERATURES = np.geomspace(0.25, 8, 101)

# Standardised features are clipped to this magnitude to keep outliers close to the training distribution.
_FEATURE_RANGE = 6


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, a ReLU hidden layer and one output logit. Each layer's last row is its bias."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return _with_bias(
            ((features - self.mean) / self.spread).clip(-_FEATURE_RANGE, _FEATURE_RANGE)
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            _with_bias(np.maximum(self.standardised(features) @ self.hidden, 0))
            @ self.output
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the network, then fit its temperature on a held-out calibration split.

    If either class is absent, return a constant model that predicts (n_positive + 1) / (n_rows + 2).
    """
    n_rows, n_features = features.shape
    n_positive = int(labels.sum())
    if n_positive in (0, n_rows):
        log_odds = np.log([(n_positive + 1) / (n_rows - n_positive + 1)])
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features + 1, 0)),
            log_odds,
        )
    rng = np.random.default_rng(seed)
    calibration_idx, train_idx = np.split(
        rng.permutation(n_rows), [int(n_rows * _CALIBRATION_SHARE)]
    )
    network = _train_network(features[train_idx], labels[train_idx], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[calibration_idx]), labels[calibration_idx]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, or return 1 for empty input.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_network(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features + 1, HIDDEN_UNITS))
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS + 1)
    network = Network(
        features.mean(axis=0).astype(float),
        features.std(axis=0) + 1e-3,
        hidden_weights,
        output_weights,
    )
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in (hidden_weights, output_weights)
    ]
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs = network.standardised(features[batch_idx])
        activations = _with_bias(np.maximum(inputs @ hidden_weights, 0))
        errors = (
            _sigmoid(activations @ output_weights) - labels[batch_idx]
        ) / _BATCH_ROWS
        gradients = (
            inputs.T @ (np.outer(errors, output_weights) * (activations > 0))[:, :-1],
            activations.T @ errors,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            (hidden_weights, output_weights), gradients, moments
        ):
            gradient += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _with_bias(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
