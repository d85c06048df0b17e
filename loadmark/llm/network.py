"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
STEPS = 3000
ROWS_PER_STEP = 128
LEARNING_RATE = 0.004
WEIGHT_DECAY = 0.002
# Every nth row is held out of training and used to fit the temperature.
CALIBRATION_EVERY = 6
# Standardised features are clipped to this magnitude so that outlier texts cannot dominate.
FEATURE_LIMIT = 6.0


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    center: np.ndarray
    spread: np.ndarray
    parameters: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.center) / self.spread, -FEATURE_LIMIT, FEATURE_LIMIT
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.parameters, self.inputs(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train and calibrate a network. The rows must already be shuffled.

    Unless the training rows contain both classes, the network always predicts the smoothed
    positive rate, which is 0.5 for empty input.
    """
    n_features = features.shape[1]
    is_holdout = np.arange(len(labels)) % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
    rng = np.random.default_rng(seed)
    parameters = (
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
    )
    if len(np.unique(labels[~is_holdout])) < 2:
        return Network(np.zeros(n_features), np.ones(n_features), parameters)

    train_features = features[~is_holdout]
    network = Network(
        train_features.mean(axis=0), train_features.std(axis=0) + 1e-6, parameters
    )
    _train(parameters, network.inputs(train_features), labels[~is_holdout], rng)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for the logits, or 1 if there are no labels."""
    if not len(labels):
        return 1.0
    # Label smoothing prevents overconfidence when a small sample has no misclassified rows.
    soft_labels = (labels * len(labels) + 1) / (len(labels) + 2)

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - soft_labels * logits / temperature
        )

    return float(min(np.geomspace(1 / 8, 8, 241), key=loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(
    parameters: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, ...]:
    weights, biases, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    parameters: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy with Adam and learning rate decay. Updates ``parameters`` in place."""
    weights, _, output_weights, _ = parameters
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=ROWS_PER_STEP)
        hidden, logits = _forward(parameters, inputs[batch_indices])
        error = (_sigmoid(logits) - labels[batch_indices]) / ROWS_PER_STEP
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_error + WEIGHT_DECAY * weights,
            hidden_error.sum(axis=0),
            error @ hidden + WEIGHT_DECAY * output_weights,
            error.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
