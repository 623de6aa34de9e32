"""A two-layer binary classifier, calibrated by temperature scaling (Guo, Pleiss, Sun and Weinberger, 2017)."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from sitegauge.llm.fitting import optimize_with_adam, sigmoid

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

# Every nth example of each class is held out from training and used to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 51)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with mean-centred inputs, one ReLU hidden layer, and a single logit divided by ``temperature``."""

    centre: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Train and calibrate the model. If either class is missing, it always predicts the smoothed class prior."""
        rng = np.random.default_rng(0)
        num_features = features.shape[1]
        num_positives = labels.sum()
        prior_logit = np.log(
            [(num_positives + 0.5) / (len(labels) - num_positives + 0.5)]
        )
        layers = [
            rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
            *np.zeros((2, HIDDEN_UNITS)),
            prior_logit,
        ]
        if num_positives in (0, len(labels)):
            return cls(np.zeros(num_features), layers)

        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            is_holdout[
                np.flatnonzero(labels == label)[
                    CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
                ]
            ] = True
        train_indices = np.flatnonzero(~is_holdout)
        model = cls(features[train_indices].mean(axis=0), layers)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = rng.choice(train_indices, BATCH_SIZE)
            return model._gradients(features[batch], labels[batch])

        optimize_with_adam(
            layers, compute_batch_gradients, TRAINING_STEPS, LEARNING_RATE
        )
        return replace(
            model,
            temperature=fit_temperature(
                model.logits(features[is_holdout]), labels[is_holdout]
            ),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        _, _, output_weights, output_bias = self.layers
        return self._hidden(features) @ output_weights + output_bias

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        weights, bias, _, _ = self.layers
        return np.maximum((features - self.centre) @ weights + bias, 0)

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with weight decay, in the same order as ``layers``."""
        weights, _, output_weights, output_bias = self.layers
        hidden = self._hidden(features)
        errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        return [
            (features - self.centre).T @ hidden_errors + WEIGHT_DECAY * weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss, weakly regularized towards 1 to stabilize small samples."""
    losses = np.logaddexp(
        0, np.where(labels == 1, -logits, logits) / TEMPERATURES[:, None]
    ).sum(axis=1)
    return float(TEMPERATURES[np.argmin(losses + np.log(TEMPERATURES) ** 2)])
