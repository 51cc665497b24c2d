"""A second-order factorization machine for binary classification.

Each feature has a weight and a latent factor vector. The logit is a linear term plus, for each pair
of features, the product of their values and the dot product of their vectors
(Rendle, "Factorization machines", 2010).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from staylens.llm.sparse import SparseRows

Features = np.ndarray | SparseRows

_STEPS = 1_500
_BATCH_ROWS = 256
# Adam's initial learning rates for the bias, weights and factors, and its moment decay rates.
_STEP_SIZES = (0.05, 0.05, 0.01)
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
# Regularization strengths, relative to the summed loss. The group lasso penalty on each factor
# vector's norm shrinks unneeded vectors to zero.
_WEIGHT_LASSO = 0.3
_WEIGHT_RIDGE = 0.02
_FACTOR_LASSO = 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global `bias`, plus an entry in `weights` and row of `factors` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, features: Features, labels: np.ndarray, rank: int) -> Self:
        """Minimise the logistic loss with a fixed seed. With no rows, the model predicts 0.1."""
        rng = np.random.default_rng(0)
        num_rows, num_features = features.shape
        prior_odds = (labels.sum() + 1) / (num_rows - labels.sum() + 9)
        # Features absent from the training data start with zero factors, so they have no effect.
        is_observed = np.ones(num_rows, np.float32) @ features**2 > 0
        factors = rng.normal(0, 0.1, (num_features, rank)) * is_observed[:, None]
        initial_values = np.log([prior_odds]), np.zeros(num_features), factors
        parameters = [values.astype(np.float32) for values in initial_values]
        exp_avg, exp_avg_sq = (
            [np.zeros_like(values) for values in parameters] for _ in range(2)
        )
        model = cls(*parameters)
        for step in range(1, _STEPS if num_rows else 0):
            batch = rng.integers(num_rows, size=_BATCH_ROWS)
            gradients = model._gradients(features[batch], labels[batch], num_rows)
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            for i, gradient in enumerate(gradients):
                exp_avg[i] += (1 - _MEAN_DECAY) * (gradient - exp_avg[i])
                exp_avg_sq[i] += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq[i])
                step_size = _STEP_SIZES[i] * (1 - step / _STEPS) * bias_correction
                parameters[i] -= (
                    step_size * exp_avg[i] / (np.sqrt(exp_avg_sq[i]) + 1e-8)
                )
        return model

    def predict(self, features: Features) -> np.ndarray:
        """Return each row's probability. Pairwise interactions need only two matrix products."""
        square_of_sum = np.square(features @ self.factors).sum(axis=1)
        sum_of_squares = features**2 @ self._squared_lengths()
        logits = (
            self.bias + features @ self.weights + (square_of_sum - sum_of_squares) / 2
        )
        return 0.5 + np.tanh(logits / 2) / 2

    def _squared_lengths(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.factors, self.factors)

    def _gradients(
        self, features: Features, labels: np.ndarray, num_rows: int
    ) -> list[np.ndarray]:
        errors = (self.predict(features) - labels) / len(labels)
        factor_gradient = ((errors * (features @ self.factors).T) @ features).T
        factor_gradient -= (errors @ features**2)[:, None] * self.factors
        weight_penalty = (
            _WEIGHT_LASSO * np.sign(self.weights) + _WEIGHT_RIDGE * self.weights
        )
        factor_norms = np.sqrt(self._squared_lengths())[:, None] + 1e-6
        return [
            errors.sum(),
            errors @ features + weight_penalty / num_rows,
            factor_gradient + _FACTOR_LASSO * self.factors / factor_norms / num_rows,
        ]
