"""A second-order factorization machine over sparse sets of hashed features (Rendle, "Factorization Machines")."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shapegrid.llm.passages import FEATURE_BITS, FeatureSets

BATCH_SIZE = 128
RANK = 8

NUM_FEATURES = 1 << FEATURE_BITS
# Features with the same low-order bits share a factor row, which keeps the model at 24 MB.
_FACTOR_ROWS = 1 << 18

# A feature is considered common if it appears in at least this fraction of the examples.
COMMON_FEATURE_FRACTION = 0.08

_FACTOR_RATE, _FACTOR_PENALTY = 0.5, 0.01


@dataclass
class FactorizationMachine:
    """A model with a weight and a factor vector per feature. Pairwise interactions are dot products of the vectors.

    The interaction term is divided by the square root of the number of active features, so that its
    noise does not dominate the linear term in large sets. Both table lengths are powers of two.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def linear(cls, bias: float, weights: np.ndarray) -> FactorizationMachine:
        return cls(bias, weights.astype(np.float32), np.zeros((1, 0), np.float32))

    @classmethod
    def train(
        cls,
        examples: FeatureSets,
        labels: np.ndarray,
        weight_lr: np.ndarray,
        steps: int,
        rank: int = RANK,
    ) -> FactorizationMachine:
        """Minimise log loss with sparse AdaGrad updates on class-balanced batches.

        ``weight_lr`` gives each weight's learning rate. Factors are updated however little their feature
        predicts the label alone, since a pair can be informative when neither feature is. Rarer features get
        lower factor learning rates to avoid overfitting. With fewer than two classes, only the bias is fitted.
        """
        rng = np.random.default_rng(0)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        minority_count = min(map(len, class_indices))
        if not minority_count:
            return cls.linear(
                float(
                    np.log((len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1))
                ),
                np.zeros(1),
            )
        frequencies = (
            sum(
                _factor_row_frequencies(examples.take(indices))
                for indices in class_indices
            )
            / 2
        )
        freq_scale = np.minimum(frequencies / COMMON_FEATURE_FRACTION, 1)
        l2_penalty = _FACTOR_PENALTY * np.sqrt(
            (frequencies + 1 / minority_count) / minority_count
        )
        factor_lr = _FACTOR_RATE * freq_scale**2

        initial_factors = (
            0.05
            * freq_scale[:, None]
            * rng.standard_normal((_FACTOR_ROWS, rank), np.float32)
        )
        model = cls(0.0, np.zeros(NUM_FEATURES, np.float32), initial_factors)
        bias_accum = 1e-3
        weight_accum = model.weights + 1e-3
        factor_accum = np.full_like(l2_penalty, 1e-3)
        for _ in range(steps):
            batch = np.concatenate(
                [rng.choice(indices, BATCH_SIZE // 2) for indices in class_indices]
            )
            features, bias_grad, weight_grads, factor_grads = model.gradients(
                examples.take(batch), labels[batch]
            )
            rows = features & _FACTOR_ROWS - 1
            bias_accum += bias_grad**2
            weight_accum[features] += np.square(weight_grads)
            factor_accum[rows] += np.einsum("fk,fk->f", factor_grads, factor_grads)
            model.bias -= _FACTOR_RATE * bias_grad / bias_accum**0.5
            model.weights[features] -= (
                weight_lr[features] * weight_grads / np.sqrt(weight_accum[features])
            )
            step_size = (factor_lr[rows] / np.sqrt(factor_accum[rows]))[:, None]
            model.factors[rows] = (
                model._factors_of(features) - step_size * factor_grads
            ) / (1 + step_size * l2_penalty[rows, None])
        return model

    def logits(self, examples: FeatureSets) -> np.ndarray:
        """Return the log odds of label 1 for each example."""
        return self._forward(examples)[0]

    def gradients(
        self, examples: FeatureSets, labels: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
        """Return the active features and the mean log loss gradients for the bias, their weights and their factors."""
        logits, factor_sums, scale = self._forward(examples)
        errors = ((sigmoid(logits) - labels) / len(labels)).astype(factor_sums.dtype)
        scaled_errors = (errors * scale)[:, None]
        features, totals = examples.sums_by_feature(
            np.column_stack([errors, scaled_errors, scaled_errors * factor_sums])
        )
        return (
            features,
            float(errors.sum()),
            totals[:, 0],
            totals[:, 2:] - totals[:, 1:2] * self._factors_of(features),
        )

    def _forward(
        self, examples: FeatureSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing all interactions from the square of the sum minus the sum of squares."""
        factors = self._factors_of(examples.features)
        factor_sums = examples.sums(factors)
        interactions = (
            np.square(factor_sums).sum(axis=1)
            - examples.sums(np.einsum("fk,fk->f", factors, factors))
        ) / 2
        scale = (1 / np.sqrt(np.maximum(np.diff(examples.bounds), 1))).astype(
            factors.dtype
        )
        linear_term = examples.sums(
            self.weights.take(examples.features & len(self.weights) - 1)
        )
        return self.bias + linear_term + scale * interactions, factor_sums, scale

    def _factors_of(self, features: np.ndarray) -> np.ndarray:
        return self.factors.take(features & len(self.factors) - 1, axis=0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _factor_row_frequencies(examples: FeatureSets) -> np.ndarray:
    """Return the fraction of examples that use each factor row."""
    counts = np.bincount(examples.features & _FACTOR_ROWS - 1, minlength=_FACTOR_ROWS)
    return (counts / (len(examples.bounds) - 1)).astype(np.float32)
