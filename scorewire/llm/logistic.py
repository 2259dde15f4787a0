"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019)."""

from dataclasses import dataclass

import numpy as np

from scorewire.llm.arrays import counts_to_offsets

_MAX_SWEEPS = 60
_TOLERANCE = 1e-3

# Spreads weight across co-occurring features so that each also contributes on its own.
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix in coordinate (COO) format, with a sample weight per row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    row_weights: np.ndarray

    def columns(self, n_features: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each feature's non-zero entries."""
        split_points = counts_to_offsets(
            np.bincount(self.features, minlength=n_features)
        )[1:-1]
        by_feature = np.split(np.argsort(self.features, kind="stable"), split_points)
        return [(self.rows[indices], self.values[indices]) for indices in by_feature]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    swaps: SparseRows,
    l1_penalties: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit a bias and non-negative weights by coordinate descent with clipped Newton steps.

    Minimizes the L2-regularized sum of three terms: the log loss of `examples`, whose values are
    all 1; the squared logit difference for each counterfactual in `swaps`, whose values mark the
    features added and removed; and each weight times its entry in `l1_penalties`.
    """
    example_columns = examples.columns(len(l1_penalties))
    swap_columns = swaps.columns(len(l1_penalties))
    sample_weights = examples.row_weights
    weights = np.zeros(len(l1_penalties))
    # One pseudo-example with toxicity 0.25 keeps the bias finite, and negative without any data.
    bias = float(
        np.log(
            (sample_weights @ labels + 0.25) / (sample_weights @ (1 - labels) + 0.75)
        )
    )
    logits, logit_diffs = np.full(len(labels), bias), np.zeros(len(swaps.row_weights))

    def compute_gradient_and_hessian(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = sigmoid(logits[rows])
        return sample_weights[rows] @ (probs - labels[rows]), sample_weights[rows] @ (
            probs * (1 - probs)
        )

    for _ in range(_MAX_SWEEPS):
        residuals = sample_weights * (sigmoid(logits) - labels)
        pair_gradients = 2 * swaps.row_weights * logit_diffs
        gradients = l1_penalties + np.bincount(
            examples.features, residuals[examples.rows], len(l1_penalties)
        )
        gradients += np.bincount(
            swaps.features, pair_gradients[swaps.rows] * swaps.values, len(l1_penalties)
        )
        active_set = np.flatnonzero((weights > 0) | (gradients < 0))
        prev_weights = weights.copy()
        for feature in active_set[np.argsort(gradients[active_set], kind="stable")]:
            (rows, _), (pairs, signs) = example_columns[feature], swap_columns[feature]
            gradient, hessian = compute_gradient_and_hessian(rows)
            gradient += 2 * swaps.row_weights[pairs] @ (logit_diffs[pairs] * signs)
            gradient += l1_penalties[feature] + _L2_PENALTY * weights[feature]
            hessian += 2 * swaps.row_weights[pairs].sum() + _L2_PENALTY
            step = min(max(-gradient / hessian, -1, -weights[feature]), 1)
            weights[feature] += step
            logits[rows] += step
            logit_diffs[pairs] += step * signs
        gradient, hessian = compute_gradient_and_hessian(slice(None))
        step = float(
            np.clip(-(gradient + sigmoid(bias) - 0.25) / (hessian + 0.25), -1, 1)
        )
        bias += step
        logits += step
        if np.abs(weights - prev_weights).max(initial=abs(step)) < _TOLERANCE:
            break
    return bias, weights
