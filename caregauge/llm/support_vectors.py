"""Linear support vector machines for sparse features, with probability calibration."""

import numpy as np

from caregauge.llm.letter_grams import SparseRows

_MAX_PASSES = 40
_TOLERANCE = 0.1


def fit_linear_svm(
    features: SparseRows, labels: np.ndarray, costs: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit weights that minimise ``|w|^2 / 2 + sum(cost * max(0, 1 - label * w.x))``. Rows with cost 0 are ignored.

    Labels are +1 or -1. Uses dual coordinate descent (Hsieh et al., 2008); each pass visits only the rows that
    violate the optimality conditions.
    """
    weights = np.zeros(num_features)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    squared_norms = np.add.reduceat(
        features.values**2, features.offsets[:-1], dtype=float
    )
    for _ in range(_MAX_PASSES):
        gradients = labels * features.times(weights) - 1
        violating_rows = np.flatnonzero(
            (gradients < -_TOLERANCE) & (duals < costs)
            | (gradients > _TOLERANCE) & (duals > 0)
        )
        if not len(violating_rows):
            break
        for row in rng.permutation(violating_rows).tolist():
            row_slice = slice(features.offsets[row], features.offsets[row + 1])
            columns = features.columns[row_slice]
            values = features.values[row_slice] * labels[row]
            new_dual = min(
                max(
                    duals[row] + (1 - weights[columns] @ values) / squared_norms[row], 0
                ),
                costs[row],
            )
            if new_dual != duals[row]:
                weights[columns] += (new_dual - duals[row]) * values
                duals[row] = new_dual
    return weights


def fit_platt_scale(signed_margins: np.ndarray) -> float:
    """Fit the scale that maps margins to log-odds, given held-out margins that are positive for correct predictions.

    As in Platt (1999), targets are smoothed according to the sample size, which keeps the scale finite.
    """
    scales = np.geomspace(1, 16, 33)
    smoothing = 1 / (len(signed_margins) + 2)
    log_odds = np.outer(scales, signed_margins)
    return float(
        scales[(np.logaddexp(0, -log_odds) + smoothing * log_odds).sum(axis=1).argmin()]
    )


def predict_one_vs_rest(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and its probability, given one log-odds column per class."""
    log_probs = -np.logaddexp(0, -log_odds)
    return log_odds.argmax(axis=1), np.exp(
        log_probs.max(axis=1) - np.logaddexp.reduce(log_probs, axis=1)
    )


def predict_one_vs_one(
    log_odds: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and its probability, given one column per class pair in ``combinations`` order.

    Selects the class with the most votes, breaking ties by probability from pairwise coupling (Price et al., 1995).
    """
    first_class, second_class = np.triu_indices(num_classes, 1)
    pairwise_log_odds = np.zeros((len(log_odds), num_classes, num_classes))
    (
        pairwise_log_odds[:, first_class, second_class],
        pairwise_log_odds[:, second_class, first_class],
    ) = (log_odds, -log_odds)
    log_probs = -np.logaddexp.reduce(-pairwise_log_odds, axis=2)
    probs = np.exp(log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True))
    predictions = ((pairwise_log_odds > 0).sum(axis=2) + probs / 2).argmax(axis=1)
    return predictions, probs[np.arange(len(predictions)), predictions]
