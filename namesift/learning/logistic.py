"""Logistic regression on a small number of binary features.

With k binary features there are at most 2^k distinct feature vectors. Spark counts them in one pass
and the exact optimum is computed from the counts, which avoids a scan of the data per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import sum_columns

INTERCEPT = "intercept"

# Limits the table of counts to 65,536 rows.
MAX_INPUTS = 16


@dataclass(frozen=True)
class LogisticModel:
    """Feature and intercept coefficients, and the number of examples in which each term was set."""

    coefficients: dict[str, float]
    support: dict[str, int]

    def probability(self) -> Column:
        """Return the predicted probability for rows that have the features as boolean columns."""
        terms = (
            (
                F.lit(weight)
                if term == INTERCEPT
                else F.when(F.col(term), weight).otherwise(0.0)
            )
            for term, weight in self.coefficients.items()
        )
        return 1 / (1 + F.exp(-sum_columns(terms)))


def fit_logistic_model(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 1.0,
) -> LogisticModel:
    """Minimise the summed log loss plus `penalty` times half the sum of squared coefficients."""
    if len(feature_cols) > MAX_INPUTS or penalty <= 0:
        raise ValueError(
            f"the model takes at most {MAX_INPUTS} inputs and a positive penalty"
        )
    counts = (
        examples.groupBy(*feature_cols)
        .agg(F.count("*"), F.count_if(label_col))
        .collect()
    )
    rows = sorted([int(value or 0) for value in row] for row in counts)
    table = np.array(rows, dtype=np.int64).reshape(len(rows), len(feature_cols) + 2)
    design = np.column_stack([table[:, :-2], np.ones(len(table), dtype=np.int64)])
    trials, successes = table[:, -2], table[:, -1]
    terms = [*feature_cols, INTERCEPT]
    weights = _solve_newton(design.astype(float), trials, successes, penalty)
    return LogisticModel(
        coefficients=dict(zip(terms, weights.tolist(), strict=True)),
        support=dict(zip(terms, (trials @ design).tolist(), strict=True)),
    )


def _solve_newton(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Newton's method with step halving. It always converges as the loss is strictly convex."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_loss = successes @ np.logaddexp(0, -logits) + (
            trials - successes
        ) @ np.logaddexp(0, logits)
        return log_loss + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    while True:
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (trials * probabilities - successes) + penalty * weights
        hessian = (design.T * (trials * probabilities * (1 - probabilities))) @ design
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        while not compute_loss(weights - step) < compute_loss(weights):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return weights
        weights = weights - step
