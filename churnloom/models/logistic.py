"""L2-regularized logistic regression for a few dozen terms, fitted with Newton's method.

Each iteration is one aggregation that returns the gradient and the Hessian. It converges to full precision in
about five iterations, whereas a quasi-Newton solver needs dozens of passes over the data for lower precision.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

_MAX_STEPS = 100
# Convergence is quadratic: the error after a Newton step is about the square of the step size.
_STEP_TOLERANCE = 1e-5


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    df: DataFrame, label_col: str, terms: Mapping[str, Column], penalty: float
) -> dict[str, float] | None:
    """Fit coefficients for ``INTERCEPT`` and the non-null terms. Return ``None`` unless both classes are present.

    The objective is the summed negative log-likelihood plus ``penalty`` times half the sum of the squared
    coefficients, excluding the intercept. Rows with a null label are dropped.
    """
    features = [F.lit(1), *terms.values()]
    design_matrix = df.dropna(subset=label_col).select(
        F.col(label_col).cast("double").alias("y"),
        *[
            feature.cast("double").alias(f"x{index}")
            for index, feature in enumerate(features)
        ],
    )
    design_matrix.persist()
    try:
        positives, negatives = design_matrix.agg(
            F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0)
        ).first()
        if not positives or not negatives:
            return None
        initial_weights = np.array(
            [math.log(positives / negatives)] + [0.0] * len(terms)
        )
        weights = _minimise(
            design_matrix, initial_weights, np.diag([0.0] + [penalty] * len(terms))
        )
    finally:
        design_matrix.unpersist()
    return dict(zip([INTERCEPT, *terms], weights.tolist(), strict=True))


def _minimise(
    design_matrix: DataFrame, initial_weights: np.ndarray, penalty_matrix: np.ndarray
) -> np.ndarray:
    best_weights = initial_weights
    best_loss = math.inf
    step = np.zeros_like(initial_weights)
    for _ in range(_MAX_STEPS):
        candidate = best_weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_matrix, candidate
        )
        loss += candidate @ penalty_matrix @ candidate / 2
        if loss > best_loss and not math.isclose(loss, best_loss):
            step = step / 2
            continue
        best_weights, best_loss = candidate, loss
        step = -np.linalg.solve(
            hessian + penalty_matrix, gradient + penalty_matrix @ best_weights
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_weights + step
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_STEPS} steps"
    )


def _compute_loss_and_derivatives(
    design_matrix: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood, its gradient and its Hessian by aggregating to one row per term."""
    terms = design_matrix.columns[1:]
    log_odds = " + ".join(
        f"{weight!r}D * {term}"
        for weight, term in zip(weights.tolist(), terms, strict=True)
    )
    term_sums = (
        design_matrix.withColumn("z", F.expr(log_odds))
        .withColumns(
            {
                "p": sigmoid(F.col("z")),
                "loss": F.expr("greatest(z, 0) + log1p(exp(-abs(z))) - y * z"),
            }
        )
        .select("*", F.posexplode(F.array(terms)).alias("term", "x"))
        .groupBy("term")
        .agg(
            F.sum("loss"),
            F.expr("sum((p - y) * x)"),
            *[F.expr(f"sum(p * (1 - p) * x * {term})") for term in terms],
        )
    )
    totals = np.array(sorted(term_sums.collect()))
    return totals[0, 1], totals[:, 2], totals[:, 3:]
