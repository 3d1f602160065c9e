"""Logistic regression on a few terms using Newton's method, with one Spark aggregation per step.

MLlib's solvers stop when the weights barely change, which an extreme outlier can cause far from
the optimum. This solver converges only when the gradient is close to zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame


class _LossDerivatives(NamedTuple):
    """The mean loss and its derivatives. ``sizes`` holds the mean absolute per-row gradients."""

    loss: float
    gradient: np.ndarray
    sizes: np.ndarray
    hessian: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Return the step minimising the quadratic approximation. Collinear terms share weight."""
        if not np.isfinite([*self.hessian, self.gradient]).all():
            raise ArithmeticError("A feature is too large for a logistic fit.")
        scale = np.sqrt(self.hessian.diagonal())
        scale[scale == 0] = 1
        scaled_hessian = self.hessian / np.outer(scale, scale)
        return -np.linalg.lstsq(scaled_hessian, self.gradient / scale)[0] / scale


def _compute_loss_derivatives(
    cases: DataFrame, label: str, terms: Sequence[str], weights: np.ndarray
) -> _LossDerivatives:
    n = len(terms)
    triu_idx = np.triu_indices(len(terms))
    # Pass the weights as columns rather than literals so all iterations reuse the generated code.
    weights_sql = ", ".join(
        f"{weight!r}D AS weight_{i}" for i, weight in enumerate(weights.tolist())
    )
    log_odds = " + ".join(f"weight_{i} * term_{i}" for i in range(n))
    sum_exprs = [
        "greatest(-margin, 0) + log1p(exp(-abs(margin)))",
        *(f"-sign * wrong * term_{i}" for i in range(n)),
        *(f"wrong * abs(term_{i})" for i in range(n)),
        *(f"wrong * (1 - wrong) * term_{i} * term_{j}" for i, j in zip(*triu_idx)),
    ]
    term_exprs = [f"{term} AS term_{i}" for i, term in enumerate(terms)]
    [(n_cases, *sums)] = (
        cases.selectExpr(
            *term_exprs,
            f"2 * {label} - 1 AS sign",
            f"inline(array(struct({weights_sql})))",
        )
        .selectExpr(
            "*", f"sign * ({log_odds}) AS margin", "1 / (1 + exp(margin)) AS wrong"
        )
        .selectExpr("count(*)", *(f"sum({expr})" for expr in sum_exprs))
        .collect()
    )
    [loss], gradient, abs_gradient, hessian_triu = np.split(
        np.array(sums) / n_cases, [1, 1 + n, 1 + 2 * n]
    )
    hessian = np.empty((n, n))
    hessian[triu_idx] = hessian.T[triu_idx] = hessian_triu
    return _LossDerivatives(loss, gradient, abs_gradient, hessian)


def fit_logistic(
    cases: DataFrame,
    label: str,
    max_iterations: int,
    tolerance: float,
    terms: Sequence[str],
    hint: np.ndarray | None = None,
) -> np.ndarray:
    """Return the maximum-likelihood weights of ``terms``, SQL expressions of roughly unit scale.

    ``hint`` is used as a warm start if it fits better than all-zero weights. If the classes are
    separable there is no maximum, and the solver stops once the likelihood is effectively flat.
    """
    weights, loss = np.zeros(len(terms)), math.log(2)
    step = weights if hint is None else hint
    for iteration in range(max_iterations):
        derivs = _compute_loss_derivatives(cases, label, terms, weights + step)
        # Near the optimum, the change in loss is smaller than the rounding error of its sum.
        if derivs.loss <= loss * (1 + 1e-9):
            weights = weights + step
            loss = derivs.loss
            step = derivs.newton_step()
            if (
                np.abs(derivs.gradient) <= tolerance * np.maximum(derivs.sizes, 1)
            ).all():
                return weights + step
        else:
            step = step / 2 if iteration else np.zeros(len(terms))
    raise ArithmeticError(
        f"The logistic fit did not converge in {max_iterations} passes."
    )
