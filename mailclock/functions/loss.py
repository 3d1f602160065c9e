"""Asymmetric squared loss that penalizes late predictions far more than early ones.

An e-mail sent an hour before a customer's open time waits one hour; sent an hour after, it waits 23.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_PENALTY = 100

# Maps (actual, prediction) to the loss's (gradient, hessian) with respect to the prediction.
Objective = Callable[[Column, Column], tuple[Column, Column]]


def lateness_weight(
    actual: Column, prediction: Column, penalty: float = LATE_PENALTY
) -> Column:
    """Return ``penalty`` if the prediction is later than the actual open time, otherwise 1."""
    return F.when(actual < prediction, float(penalty)).otherwise(1.0)


def asymmetric_loss(
    actual: Column, prediction: Column, penalty: float = LATE_PENALTY
) -> Column:
    """Return the squared error, multiplied by ``penalty`` for late predictions."""
    error = actual - prediction
    return lateness_weight(actual, prediction, penalty) * error * error


def asymmetric_grad_hess(
    actual: Column, prediction: Column, penalty: float = LATE_PENALTY
) -> tuple[Column, Column]:
    """Return the gradient and hessian of :func:`asymmetric_loss` with respect to the prediction."""
    hessian = 2 * lateness_weight(actual, prediction, penalty)
    return hessian * (prediction - actual), hessian


def asymmetric_objective(penalty: float = LATE_PENALTY) -> Objective:
    """Return the asymmetric loss as a gradient boosting objective."""
    return partial(asymmetric_grad_hess, penalty=penalty)
