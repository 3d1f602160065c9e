"""Send times planned by campaign tools, which arrive as revisions keyed by policy and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import wait_minutes
from mailclock.functions.features import is_finite
from mailclock.functions.loss import LATE_PENALTY, asymmetric_grad_hess, asymmetric_loss
from mailclock.operators.emails import filter_daytime_opens
from mailclock.operators.joins import join_dimension, find_hot_keys
from mailclock.operators.logs import parse_open_log, first_opens
from mailclock.operators.waits import (
    build_open_profiles,
    min_wait_expr,
    compute_wait_metrics,
)

PLAN_KEY = ["policy", "customer_id"]


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each plan's latest revision by ``planned_at``, with ties to the highest ``plan_id``."""
    latest_revision = F.max(F.struct("planned_at", "plan_id", "prediction")).alias(
        "newest"
    )
    return (
        revisions.groupBy(PLAN_KEY).agg(latest_revision).select(*PLAN_KEY, "newest.*")
    )


def drop_withdrawn_plans(latest_revisions: DataFrame) -> DataFrame:
    """Drop withdrawn plans, i.e. those whose latest revision has no finite prediction."""
    return latest_revisions.filter(is_finite("prediction"))


def get_current_plans(revisions: DataFrame) -> DataFrame:
    """Return the active plan for each policy and customer."""
    return drop_withdrawn_plans(get_latest_revisions(revisions))


def collect_open_minutes(opens: DataFrame) -> DataFrame:
    """Collect each customer's distinct open ``minutes``; the clock format bounds the set size."""
    return build_open_profiles(parse_open_log(opens))


def compute_plan_residuals(plans: DataFrame, open_profiles: DataFrame) -> DataFrame:
    """Compute each plan's minimum wait until one of its customer's open minutes.

    ``open_profiles`` is the output of :func:`collect_open_minutes`.
    """
    residual = min_wait_expr(F.col("prediction")).alias("residual")
    return plans.join(open_profiles, "customer_id").select(
        *PLAN_KEY, "prediction", residual
    )


def _join_plans_to_first_opens(plans: DataFrame, opens: DataFrame) -> DataFrame:
    """Join each plan to the first open of each of its customer's emails."""
    return join_dimension(
        first_opens(opens),
        plans,
        "customer_id",
        find_hot_keys(opens, "customer_id"),
        "slot",
    )


def compute_email_wait_metrics(plans: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute wait metrics per policy over all opened emails, not each customer's minimum wait."""
    wait = wait_minutes(F.col("open_minute"), F.col("prediction"))
    waits = _join_plans_to_first_opens(plans, opens).withColumn("residual", wait)
    return compute_wait_metrics(waits, ["policy"], counted="n_emails")


def compute_plan_losses(
    plans: DataFrame, opens: DataFrame, penalty: float = LATE_PENALTY
) -> DataFrame:
    """Compute asymmetric loss, gradient and Hessian per plan and daytime open of its customer."""
    plan_opens = filter_daytime_opens(_join_plans_to_first_opens(plans, opens))
    actual = F.col("open_minute")
    prediction = F.col("prediction")
    gradient, hessian = asymmetric_grad_hess(actual, prediction, penalty)
    return plan_opens.select(
        *PLAN_KEY,
        "slot",
        asymmetric_loss(actual, prediction, penalty).alias("loss"),
        gradient.alias("gradient"),
        hessian.alias("hessian"),
    )
