"""Queries that evaluate email wait times under fixed, planned and optimal send times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.clock import SLACK_MINUTES
from mailclock.models.segments import best_minute_by_segment
from mailclock.operators.charts import predicted_hour_densities
from mailclock.operators.emails import distinct_open_minutes
from mailclock.operators.schedules import (
    get_current_plans,
    compute_email_wait_metrics,
    collect_open_minutes,
    compute_plan_losses,
    compute_plan_residuals,
)
from mailclock.operators.waits import (
    rank_policies,
    min_wait_expr,
    sweep_send_minutes,
    compute_wait_metrics,
    with_best_minute,
)
from mailclock.plans.inputs import read_history, read_labelled
from mailclock.runtime import checkpointed
from mailclock.sources.tables import read_table


def _read_current_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_plans(read_table(spark, data_dir, "send_plans"))


def fixed_time_policy_metrics(
    spark: SparkSession, data_dir: str, send_minute: int = 8 * 60
) -> DataFrame:
    """Compute wait metrics for emailing every customer at ``send_minute`` (08:00 by default)."""
    residual = min_wait_expr(F.lit(send_minute + SLACK_MINUTES)).alias("residual")
    return compute_wait_metrics(
        distinct_open_minutes(read_history(spark, data_dir)).select(residual)
    )


def send_time_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each minute of the day as the send time for all customers and flag the best."""
    return with_best_minute(
        sweep_send_minutes(distinct_open_minutes(read_history(spark, data_dir)))
    )


def best_send_time_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature segment's best send minute on the train split and evaluate it on test."""
    return best_minute_by_segment(read_labelled(spark, data_dir))


def customer_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum wait from planned send to open for each customer and policy."""
    open_minutes = collect_open_minutes(read_table(spark, data_dir, "mail_opens"))
    return compute_plan_residuals(_read_current_plans(spark, data_dir), open_minutes)


def compare_planned_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the planned policies by the mean of their customers' minimum waits."""
    return rank_policies(
        compute_wait_metrics(customer_residuals(spark, data_dir), ["policy"])
    )


def per_email_wait_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's wait metrics over all opened emails, not per-customer minimums."""
    return compute_email_wait_metrics(
        _read_current_plans(spark, data_dir), read_table(spark, data_dir, "mail_opens")
    )


def planned_hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of each policy's predicted times, in hours."""
    predictions = checkpointed(
        _read_current_plans(spark, data_dir).select("policy", "prediction")
    )
    return predicted_hour_densities(predictions, "n_plans")


def asymmetric_loss_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the asymmetric loss, gradient and Hessian of planned times against daytime opens."""
    return compute_plan_losses(
        _read_current_plans(spark, data_dir), read_table(spark, data_dir, "mail_opens")
    )
