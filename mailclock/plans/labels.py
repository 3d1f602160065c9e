"""Fast-responder labelling, label diagnostics, and the customer segments derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailclock.models.propensity import aggregate_to_customers
from mailclock.operators import charts
from mailclock.operators.emails import filter_fast_opens, filter_habitual_daytime_opens
from mailclock.operators.labels import (
    build_fast_block_matrix,
    compute_label_funnel,
    label_history,
    label_history_customers,
    sweep_label_thresholds,
)
from mailclock.operators.summaries import block_shares
from mailclock.plans.inputs import read_emails, read_history, read_labelled


def fast_responder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers who open e-mails quickly across multiple time-of-day blocks."""
    return label_history_customers(read_history(spark, data_dir)).select(
        "customer_id",
        "n_emails",
        "n_fast",
        "fast_rate",
        "n_fast_blocks",
        "fast_responder",
    )


def fast_open_block_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fast opens per time-of-day block for customers with a high fast-open rate."""
    return build_fast_block_matrix(
        label_history_customers(read_history(spark, data_dir))
    )


def label_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers remaining after each condition of the fast-responder label."""
    return compute_label_funnel(label_history_customers(read_history(spark, data_dir)))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the label's sensitivity to the 60-minute fast-open threshold."""
    return sweep_label_thresholds(read_emails(spark, data_dir))


def fast_responder_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fast responder's fast opens, for auditing the label."""
    opens = filter_fast_opens(label_history(read_history(spark, data_dir))).filter(
        "fast_responder = 1"
    )
    return opens.select("customer_id", "slot", "delay", "open_block")


def habitual_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daytime opens excluding fast responders, so that they reflect reading habits."""
    opens = filter_habitual_daytime_opens(label_history(read_history(spark, data_dir)))
    return opens.select("customer_id", "slot", "open_minute", "open_block")


def customer_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-level table used to train and test the propensity model."""
    return aggregate_to_customers(read_labelled(spark, data_dir), also=["split"])


def open_block_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open counts per time-of-day block and the morning share of daytime opens, by split."""
    return block_shares(read_labelled(spark, data_dir), ["split"])


def x2_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and quartile bins of feature x2 over e-mails."""
    return charts.x2_bins(charts.customer_summary(read_emails(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by a median split of x2 and the fast-responder label."""
    segments = charts.customer_segments(
        charts.customer_summary(read_emails(spark, data_dir))
    )
    return segments.select("customer_id", "x2_half", "fast_responder", "segment")
