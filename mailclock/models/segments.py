"""Lookup-table policies that assign one send time per feature segment or per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import send_minute
from mailclock.functions.loss import LATE_PENALTY, asymmetric_grad_hess, asymmetric_loss
from mailclock.operators.emails import filter_daytime_opens
from mailclock.operators.quantiles import quantile_bin
from mailclock.operators.sampling import train_rows
from mailclock.operators.summaries import total, value_counts
from mailclock.operators.waits import build_open_profiles, sweep_send_minutes
from mailclock.schema import SPLITS

SEGMENT = ["x3", "x2_half"]


def best_minute_by_segment(emails_df: DataFrame) -> DataFrame:
    """Return each segment's send minute with the lowest mean train wait, and its mean test wait."""
    segmented_df = emails_df.withColumn(
        "x2_half", quantile_bin(train_rows(emails_df), "x2", 2)
    )
    group_cols = ["split", *SEGMENT]
    sweep_df = sweep_send_minutes(
        build_open_profiles(segmented_df, group_cols), group_cols
    )
    in_split = {split: F.col("split") == split for split in SPLITS}
    metrics_df = sweep_df.groupBy(*SEGMENT, "send_minute").agg(
        *(
            total(F.when(in_split[s], F.col("n_customers"))).alias(f"{s}_customers")
            for s in SPLITS
        ),
        *(F.min(F.when(in_split[s], F.col("mae"))).alias(f"{s}_mae") for s in SPLITS),
    )
    rank_window = Window.partitionBy(SEGMENT).orderBy("train_mae", "send_minute")
    eligible_df = metrics_df.filter("train_customers > 0")
    return (
        eligible_df.withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )


def boost_segments(
    train_df: DataFrame,
    n_rounds: int = 10,
    learning_rate: float = 0.3,
    penalty: float = LATE_PENALTY,
) -> DataFrame:
    """Run boosting with segments as fixed leaves and return the prediction and loss per round.

    All rounds operate on open counts per segment and minute, and reuse the same partitioning.
    """
    opens_df = filter_daytime_opens(train_df)
    segmented_df = opens_df.withColumn("x2_half", quantile_bin(opens_df, "x2", 2))
    counts_df = value_counts(segmented_df, "open_minute", SEGMENT)
    minute = F.col("value")
    n = F.col("n")
    window = Window.partitionBy(SEGMENT)

    prediction, predictions = F.lit(0.0), []
    for round_no in range(1, n_rounds + 1):
        gradient, hessian = asymmetric_grad_hess(minute, prediction, penalty)
        newton_step = -F.sum(n * gradient).over(window) / F.sum(n * hessian).over(
            window
        )
        counts_df = counts_df.withColumn(
            f"after_{round_no}", prediction + learning_rate * newton_step
        )
        prediction = F.col(f"after_{round_no}")
        predictions.append(prediction)

    loss = asymmetric_loss(minute, F.col("prediction"), penalty)
    return (
        counts_df.select(
            *SEGMENT,
            minute,
            n,
            F.posexplode(F.array(predictions)).alias("step", "prediction"),
        )
        .groupBy(*SEGMENT, (F.col("step") + 1).alias("round_no"))
        .agg(
            F.sum(n).alias("n_rows"),
            F.min("prediction").alias("prediction"),
            (F.sum(n * loss) / F.sum(n)).alias("mean_loss"),
        )
    )


def optimal_times_by_customer(
    opens_df: DataFrame, penalty: float = LATE_PENALTY
) -> DataFrame:
    """Return the exact minimiser of the asymmetric loss over each customer's daytime opens.

    The optimum is a weighted mean in which the opens before it have weight ``penalty``. It is the
    most extreme of all the means that apply that weight to the earliest k opens, so it can be found
    without iterating, using cumulative sums over the customer's distinct minutes.
    """
    counts_df = value_counts(
        filter_daytime_opens(opens_df), "open_minute", ["customer_id"]
    )
    running_window = Window.partitionBy("customer_id").orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.col("n")
    weighted_sum, total_weight = (
        F.sum(expr).over(full_window)
        + (penalty - 1.0) * F.sum(expr).over(running_window)
        for expr in (n * F.col("value"), n)
    )
    min_or_max = F.min if penalty >= 1 else F.max
    return (
        counts_df.withColumn("mean", weighted_sum / total_weight)
        .groupBy("customer_id")
        .agg(F.sum(n).alias("n_opens"), min_or_max("mean").alias("prediction"))
        .withColumn("send_minute", send_minute(F.col("prediction")))
    )
