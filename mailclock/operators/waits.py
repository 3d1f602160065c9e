"""Wait metrics that score a send time by the minutes until the customer's next open.

A customer may open emails at several times of day, and an email is seen at the first of these
after it is sent. Each customer is therefore scored by their ``residual``: the minimum wait over
all their opens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import MINUTES_PER_DAY, SLACK_MINUTES, wait_minutes
from mailclock.operators.summaries import fill_gaps, total

# Thresholds in minutes. Reports show the percentage of waits under 1 hour, under 2 and over 8.
SHORT_WAIT_THRESHOLDS = (60, 120)
LONG_WAIT_THRESHOLD = 480

_WAIT_BAND_CONDITIONS = {
    **{
        f"under_{threshold}": f"residual < {threshold}"
        for threshold in SHORT_WAIT_THRESHOLDS
    },
    f"over_{LONG_WAIT_THRESHOLD}": f"residual > {LONG_WAIT_THRESHOLD}",
}
WAIT_SUM_COLUMNS = ("minutes", "squares", *_WAIT_BAND_CONDITIONS)


def compute_min_waits(
    predictions: DataFrame, by: Sequence[str] = (), slack: int = SLACK_MINUTES
) -> DataFrame:
    """Compute each customer's ``residual`` from rows with ``open_minute`` and ``prediction``."""
    wait = wait_minutes(F.col("open_minute"), F.col("prediction").cast("double"), slack)
    return predictions.groupBy(*by, "customer_id").agg(F.min(wait).alias("residual"))


def min_wait_expr(prediction: Column) -> Column:
    """Return the residual for a row whose ``minutes`` array holds all its customer's open times."""
    return F.array_min(
        F.transform("minutes", lambda minute: wait_minutes(minute, prediction))
    )


def compute_wait_sums(
    residuals: DataFrame, by: Sequence[str], weight: Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate residuals into the additive sums ``n_customers`` and :data:`WAIT_SUM_COLUMNS`."""
    wait = F.col("residual").cast("double")
    return residuals.groupBy(*by).agg(
        total(weight).alias("n_customers"),
        *also,
        F.sum(weight * wait).alias("minutes"),
        F.sum(weight * wait * wait).alias("squares"),
        *(
            total(F.when(F.expr(condition), weight)).alias(band)
            for band, condition in _WAIT_BAND_CONDITIONS.items()
        ),
    )


def with_wait_metrics(sums: DataFrame) -> DataFrame:
    """Add MAE, RMSE and wait band percentages to the output of :func:`compute_wait_sums`."""
    n = F.nullifzero("n_customers")
    # Floating-point error can leave a sum slightly negative after corrections, hence the abs.
    error_metrics = {
        "mae": F.col("minutes") / n,
        "rmse": F.sqrt(F.abs(F.col("squares") / n)),
    }
    return sums.withColumns(
        error_metrics
        | {f"pct_{band}": 100 * F.col(band) / n for band in _WAIT_BAND_CONDITIONS}
    )


def compute_wait_metrics(
    residuals: DataFrame,
    by: Sequence[str] = (),
    counted: str = "n_customers",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the count, MAE, RMSE and short and long wait percentages of the residuals.

    ``counted`` names the count column. ``also`` lists extra aggregates to compute in the same pass.
    """
    metrics = with_wait_metrics(compute_wait_sums(residuals, by, F.lit(1), also))
    return metrics.drop(*WAIT_SUM_COLUMNS).withColumnRenamed("n_customers", counted)


def rank_policies(metrics: DataFrame) -> DataFrame:
    """Add ``mae_rank`` to a table with one row per policy, breaking ties by policy name."""
    # Round so that floating-point summation order cannot break ties between equal policies.
    rank_window = Window.orderBy(F.round("mae", 9), "policy")
    return metrics.withColumn("mae_rank", F.row_number().over(rank_window))


def build_open_profiles(opens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each customer's distinct open times into a sorted ``minutes`` array.

    The arrays stay small because clock strings can only encode a limited number of values.
    """
    minutes = F.sort_array(F.collect_set("open_minute")).alias("minutes")
    return opens.groupBy(*by, "customer_id").agg(minutes)


def _build_send_intervals(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each customer's day into send intervals ``[start, stop)`` with open time ``read``.

    Each distinct open minute ends one interval. Emails sent after the last open are read at the
    next day's earliest open, which also replaces out-of-range open times such as 99:00.
    """
    profiles = profiles.withColumn("minutes", F.col("minutes").cast("array<long>"))
    minutes = F.col("minutes")
    position = F.col("place")
    prev_open = F.get(minutes, position - 1)
    next_open = F.get(minutes, position)
    return (
        profiles.withColumn("place", F.explode(F.sequence(F.lit(0), F.size(minutes))))
        .select(
            *by,
            F.greatest(prev_open + 1, F.lit(0)).alias("start"),
            F.least(next_open + 1, F.lit(MINUTES_PER_DAY)).alias("stop"),
            F.least(next_open, minutes[0] + MINUTES_PER_DAY).alias("read"),
        )
        .filter("start < stop")
    )


def sweep_send_minutes(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the wait metrics for every fixed send minute from 0 to 1439.

    ``profiles`` has the schema returned by :func:`build_open_profiles`.

    A cross join of customers and minutes would multiply the input by 1,440, so this uses a sweep
    line instead. A customer's wait decreases by one per minute until it jumps at their next open,
    so each interval only emits a positive delta at its start and a negative delta at its end.
    Cumulative sums of the deltas give the totals for each minute.
    """
    start = F.col("start")
    stop = F.col("stop")
    read_minute = F.col("read")
    thresholds = (*SHORT_WAIT_THRESHOLDS, LONG_WAIT_THRESHOLD + 1)
    # Map each sum to (active_from, amount): an interval adds amount over [active_from, stop).
    contributions = {
        "n_customers": (start, F.lit(1)),
        "reads": (start, read_minute),
        "squares": (start, read_minute.cast("double") * read_minute),
        **{
            f"under_{threshold}": (
                F.greatest(start, read_minute - threshold + 1),
                F.lit(1),
            )
            for threshold in thresholds
        },
    }

    minute = F.col("send_minute")
    breakpoints = F.array_distinct(
        F.array(stop, *(active_from for active_from, _ in contributions.values()))
    )
    deltas = (
        _build_send_intervals(profiles, by)
        .withColumn("send_minute", F.explode(breakpoints))
        .filter((minute <= stop) & (minute < MINUTES_PER_DAY))
        .groupBy(*by, minute.cast("int").alias("send_minute"))
        .agg(
            *(
                total(
                    F.when(active_from >= stop, 0)
                    .when(minute == active_from, amount)
                    .when(minute == stop, -amount)
                ).alias(name)
                for name, (active_from, amount) in contributions.items()
            )
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy(minute)
    per_minute = fill_gaps(
        deltas, by, "send_minute", list(contributions), last=MINUTES_PER_DAY - 1
    )
    per_minute = per_minute.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in contributions}
    )

    # Since wait = read - minute, the wait sums follow from the sums of read and read squared.
    n, read_sum = F.col("n_customers"), F.col("reads")
    squared_wait_sum = F.col("squares") - minute * (2.0 * read_sum - minute * n)
    return per_minute.select(
        *by,
        minute,
        n,
        ((read_sum - minute * n) / n).alias("mae"),
        F.sqrt(F.greatest(squared_wait_sum, F.lit(0)) / n).alias("rmse"),
        *(
            (100 * F.col(f"under_{threshold}") / n).alias(f"pct_under_{threshold}")
            for threshold in SHORT_WAIT_THRESHOLDS
        ),
        (100 * (n - F.col(f"under_{LONG_WAIT_THRESHOLD + 1}")) / n).alias(
            f"pct_over_{LONG_WAIT_THRESHOLD}"
        ),
    )


def with_best_minute(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``is_best`` to flag each group's lowest-MAE send minute, taking the earliest on ties."""
    rank_window = Window.partitionBy(*by).orderBy("mae", "send_minute")
    return sweep.withColumn("is_best", F.row_number().over(rank_window) == 1)
