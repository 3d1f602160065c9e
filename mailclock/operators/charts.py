"""Aggregations that produce the data for each exploratory chart.

``history`` is the wide history table, ``emails`` are e-mail rows with timing columns,
``labelled_emails`` are e-mail rows with ``fast_responder``, and ``customers`` is the output of
:func:`customer_summary`. E-mail-level charts weight each customer by their e-mail count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import EVENING, MORNING, NIGHT
from mailclock.functions.draws import SEED
from mailclock.functions.features import cross_segment
from mailclock.operators.densities import (
    binned_kernel_density,
    kernel_density,
    kernel_density_of_counts,
    weighted_kernel_density,
)
from mailclock.operators.emails import filter_daytime_opens
from mailclock.operators.histograms import (
    column_histograms,
    histogram,
    histogram_from_counts,
    joint_grid,
    pair_grid,
    find_value_gaps,
)
from mailclock.operators.labels import label_customers
from mailclock.operators.ordering import with_row_id
from mailclock.operators.quantiles import (
    filter_below_quantile,
    quantile_bin,
    quantile_bin_table,
)
from mailclock.operators.reshape import unpivot_numeric_columns
from mailclock.operators.sampling import sample_fraction
from mailclock.operators.scaling import standardize
from mailclock.operators.spread import compute_box_stats, compute_pairwise_correlations
from mailclock.operators.summaries import block_count_aggs, value_counts
from mailclock.runtime import cached, checkpointed
from mailclock.schema import FEATURES, MAX_SLOTS, SPLITS

HOURS_PER_DAY = 24
FAST_TAIL = 0.2


def _rename_count_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("n", "n_emails")


def customer_summary(emails: DataFrame) -> DataFrame:
    """Return each customer's features, label and e-mail counts, checkpointed for reuse."""
    labels = label_customers(
        emails, carry=FEATURES, also=block_count_aggs(F.col("open_block"))
    )
    count_cols = ["n_emails", "n_morning", "n_evening"]
    return checkpointed(
        labels.select("customer_id", *FEATURES, *count_cols, "fast_responder")
    )


def feature_histograms(
    history: DataFrame, columns: Sequence[str] = (*FEATURES, "m")
) -> DataFrame:
    """Count customers per bin of each feature and of the number of e-mails sent."""
    hist = column_histograms(
        history, {c: MAX_SLOTS if c == "m" else 10 for c in columns}
    )
    return hist.withColumnRenamed("n", "n_customers").drop("density")


def feature_grid(history: DataFrame) -> DataFrame:
    """Compute a 2D histogram of customers over x1 and x2 for each x3 category."""
    categorised = history.filter(F.col("x3").isNotNull())
    return joint_grid(categorised, ["x1", "x2"], ["x3"]).withColumnRenamed(
        "n", "n_customers"
    )


def feature_densities(history: DataFrame) -> DataFrame:
    """Compute density curves of x1 and x2 for each x3 category."""
    values = unpivot_numeric_columns(history, ["x1", "x2"], "feature", keep=["x3"])
    return kernel_density(values, ["feature", "x3"]).withColumnRenamed("n", "n_values")


def class_densities(
    df: DataFrame, labels: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute approximate density curves of each feature for each class of each label."""
    values = unpivot_numeric_columns(df, features, "feature", keep=labels)
    class_values = values.unpivot(
        ["feature", "value"], list(labels), "label_name", "label_value"
    )
    curves = binned_kernel_density(
        class_values, ["label_name", "label_value", "feature"]
    )
    return curves.withColumnRenamed("n", "n_values")


def email_feature_densities(customers: DataFrame) -> DataFrame:
    """Compute exact feature densities by day part, label, and day part for habitual readers."""
    groups = [
        ("block", NIGHT, "n_emails - n_morning - n_evening"),
        ("block", MORNING, "n_morning"),
        ("block", EVENING, "n_evening"),
        ("label", "fast_responder", "n_emails"),
        ("habitual", MORNING, "n_morning * (1 - fast_responder)"),
        ("habitual", EVENING, "n_evening * (1 - fast_responder)"),
    ]
    stack_args = ", ".join(
        f"'{kind}', {group_no}, {weight}" for kind, group_no, weight in groups
    )
    keys = ["group_kind", "group_no"]
    stacked = customers.select(
        "*", F.expr(f"stack({len(groups)}, {stack_args})").alias(*keys, "n")
    )
    values = unpivot_numeric_columns(
        stacked.filter("n > 0"), FEATURES, "feature", [*keys, "n"]
    )
    return _rename_count_column(weighted_kernel_density(values, [*keys, "feature"]))


def timing_histograms(emails: DataFrame) -> DataFrame:
    """Compute density histograms of the delay, send minute and open hour."""
    values = emails.unpivot(
        [], ["delay", "sent_minute", "open_hour"], "series", "value"
    )
    bins = F.when(F.col("series") == "open_hour", HOURS_PER_DAY)
    counts = value_counts(values, "value", ["series"])
    return _rename_count_column(histogram_from_counts(counts, ["series"], bins))


def filter_fastest_opens(emails: DataFrame, level: float = FAST_TAIL) -> DataFrame:
    """Keep e-mails whose delay is strictly below its ``level`` quantile (``threshold``)."""
    return filter_below_quantile(emails, "delay", level)


def fast_tail_histogram(emails: DataFrame, level: float = FAST_TAIL) -> DataFrame:
    """Compute a density histogram of the delays strictly below their ``level`` quantile."""
    threshold = F.percentile("value", level, F.col("n")).over(Window.partitionBy())
    counts = value_counts(emails, "delay").withColumn("threshold", threshold)
    hist = histogram_from_counts(counts.filter("value < threshold"))
    return _rename_count_column(hist.withColumn("is_empty", F.col("n") == 0))


def delay_gaps(emails: DataFrame) -> DataFrame:
    """Count e-mails per minute of delay and flag the delays that never occur."""
    return find_value_gaps(emails, "delay").toDF("delay", "n_emails", "is_gap")


def open_hour_box_stats(emails: DataFrame, by: str) -> DataFrame:
    """Compute box plot statistics of the open hour, grouped by ``by``."""
    return _rename_count_column(
        compute_box_stats(value_counts(emails, "open_hour", [by]), [by])
    )


def x2_quartile_box_stats(emails: DataFrame) -> DataFrame:
    """Compute box plot statistics of the open hour for each x2 quartile."""
    binned = emails.withColumn("x2_quartile", quantile_bin(emails, "x2", 4))
    return open_hour_box_stats(binned, "x2_quartile")


def delay_densities(emails: DataFrame) -> DataFrame:
    """Compute density curves of the delay for each day part."""
    counts = value_counts(emails, "delay", ["open_block"])
    return _rename_count_column(kernel_density_of_counts(counts, ["open_block"]))


def delay_box_stats(emails: DataFrame) -> DataFrame:
    """Compute delay box plot statistics per day part, for all e-mails and for same-day opens."""
    scopes = F.when(F.col("same_day"), F.lit(["all", "same_day"])).otherwise(
        F.lit(["all"])
    )
    counts = value_counts(emails, "delay", ["open_block", "same_day"])
    scoped_counts = counts.withColumn("scope", F.explode(scopes))
    return _rename_count_column(
        compute_box_stats(scoped_counts, ["scope", "open_block"])
    )


def day_part_pair_grid(emails: DataFrame) -> DataFrame:
    """Compute pairwise 2D e-mail histograms of the features and the delay for each day part."""
    return _rename_count_column(pair_grid(emails, [*FEATURES, "delay"], ["open_block"]))


def label_pair_grid(customers: DataFrame) -> DataFrame:
    """Compute pairwise 2D e-mail histograms of the features, grouped by ``fast_responder``."""
    return _rename_count_column(
        pair_grid(customers, FEATURES, ["fast_responder"], weight="n_emails")
    )


def habitual_pair_grid(customers: DataFrame) -> DataFrame:
    """Compute pairwise 2D feature histograms of morning and evening opens by habitual readers."""
    stack_expr = (
        f"stack(2, {MORNING}, n_morning, {EVENING}, n_evening) AS (open_block, n_opens)"
    )
    opens = (
        customers.filter("fast_responder = 0")
        .selectExpr(*FEATURES, stack_expr)
        .filter("n_opens > 0")
    )
    return _rename_count_column(
        pair_grid(opens, FEATURES, ["open_block"], weight="n_opens")
    )


def label_correlations(customers: DataFrame) -> DataFrame:
    """Compute feature means and correlations, grouped by ``fast_responder``."""
    return compute_pairwise_correlations(
        customers, FEATURES, ["fast_responder"], "n_emails"
    )


def x2_bins(customers: DataFrame) -> DataFrame:
    """Return the median-split and quartile bins of x2."""
    bins = quantile_bin_table(customers, "x2", [2, 4], "n_emails")
    return bins.withColumnRenamed("n_rows", "n_customers")


def with_segment(df: DataFrame, x2_half: Column) -> DataFrame:
    """Add ``x2_half`` and ``segment``, its feature cross with the fast-responder label."""
    binned = df.withColumn("x2_half", x2_half)
    return binned.withColumn(
        "segment", cross_segment(F.col("x2_half"), F.col("fast_responder"))
    )


def customer_segments(customers: DataFrame) -> DataFrame:
    """Assign each customer a segment, splitting x2 at its median weighted by e-mail count."""
    return with_segment(customers, quantile_bin(customers, "x2", 2, weight="n_emails"))


def segment_hour_densities(labelled_emails: DataFrame) -> DataFrame:
    """Compute density curves of the open hour for each x2 half and each segment."""
    group_cols = ["x2_half", "segment"]
    with cached(labelled_emails.select("x2", "fast_responder", "open_hour")) as opens:
        segmented = with_segment(opens, quantile_bin(opens, "x2", 2))
        counts = checkpointed(value_counts(segmented, "open_hour", group_cols))
    group_counts = counts.unpivot(["value", "n"], group_cols, "group_kind", "group_no")
    return _rename_count_column(
        kernel_density_of_counts(group_counts, ["group_kind", "group_no"])
    )


def parallel_coordinates(
    emails: DataFrame, fraction: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Sample daytime opens, standardize x1 and x2 on the sample, and number rows by open hour."""
    keys = ["customer_id", "slot"]
    with cached(
        filter_daytime_opens(emails).select(*keys, "open_hour", "x1", "x2")
    ) as daytime:
        sample = checkpointed(sample_fraction(daytime, keys, fraction, seed))
    scaled = standardize(sample, {"x1": "z1", "x2": "z2"}).drop("x1", "x2")
    return with_row_id(scaled, ["open_hour", *keys])


def split_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute each split's row count and share per bin, using shared bins for comparability."""
    split_filters = {f"{split}_rows": F.col("split") == split for split in SPLITS}
    window = Window.partitionBy("column_name")
    shares = {
        f"{split}_share": F.try_divide(
            f"{split}_rows", F.sum(f"{split}_rows").over(window)
        )
        for split in SPLITS
    }
    hist = column_histograms(df, dict.fromkeys(columns, bins), split_filters)
    return hist.withColumns(shares).drop("n", "density")


def predicted_hour_densities(predictions: DataFrame, count_col: str) -> DataFrame:
    """Compute a 24-bin density histogram of predicted hours per policy, over its own range."""
    values = predictions.select("policy", F.col("prediction").alias("value"))
    return histogram(values, ["policy"], HOURS_PER_DAY).select(
        "policy",
        "bin",
        (F.col("bin_lo") / 60).alias("hour_lo"),
        (F.col("bin_hi") / 60).alias("hour_hi"),
        F.col("n").alias(count_col),
        (F.col("density") * 60).alias("density"),
    )
