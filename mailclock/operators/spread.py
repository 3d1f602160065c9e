"""Box plot statistics and correlations per group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.operators.joins import join_summary


def compute_box_stats(
    counts: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts from each group's value counts.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` interquartile ranges of the
    box. Groups can be any size, but the counted column must have low cardinality, such as minutes
    or hours.
    """
    value = F.col("value")
    quartiles = F.col("quartiles")
    q1 = quartiles[0]
    median = quartiles[1]
    q3 = quartiles[2]
    is_inlier = value.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    group_quartiles = F.percentile(value, [0.25, 0.5, 0.75], F.col("n")).over(
        Window.partitionBy(*by)
    )
    return (
        counts.withColumn("quartiles", group_quartiles)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.min(q1).alias("q1"),
            F.min(median).alias("median"),
            F.min(q3).alias("q3"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def compute_pairwise_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weight: str
) -> DataFrame:
    """Compute means and Pearson correlation for each pair of columns, weighted by ``weight``.

    The correlation is null if either column is constant. The input is scanned twice to center
    values on their group means, because raw sums of squares lose precision far from zero.
    """
    row_weight = F.col(weight)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * row_weight) / F.sum(row_weight)

    def column_mean(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.when(F.min(value) < F.max(value), weighted_mean(value)).otherwise(
            F.min(value)
        )

    def covariance(a: str, b: str) -> Column:
        return weighted_mean(F.expr(f"({a} - mean_{a}) * ({b} - mean_{b})"))

    def summarize_pair(a: str, b: str) -> Column:
        stddev_product = F.sqrt(covariance(a, a)) * F.sqrt(covariance(b, b))
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.sum(row_weight).alias(weight),
            F.min(f"mean_{a}").alias("mean_a"),
            F.min(f"mean_{b}").alias("mean_b"),
            F.try_divide(covariance(a, b), stddev_product).alias("correlation"),
        )

    means = df.groupBy(*by).agg(
        *(column_mean(column).alias(f"mean_{column}") for column in columns)
    )
    pairs = F.array([summarize_pair(a, b) for a, b in combinations(columns, 2)])
    group_stats = join_summary(df, means, by).groupBy(*by).agg(pairs.alias("pairs"))
    return group_stats.select(*by, F.inline("pairs"))
