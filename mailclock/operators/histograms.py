"""Equal-width histograms of single columns, and 2D histograms (grids) of column pairs.

A 1D histogram has one row per bin, including empty bins: ``by, bin, bin_lo, bin_hi, n, density``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.features import all_finite, is_finite
from mailclock.operators.joins import join_summary
from mailclock.operators.summaries import fill_gaps, weighted_count, value_counts

MAX_AUTOMATIC_BINS = 50


def bin_index(
    value: Column, lo: Column | float, hi: Column | float, bins: Column | int
) -> Column:
    """Return the bin index, from 0 to ``bins - 1``. The last bin includes ``hi``."""
    return F.least(F.floor((value - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast(
        "int"
    )


def _histogram_bounds(min_value: Column, max_value: Column) -> list[Column]:
    """Return the ``lo`` and ``hi`` bounds. A constant column gets a range of width 1."""
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    return [(min_value - margin).alias("lo"), (max_value + margin).alias("hi")]


def _column_bounds(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[Column, Column]]:
    """Collect the ``lo`` and ``hi`` bounds of each column's finite values as literals."""
    finite = [F.when(is_finite(column), F.col(column)) for column in columns]
    row = df.select(
        [F.struct(_histogram_bounds(F.min(value), F.max(value))) for value in finite]
    ).first()
    return [(F.lit(lo).cast("double"), F.lit(hi).cast("double")) for lo, hi in row]


def _fill_empty_bins(
    counts: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add empty bins, bin edges and densities to counts that have ``lo``, ``hi`` and ``bins``."""
    lo = F.col("lo")
    hi = F.col("hi")
    bins = F.col("bins")
    index = F.col("bin")
    group_size = F.sum("n").over(Window.partitionBy(*by))
    return fill_gaps(counts, by, "bin", count_cols, 0, bins - 1).select(
        *by,
        index,
        (lo + (hi - lo) * index / bins).alias("bin_lo"),
        (lo + (hi - lo) * (index + 1) / bins).alias("bin_hi"),
        *count_cols,
        F.try_divide("n", group_size * ((hi - lo) / bins)).alias("density"),
    )


def _count_by_bin(
    df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per bin of ``value``, using each group's ``lo``, ``hi`` and ``bins`` columns."""
    bin_params = [F.col("lo"), F.col("hi"), F.col("bins")]
    grouped = df.groupBy(
        *by, *bin_params, bin_index(F.col("value"), *bin_params).alias("bin")
    )
    return _fill_empty_bins(grouped.agg(weighted_count(weight).alias("n")), by, ["n"])


def column_histograms(
    df: DataFrame, bins: Mapping[str, int], subsets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute a histogram of the finite values of each column in ``bins``, by ``column_name``.

    Each entry in ``subsets`` adds a count of the rows that match its condition. All bounds are
    computed in one pass and all counts in another; no raw rows are shuffled.
    """
    bounds = _column_bounds(df, list(bins))
    bin_indices = [
        F.when(is_finite(column), bin_index(F.col(column), lo, hi, bins[column]))
        for column, (lo, hi) in zip(bins, bounds)
    ]
    count_aggs = {"n": F.count("*")} | {
        name: F.count_if(c) for name, c in (subsets or {}).items()
    }
    lows, highs = zip(*bounds)
    params = {"column_name": bins, "lo": lows, "hi": highs, "bins": bins.values()}
    param_cols = {
        name: F.array(*map(F.lit, vals))[F.col("place")]
        for name, vals in params.items()
    }
    counts = (
        df.select("*", F.posexplode(F.array(bin_indices)).alias("place", "bin"))
        .filter("bin IS NOT NULL")
        .groupBy("place", "bin")
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
        .withColumns(param_cols)
    )
    return _fill_empty_bins(counts, ["column_name"], list(count_aggs))


def histogram(values: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute a histogram of the finite ``value`` column per group, over the group's own range."""
    bounds = values.groupBy(*by).agg(*_histogram_bounds(F.min("value"), F.max("value")))
    return _count_by_bin(
        join_summary(values, bounds, by).withColumn("bins", F.lit(bins)), by
    )


def histogram_from_counts(
    counts: DataFrame, by: Sequence[str] = (), bins: Column | int | None = None
) -> DataFrame:
    """Compute histograms from the value counts of a low-cardinality column, such as hours.

    Where ``bins`` is null, the bin count follows the Freedman-Diaconis rule, or the square-root
    rule if the interquartile range is zero, and is capped at 50.
    """
    window = Window.partitionBy(*by)
    with_stats = counts.select(
        "*",
        *_histogram_bounds(F.min("value").over(window), F.max("value").over(window)),
        F.sum("n").over(window).alias("size"),
        F.percentile("value", [0.25, 0.75], F.col("n")).over(window).alias("quartiles"),
    )
    iqr = F.col("quartiles")[1] - F.col("quartiles")[0]
    auto_bins = F.when(iqr == 0, F.floor(F.sqrt("size"))).otherwise(
        F.ceil((F.col("hi") - F.col("lo")) / (2 * iqr / F.cbrt("size")))
    )
    n_bins = F.coalesce(
        F.lit(bins), F.least(auto_bins, F.lit(MAX_AUTOMATIC_BINS))
    ).cast("int")
    return _count_by_bin(with_stats.withColumn("bins", n_bins), by, "n")


def find_value_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return ``value, n, is_gap`` for every integer in the range of a column of minutes.

    A histogram bin can be empty just because it spans no integer, so this checks each value.
    """
    dense_counts = fill_gaps(value_counts(df, column), [], "value", ["n"])
    return dense_counts.withColumn("is_gap", F.col("n") == 0)


def joint_grid(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    bins: int = 20,
    weight: str | None = None,
) -> DataFrame:
    """Count rows ``n`` per group and non-empty ``<column>_bin`` cell; all groups share one grid."""
    finite_df = df.filter(all_finite(columns))
    bin_cols = [
        bin_index(F.col(column), lo, hi, bins).alias(f"{column}_bin")
        for column, (lo, hi) in zip(columns, _column_bounds(finite_df, columns))
    ]
    return finite_df.groupBy(*by, *bin_cols).agg(weighted_count(weight).alias("n"))


def pair_grid(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    bins: int = 20,
    weight: str | None = None,
) -> DataFrame:
    """Compute binned scatter-plot matrix counts: ``column_a, column_b, by, bin_a, bin_b, n``."""
    pairs = [f"'{a}', '{b}', {a}_bin, {b}_bin" for a, b in combinations(columns, 2)]
    stack_expr = (
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_a, column_b, bin_a, bin_b)"
    )
    return (
        joint_grid(df, columns, by, bins, weight)
        .selectExpr(*by, "n", stack_expr)
        .groupBy("column_a", "column_b", *by, "bin_a", "bin_b")
        .agg(F.sum("n").alias("n"))
    )
