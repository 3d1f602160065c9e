"""Exact quantiles for columns of any size, plus quantile-based binning and filtering.

Spark's ``percentile`` collects every distinct value in one task, which works for minutes and hours
but not for a continuous feature. This module finds the value at a given rank by iterative histogram
refinement: count the values in a few thousand intervals, select the interval containing the rank,
and repeat within it. Each pass is partially aggregated before its shuffle, and a trillion values
take about four passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.features import bin_index, is_finite
from mailclock.operators.ordering import with_running_total
from mailclock.operators.reshape import unpivot_numeric_columns
from mailclock.operators.summaries import total, value_counts
from mailclock.runtime import cached, checkpointed, sketch_merge_group
from mailclock.sources.scratch import ScratchDir

# The first pass uses log-spaced intervals, so it does not need the value range. This yields a few
# thousand intervals for a typical column and fewer than 300,000 across all doubles.
_INTERVALS_PER_DOUBLING = 64
_INTERVALS_PER_PASS = 8192

# Finding hundreds of bin edges needs finer intervals, so that most intervals contain no edge.
_EDGE_INTERVALS_PER_DOUBLING = 512


class Interval(NamedTuple):
    """A range of ``size`` values with observed minimum ``lo`` and maximum ``hi``.

    ``below`` is the number of values less than ``lo``.
    """

    lo: float
    hi: float
    below: int
    size: int


def _initial_interval_id(
    value: Column, per_doubling: int = _INTERVALS_PER_DOUBLING
) -> Column:
    """Return a log-scale interval ID shared by same-sign values within about 1% by default."""
    magnitude = F.floor(F.log2(F.abs(value)) * per_doubling)
    # log2(0) is null. Encode the sign so that negative, zero and positive IDs never collide.
    return 3 * F.zeroifnull(magnitude) + F.signum(value).cast("long")


def _count_intervals(
    values: DataFrame, interval_id: Column
) -> list[tuple[float, float, int]]:
    """Return ``(min, max, size)`` for each non-empty interval, in ascending order."""
    counts = values.groupBy(interval_id).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    return sorted(row[1:] for row in counts.collect() if row[0] is not None)


def _find_rank_interval(
    rank: int, counts: Iterable[tuple[float, float, int]], below: int
) -> Interval:
    """Return the interval containing ``rank``, given that ``below`` values precede ``counts``."""
    for lo, hi, size in counts:
        if rank < below + size:
            return Interval(lo, hi, below, size)
        below += size
    raise RuntimeError("The input changed between two passes over it.")


def _refine_intervals(
    values: DataFrame, intervals: dict[int, Interval]
) -> dict[int, Interval]:
    """Subdivide all the given intervals in a single pass. Each must have ``lo < hi``."""
    value = F.col("value")
    subinterval_ids = [
        F.when(
            value.between(lo, hi),
            F.floor((value - lo) / (hi - lo) * _INTERVALS_PER_PASS)
            + 2 * i * _INTERVALS_PER_PASS,
        )
        for i, (lo, hi, _, _) in enumerate(set(intervals.values()))
    ]
    counts = _count_intervals(values, F.coalesce(*subinterval_ids))
    return {
        rank: _find_rank_interval(
            rank, (c for c in counts if c[0] >= parent.lo), parent.below
        )
        for rank, parent in intervals.items()
    }


def select_ranks(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Iterable[int]],
    weight: str | None = None,
) -> tuple[int, dict[int, Interval]]:
    """Return the finite value count ``n`` and the run of ties at each rank in ``ranks_fn(n)``.

    Ranks are zero-based, and rows are weighted by ``weight``. ``df`` is scanned once per pass, so
    cache or checkpoint it if it is expensive to compute.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    values = df.select(value.cast("double").alias("value"), row_weight.alias("weight"))
    counts = _count_intervals(
        values.filter(is_finite("value")), _initial_interval_id(F.col("value"))
    )
    n = sum(size for _, _, size in counts)
    intervals = {
        rank: _find_rank_interval(rank, counts, 0)
        for rank in ranks_fn(n)
        if 0 <= rank < n
    }
    while unresolved := {
        rank: interval
        for rank, interval in intervals.items()
        if interval.lo < interval.hi
    }:
        intervals |= _refine_intervals(values, unresolved)
    return n, intervals


def exact_quantiles(
    df: DataFrame, column: str, levels: Sequence[float], weight: str | None = None
) -> list[float | None]:
    """Compute exact quantiles of the finite values, interpolating at ``level * (n - 1)``.

    Every quantile is ``None`` if there are no finite values.
    """

    def get_adjacent_ranks(n: int) -> set[int]:
        return {
            round_fn(level * (n - 1))
            for level in levels
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(position: float) -> float:
        lower = intervals[math.floor(position)].lo
        upper = intervals[math.ceil(position)].lo
        fraction = position - math.floor(position)
        return lower if lower == upper else (1 - fraction) * lower + fraction * upper

    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"Quantile levels must lie between 0 and 1: {levels}")
    n, intervals = select_ranks(df, F.col(column), get_adjacent_ranks, weight)
    return [interpolate(level * (n - 1)) if n else None for level in levels]


def compute_cut_points(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Split each column into at most ``n_bins`` bins and return every lower edge but the first.

    Bins are roughly equal-frequency, but each value's weight is capped at the number of distinct
    values per bin. A frequent value therefore occupies at most one bin, and if there are no more
    distinct values than bins, even rare values get their own. The binning depends only on the order
    of the values, not their scale.

    Values are first aggregated into narrow intervals, and only those containing an edge are sorted.
    """

    def contains_bin_edge(offset: Column, weight: Column) -> Column:
        """Return whether ``[offset, offset + weight)`` contains a multiple of the bin size."""
        return F.pmod(-offset * n_bins, F.col("whole")) < weight * n_bins

    interval_key = ["name", "interval"]
    column_window = Window.partitionBy("name")
    weight, size = F.col("weight"), F.col("size")
    counts = (
        unpivot_numeric_columns(df, columns, "name").groupBy("name", "value").count()
    )
    with ScratchDir(df.sparkSession) as scratch, cached(counts):
        n_distinct = dict(counts.groupBy("name").count().collect())
        weight_caps = {c: max(n_distinct.get(c, 1) // n_bins, 1) for c in columns}
        weight_cap = F.coalesce(
            *(F.when(F.col("name") == c, weight_caps[c]) for c in columns)
        )
        interval_id = _initial_interval_id(F.col("value"), _EDGE_INTERVALS_PER_DOUBLING)
        values = counts.withColumns(
            {"weight": F.least("count", weight_cap), "interval": interval_id}
        )

        intervals = values.groupBy(interval_key).agg(
            F.min("value").alias("lo"), F.sum(weight).alias("size")
        )
        below = F.sum(size).over(column_window.orderBy("lo")) - size
        intervals = intervals.withColumns(
            {"below": below, "whole": F.sum(size).over(column_window)}
        )
        # At most ``n_bins`` intervals per column pass this filter.
        edge_intervals = scratch.store(
            intervals.filter(contains_bin_edge(F.col("below"), size))
        )

        candidates = scratch.store(
            values.join(F.broadcast(edge_intervals), interval_key).drop(
                "count", "lo", "size"
            )
        )
        ranked_df = with_running_total(
            candidates, "within", weight, ["value"], scratch, by=interval_key
        )
        offset = F.col("below") + F.col("within")
        edges = ranked_df.filter(
            (offset > 0) & contains_bin_edge(offset, weight)
        ).collect()
    return {
        name: sorted(edge.value for edge in edges if edge.name == name)
        for name in columns
    }


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (20, 25, 50, 75),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles for several columns in one pass: ``column_name, pct, n, estimate``.

    Each task builds a KLL sketch, and the sketches are merged in two stages. The normalized rank
    error of an estimate is at most ``rank_error`` with 99% confidence.
    """
    sketch_size = min(math.ceil((2.3 / rank_error) ** 1.03), 65_535)
    values = unpivot_numeric_columns(df, columns, "column_name").withColumn(
        "group", sketch_merge_group()
    )
    partial_sketches = values.groupBy("column_name", "group").agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    levels = F.lit([percent / 100 for percent in percents])
    estimates = F.map_from_arrays(
        F.lit(list(percents)), F.kll_sketch_get_quantile_double("sketch", levels)
    )
    return merged_sketches.select(
        "column_name", "n", F.explode(estimates).alias("pct", "estimate")
    )


def filter_below_quantile(df: DataFrame, column: str, level: float = 0.2) -> DataFrame:
    """Keep rows strictly below the column's exact quantile, which is added as ``threshold``."""
    [quantile] = exact_quantiles(
        checkpointed(value_counts(df, column)), "value", [level], "n"
    )
    threshold = F.lit(quantile).cast("double")
    return df.filter(F.col(column) < threshold).withColumn("threshold", threshold)


def quantile_bin(
    df: DataFrame, column: str, n_bins: int, weight: str | None = None
) -> Column:
    """Fit ``n_bins`` equal-frequency bins on ``df`` and return a bin index expression.

    The expression can be applied to any DataFrame with that column. Bins are right-closed, and
    duplicate edges produce an empty bin.
    """
    counts = checkpointed(value_counts(df, column, weight=weight))
    inner_edges = exact_quantiles(
        counts, "value", [i / n_bins for i in range(1, n_bins)], "n"
    )
    return bin_index(F.col(column), inner_edges)


def quantile_bin_table(
    df: DataFrame, column: str, bin_counts: Sequence[int], weight: str
) -> DataFrame:
    """Compute quantile bin edges and sizes for each number of bins in ``bin_counts``.

    Output columns: ``n_bins, bin, bin_lo, bin_hi, weight, n_rows``.
    """
    bin_specs = [(n_bins, i) for n_bins in bin_counts for i in range(n_bins)]
    levels = sorted({i / n_bins for n_bins, i in bin_specs} | {1.0})
    edge_by_level = dict(zip(levels, exact_quantiles(df, column, levels, weight)))

    def summarize_bin(n_bins: int, i: int) -> Column:
        inner_edges = [edge_by_level[j / n_bins] for j in range(1, n_bins)]
        in_bin = bin_index(F.col(column), inner_edges) == i
        return F.struct(
            F.lit(n_bins).alias("n_bins"),
            F.lit(i).alias("bin"),
            F.lit(edge_by_level[i / n_bins]).cast("double").alias("bin_lo"),
            F.lit(edge_by_level[(i + 1) / n_bins]).cast("double").alias("bin_hi"),
            total(F.when(in_bin, F.col(weight))).alias(weight),
            F.count_if(in_bin).alias("n_rows"),
        )

    bins = df.filter(is_finite(column)).agg(
        F.array([summarize_bin(*spec) for spec in bin_specs]).alias("bins")
    )
    return bins.select(F.inline("bins")).filter(F.col("bin_lo").isNotNull())
