"""Gaussian kernel density estimation (KDE) per group: ``by, point_no, n, grid_value, density``.

The bandwidth follows Scott's rule (sample standard deviation times ``n ** -0.2``). The evaluation
grid extends from three bandwidths below the group's minimum to three above its maximum. Groups with
fewer than two distinct values are omitted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.operators.joins import join_summary
from mailclock.operators.summaries import fill_gaps

# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-12

_CURVE_COLUMNS = ["size", "bandwidth", "start", "stop"]


def _curve_params(size: Column, stddev: Column, lo: Column, hi: Column) -> list[Column]:
    """Build the ``_CURVE_COLUMNS`` expressions; all but ``size`` are null for a constant group."""
    bandwidth = F.when(lo < hi, stddev * F.pow(size, -0.2))
    params = [size, bandwidth, lo - 3 * bandwidth, hi + 3 * bandwidth]
    return [column.alias(name) for column, name in zip(params, _CURVE_COLUMNS)]


def _with_curve_params(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each value to its group's curve parameters, dropping constant groups."""
    params_df = values.groupBy(*by).agg(
        *_curve_params(
            F.count("*"), F.stddev_samp("value"), F.min("value"), F.max("value")
        )
    )
    return join_summary(values, params_df.filter(F.col("bandwidth") > 0), by)


def _sum_kernels(centres: DataFrame, by: Sequence[str], points: int) -> DataFrame:
    """Sum the Gaussian kernels centred at each ``value``, weighted by ``n``.

    Each kernel is truncated to the range where it can affect the twelfth digit of the smallest
    reported density. The bandwidth shrinks as the data grow, so on large inputs that range covers
    only a few grid points.
    """
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = (F.col("stop") - start) / (points - 1)
    radius = bandwidth * F.sqrt(
        -2 * F.log(F.least(bandwidth, F.lit(1.0)) * MIN_DENSITY**2)
    )
    first_point = F.greatest(F.floor((value - radius - start) / step), F.lit(0)).cast(
        "int"
    )
    last_point = F.least(
        F.ceil((value + radius - start) / step), F.lit(points - 1)
    ).cast("int")
    grid_value = start + step * F.col("point_no")
    distance = (grid_value - value) / bandwidth
    kernel_sums = (
        centres.withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy(*by, *_CURVE_COLUMNS, "point_no")
        .agg(F.sum(F.col("n") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = F.col("mass") / (F.col("size") * bandwidth * math.sqrt(math.tau))
    return fill_gaps(kernel_sums, by, "point_no", ["mass"], 0, points - 1).select(
        *by,
        "point_no",
        F.col("size").alias("n"),
        grid_value.alias("grid_value"),
        F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def kernel_density(
    values: DataFrame, by: Sequence[str], points: int = 100
) -> DataFrame:
    """Compute the exact KDE of the finite ``value`` column in two passes, shuffling no raw rows."""
    return _sum_kernels(
        _with_curve_params(values, by).withColumn("n", F.lit(1)), by, points
    )


def weighted_kernel_density(
    values: DataFrame, by: Sequence[str], points: int = 100
) -> DataFrame:
    """Compute the exact KDE of ``value`` with frequency weights ``n``, which takes three passes."""
    n = F.col("n")
    offset = F.col("value") - F.col("mean")
    means = values.groupBy(*by).agg(
        (F.sum(n * F.col("value")) / F.sum(n)).alias("mean")
    )
    stddev = F.sqrt(F.try_divide(F.sum(n * offset * offset), F.sum(n) - 1))
    params = _curve_params(F.sum(n), stddev, F.min("value"), F.max("value"))
    params_df = join_summary(values, means, by).groupBy(*by).agg(*params)
    return _sum_kernels(
        join_summary(values, params_df.filter("bandwidth > 0"), by), by, points
    )


def binned_kernel_density(
    values: DataFrame,
    by: Sequence[str],
    points: int = 100,
    bins_per_bandwidth: int = 32,
) -> DataFrame:
    """Approximate the KDE with one kernel at the mean of each narrow bin instead of one per row.

    The error is quadratic in the bin width and is about 0.01% of the peak density by default.
    """
    scaled_value = (F.col("value") - F.col("start")) / F.col("bandwidth")
    centres = (
        _with_curve_params(values, by)
        .groupBy(
            *by,
            *_CURVE_COLUMNS,
            F.floor(scaled_value * bins_per_bandwidth).alias("bin"),
        )
        .agg(F.avg("value").alias("value"), F.count("*").alias("n"))
    )
    return _sum_kernels(centres, by, points)


def kernel_density_of_counts(
    counts: DataFrame, by: Sequence[str], points: int = 100
) -> DataFrame:
    """Compute the exact KDE from the value counts of a low-cardinality column, such as hours."""
    window = Window.partitionBy(*by)
    value = F.col("value").cast("double")
    n = F.col("n")
    size = F.sum(n).over(window)
    centred = counts.withColumn("offset", value - F.sum(n * value).over(window) / size)
    stddev = F.sqrt(F.try_divide(F.sum(n * F.pow("offset", 2)).over(window), size - 1))
    params = _curve_params(
        size, stddev, F.min(value).over(window), F.max(value).over(window)
    )
    return _sum_kernels(
        centred.select("*", *params).filter(F.col("bandwidth") > 0), by, points
    )
