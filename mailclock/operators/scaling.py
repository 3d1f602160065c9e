"""Standardization of continuous features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.features import is_finite


def standardize(df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
    """Add each column's z-score under its output name, using the population standard deviation.

    Non-finite values map to null and are excluded from the statistics. A constant column maps to 0.
    """
    finite_values = {
        column: F.when(is_finite(column), F.col(column)) for column in output_names
    }
    statistics = df.select(
        [
            F.struct(
                F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value)
            ).alias(column)
            for column, value in finite_values.items()
        ]
    ).first()

    def z_score(column: str) -> Column:
        mean, stddev, has_variance = statistics[column]
        if has_variance and stddev:
            return (finite_values[column] - mean) / stddev
        return F.when(is_finite(column), 0.0)

    return df.withColumns(
        {name: z_score(column) for column, name in output_names.items()}
    )
