"""Column expressions for validating and encoding customer features."""

from __future__ import annotations

import operator
import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The categories of x3 in which fast responders are common.
FAST_LEVELS = (0, 3)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    value = F.col(value) if isinstance(value, str) else value
    return value.between(-sys.float_info.max, sys.float_info.max)


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all columns are finite. Never true if any of them is null."""
    return reduce(operator.and_, map(is_finite, columns))


def category_indicator(category: Column, levels: Sequence[int] = FAST_LEVELS) -> Column:
    """Return 1 if the category is in ``levels``, otherwise 0."""
    return F.when(category.isin(*levels), 1).otherwise(0)


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index for a short list of edges.

    Bins are right-closed: a value on an edge belongs to the lower bin.
    """
    return sum(((value > edge).cast("int") for edge in edges), F.lit(0))


def cross_segment(high_bit: Column, low_bit: Column) -> Column:
    """Combine two binary columns into a segment id from 0 to 3."""
    return high_bit * 2 + low_bit
