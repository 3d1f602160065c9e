"""Random orderings and exact-size samples and splits, independent of partitioning and row order.

Uses bottom-k sampling: each key gets a deterministic random draw, and a sample of size ``k`` is the
``k`` smallest draws. Only the k-th smallest has to be found. Membership is then a comparison with
that threshold, so the table is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.draws import SEED, seeded_hash, uniform
from mailclock.operators.ordering import with_row_id
from mailclock.operators.quantiles import select_ranks
from mailclock.schema import TEST, TRAIN

TRAIN_FRACTION = 0.7


def bottom_k_condition(
    df: DataFrame, draw: Column, keys: Sequence[str], size: Callable[[int], int]
) -> Column:
    """Build a predicate matching the ``size(n)`` of ``n`` rows with the smallest ``draw``.

    ``keys`` break ties between equal draws and must uniquely identify a row.
    """
    n, intervals = select_ranks(df, draw, lambda n: [min(size(n), n) - 1])
    if not intervals:
        return F.lit(False)
    [cutoff] = intervals.values()
    n_ties_needed = min(size(n), n) - cutoff.below
    if n_ties_needed == cutoff.size:
        return draw <= cutoff.lo
    [cutoff_key] = (
        df.filter(draw == cutoff.lo)
        .select(*keys)
        .orderBy(*keys)
        .limit(n_ties_needed)
        .tail(1)
    )
    key_bound = F.struct([F.lit(cutoff_key[key]).alias(key) for key in keys])
    return (draw < cutoff.lo) | ((draw == cutoff.lo) & (F.struct(*keys) <= key_bound))


def sample_n(df: DataFrame, keys: Sequence[str], n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    return df.filter(
        bottom_k_condition(df, uniform("sample", *keys, seed=seed), keys, lambda _: n)
    )


def sample_fraction(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Sample an exact fraction of the rows without replacement, rounding the size half to even."""
    exact_fraction = Fraction(str(fraction))
    draw = uniform("sample", *keys, seed=seed)
    return df.filter(
        bottom_k_condition(df, draw, keys, lambda n: round(exact_fraction * n))
    )


def train_size(n_customers: int, train_share: float = TRAIN_FRACTION) -> int:
    """Return the number of customers in the training split, rounded down."""
    return math.floor(Fraction(str(train_share)) * n_customers)


def assign_split(
    customers: DataFrame,
    key: str = "customer_id",
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> Column:
    """Assign exactly ``floor(train_share * n)`` customers to train and the rest to test.

    ``customers`` must have one row per customer. The returned expression depends only on ``key``,
    so it can also split their emails without a join, and no customer appears in both splits.
    """
    draw = uniform("split", key, seed=seed)
    in_train = bottom_k_condition(
        customers, draw, [key], lambda n: train_size(n, train_share)
    )
    return F.when(in_train, TRAIN).otherwise(TEST)


def with_split(
    customers: DataFrame,
    key: str = "customer_id",
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column using :func:`assign_split`."""
    return customers.withColumn(
        "split", assign_split(customers, key, train_share, seed)
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training split, the only rows to be used for analysis and model fitting."""
    return df.filter(F.col("split") == TRAIN)


def filter_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == TEST)


def with_shuffle_rank(
    df: DataFrame, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``shuffle_rank``, a random permutation of 1..n."""
    return with_row_id(
        df, [seeded_hash("shuffle", *keys, seed=seed), *keys], "shuffle_rank"
    )
