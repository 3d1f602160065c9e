"""Skew-tolerant joins that salt hot keys and broadcast only data of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.runtime import checkpointed, sketch_merge_group

# A hot key has at least MIN_HOT_ROWS rows and 0.1% of all rows, so there are at most 1,000 of them.
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000

# Number of salt buckets per hot key.
SALTS = 1024

# Summaries with up to this many rows are broadcast.
MAX_BROADCAST_ROWS = 100_000

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
KEY_FILTER_WORDS = 1 << 20


def find_hot_keys(df: DataFrame, key: Column | str) -> list[Any]:
    """Return the skewed keys, which have too many rows for a single task.

    One pass over the key column builds a frequent-items sketch per task. Sketches are merged in
    groups of bounded size, and their counts are then summed by key. The result affects only how a
    join is partitioned, never its output.
    """
    keys_df = (
        df.select(F.col(key) if isinstance(key, str) else key).toDF("key").dropna()
    )
    top_k = (
        keys_df.withColumn("group", sketch_merge_group())
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS}) AS top"),
            F.expr("count(*) AS count"),
        )
    )
    # A null sentinel item carries the total row count.
    items = top_k.selectExpr("inline(concat(top, array(struct(NULL AS item, count))))")
    totals = items.groupBy("item").agg(F.sum("count").alias("count"))
    counts = dict(totals.orderBy(F.desc("count"), "item").take(MAX_HOT_KEYS + 1))
    threshold = max(MIN_HOT_ROWS, counts.pop(None, 0) / MAX_HOT_KEYS)
    return [value for value, count in counts.items() if count >= threshold]


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    salt_by: Column | str,
    how: str,
) -> DataFrame:
    """Join on ``keys`` plus a salt, which is 0 unless ``is_hot`` is true."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied dimension rows.")
    salt = F.when(is_hot, F.pmod(F.hash(salt_by), F.lit(SALTS))).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))
    salted_dim = dimension.withColumn("_salt", F.explode(all_salts))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_dim, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    hot: Sequence[Any],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has few rows per key but may have any number of keys.

    Rows with a ``hot`` key are salted with a hash of ``salt_by``, and only the dimension rows for
    those keys are replicated across the salt buckets.
    """
    if not hot:
        return rows.join(dimension, key, how)
    return _salted_join(rows, dimension, [key], F.col(key).isin(*hot), salt_by, how)


def join_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` with one row per group, optimized for few groups.

    A summary of up to ``MAX_BROADCAST_ROWS`` rows is broadcast, which avoids shuffling ``rows``.
    Otherwise, the rows of skewed groups are salted by their input partition ID.
    """
    collected = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if collected.num_rows <= MAX_BROADCAST_ROWS:
        return rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(collected)), list(by), how
        )
    key_hash = F.xxhash64(*by)
    is_hot = key_hash.isin(find_hot_keys(rows, key_hash))
    return _salted_join(
        rows, checkpointed(summary), by, is_hot, F.spark_partition_id(), how
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows that match ``keys`` on its columns, plus all rows of any false-positive keys.

    The keys are hashed into a fixed-size, single-hash Bloom filter, which is broadcast so ``rows``
    are filtered without a shuffle. With ten million keys, the false-positive rate is about 1 in 7.
    """
    key_hash = F.xxhash64(*keys.columns)
    word = F.pmod(key_hash, F.lit(KEY_FILTER_WORDS))
    bit = F.shiftrightunsigned(key_hash, 58)
    by_word = keys.select(word.alias("_word"), bit.cast("int").alias("_bit")).groupBy(
        "_word"
    )
    bitmap = by_word.agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    is_bit_set = (F.col("_word") == word) & (F.bit_get("_bits", bit.cast("int")) == 1)
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")
