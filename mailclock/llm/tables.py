"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.llm.columns import unique_column_name
from mailclock.operators.joins import MAX_BROADCAST_ROWS


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small config table as a query plan literal, which needs neither Arrow nor an RDD."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    ``df`` should be materialised and have narrow rows. Larger tables use a shuffle join, where
    adaptive query execution splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join ``df`` to ``lookup``, matching ``key`` to the lookup's first column (null-safe).

    The other lookup columns are added to ``df``, replacing any columns of the same name. They are
    null for unmatched rows.
    """
    struct_name = unique_column_name(df, "found")
    key_column, *value_columns = lookup.columns
    packed = lookup.select(F.struct(*lookup.columns).alias(struct_name))
    joined = df.join(packed, key.eqNullSafe(F.col(struct_name)[key_column]), "left")
    return joined.withColumns(
        {name: F.col(struct_name)[name] for name in value_columns}
    ).drop(struct_name)
