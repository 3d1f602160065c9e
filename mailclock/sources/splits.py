"""Read and write the prepared train and test splits used for modelling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.runtime import run_concurrently
from mailclock.schema import PREPARED_COLUMNS, PREPARED_TYPES, SPLITS, TEST, TRAIN
from mailclock.sources.files import list_committed_dirs, writer_with_success_marker

# Fail fast on a malformed line or a header that does not match the declared schema.
_FORMAT_OPTIONS = {
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}
}


def write_prepared(
    df: DataFrame, output_dir: str, fmt: str = "csv", splits: Sequence[str] = SPLITS
) -> None:
    """Overwrite ``<output_dir>/<split>`` with the matching rows for each of ``splits``."""

    def write_split(split: str) -> None:
        split_df = df.filter(F.col("split") == split).drop("split")
        writer = writer_with_success_marker(split_df).options(
            **_FORMAT_OPTIONS.get(fmt, {})
        )
        writer.save(f"{output_dir}/{split}", fmt, "overwrite")

    run_concurrently(
        df.sparkSession, *(partial(write_split, split) for split in splits)
    )


def read_prepared(
    spark: SparkSession,
    directory: str,
    fmt: str = "csv",
    columns: Sequence[str] = PREPARED_COLUMNS,
) -> DataFrame:
    """Read both splits with the declared schema and union them, adding a ``split`` column."""
    schema = ", ".join(f"{name} {PREPARED_TYPES[name]}" for name in columns)

    def read_split(split: str) -> DataFrame:
        df = spark.read.load(
            f"{directory}/{split}", fmt, schema, **_FORMAT_OPTIONS.get(fmt, {})
        )
        return df.select(F.lit(split).alias("split"), "*")

    return read_split(TRAIN).union(read_split(TEST))


def find_incomplete_splits(spark: SparkSession, directory: str) -> list[str]:
    """Return the splits whose table is missing or only partially written."""
    return [
        split
        for split in SPLITS
        if not list_committed_dirs(spark, f"{directory}/{split}")
    ]
