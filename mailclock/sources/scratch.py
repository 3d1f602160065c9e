"""Intermediate tables materialized to shared storage, so that they survive executor loss.

Unlike a checkpoint, a materialized table is compressed, supports column pruning, and gives the
query planner accurate size statistics.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from mailclock.runtime import resolve_output_dir
from mailclock.sources.files import resolve_hadoop_path


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new table in shared storage, without automatic cleanup."""
    return _materialize(df, resolve_output_dir(df.sparkSession))


class ScratchDir:
    """A temporary directory for intermediate tables, deleted when its ``with`` block exits.

    Use :func:`stored` instead for results that must remain readable after the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = resolve_output_dir(spark)
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the scratch directory and read it back."""
        return _materialize(df, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)
