"""Index duplicate rows so that each gets an independent random draw."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.runtime import get_shuffle_partitions

COPIES_PER_CHUNK = 65_536


def replicate_rows(
    counts: DataFrame, partition_by: Sequence[str], chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``n`` times, replacing ``n`` with a zero-based ``copy`` index.

    Counting and then exploding is equivalent to ``row_number`` over duplicate rows, but avoids
    skew: the copies of a very frequent row are generated in chunks across many tasks.
    """
    start, last = F.col("_first"), F.col("n") - 1
    chunks = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last, F.lit(chunk_size)))
    )
    # An explicit partition count stops AQE from coalescing the small partitions before the explode.
    shuffled = chunks.repartition(
        get_shuffle_partitions(counts.sparkSession), *partition_by, start
    )
    copy_indices = F.sequence(start, F.least(start + (chunk_size - 1), last))
    return shuffled.withColumn("copy", F.explode(copy_indices)).drop("n", "_first")
