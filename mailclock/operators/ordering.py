"""Distributed row numbering and running totals for tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.runtime import checkpointed, create_local_df
from mailclock.sources.scratch import ScratchDir

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def with_row_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_no",
    start: int = 1,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, which should be a unique sort key.

    A global window would run in a single task. Instead, each range partition is sorted and counted
    by its own task, and only the partition sizes are summed on the driver. ``keep`` materializes
    the sorted rows, from which the result is read.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range bounds are sampled, so materialize to count and number over the same partitioning.
    indexed_df = keep(sorted_df.withColumn("_place", F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_place", _ROW_BITS))

    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    first_ids = accumulate(partition_sizes.values(), initial=start)
    offsets = create_local_df(
        df.sparkSession,
        _range=pa.array(partition_sizes, pa.int64()),
        _shift=pa.array(
            [i - (p << _ROW_BITS) for p, i in zip(partition_sizes, first_ids)],
            pa.int64(),
        ),
    )
    row_id = F.col("_place") + F.col("_shift")
    return indexed_df.join(F.broadcast(offsets), "_range").select(
        row_id.alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    scratch: ScratchDir,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of ``weight`` within each group, excluding the current row.

    Intended for a small number of large groups. Rows are range-partitioned by group and
    ``order_by``, which must be a unique sort key. Each partition is summed by its own task, and
    only the partition totals are combined.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialize to give the totals and rows the same partitioning.
    partitioned_df = scratch.store(partitioned_df)

    def sum_preceding(
        value: Column, group_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    range_key = [*by, "_range"]
    totals = partitioned_df.groupBy(*range_key).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        *range_key, sum_preceding(F.col("_total"), by, ["_range"]).alias("_offset")
    )
    local_sums = partitioned_df.withColumn(
        output_col, sum_preceding(weight, range_key, order_by)
    )
    # Safe to broadcast: the offsets have at most (number of partitions + number of groups) rows.
    joined_df = local_sums.join(F.broadcast(offsets), range_key)
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_range", "_offset"
    )
