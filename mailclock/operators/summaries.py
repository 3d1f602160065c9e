"""Count and ratio aggregations shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import EVENING, MORNING, NIGHT, hour_to_day_part


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_count(weight: str | None) -> Column:
    """Count rows, weighted by the ``weight`` column if one is given."""
    return F.sum(weight) if weight else F.count("*")


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count each non-null value per group, returning the columns ``by, value, n``."""
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.groupBy(*by, F.col(column).alias("value")).agg(
        weighted_count(weight).alias("n")
    )


def block_count_aggs(day_part: Column) -> list[Column]:
    """Return the aggregate expressions ``n_night``, ``n_morning`` and ``n_evening``."""
    aliases = {NIGHT: "n_night", MORNING: "n_morning", EVENING: "n_evening"}
    return [F.count_if(day_part == code).alias(name) for code, name in aliases.items()]


def with_morning_share(counts: DataFrame) -> DataFrame:
    """Add ``morning_share``, the morning fraction of daytime opens (null if there are none)."""
    share = F.try_divide("n_morning", F.col("n_morning") + F.col("n_evening"))
    return counts.withColumn("morning_share", share)


def block_shares(emails: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count opens per day part and add the morning share of daytime opens."""
    return with_morning_share(
        emails.groupBy(*by).agg(*block_count_aggs(F.col("open_block")))
    )


def rank_open_hours(emails: DataFrame) -> DataFrame:
    """Count emails and customers per open hour and rank hours by descending email count."""
    customer_counts = emails.groupBy("open_hour", "customer_id").count()
    hourly_counts = customer_counts.groupBy("open_hour").agg(
        F.sum("count").alias("n_emails"), F.count("*").alias("n_customers")
    )
    # Hours are parsed from two characters, so this unpartitioned window has at most 109 rows.
    rank_window = Window.orderBy(F.desc("n_emails"), "open_hour")
    return hourly_counts.withColumn("frequency_rank", F.row_number().over(rank_window))


def approx_reach(opens: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count rows and estimate distinct customers per open hour and per day part.

    A single scan builds one HyperLogLog sketch per hour, and these are merged for the day parts.
    The standard error is about ``1 / sqrt(2 ** log2_registers)``.
    """
    hourly_sketches = opens.groupBy("open_hour").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("customer_id", log2_registers).alias("customers"),
    )
    hour = F.col("open_hour")
    periods = [hour.alias("hour"), hour_to_day_part(hour).alias("block")]
    return (
        hourly_sketches.unpivot(
            ["n_rows", "customers"], periods, "period_kind", "period_no"
        )
        .groupBy("period_kind", "period_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def fill_gaps(
    summary: DataFrame,
    by: Sequence[str],
    index: str,
    measures: Sequence[str],
    first: Column | int | None = None,
    last: Column | int | None = None,
) -> DataFrame:
    """Add a row for each missing integer ``index`` in each group, zero-filling ``measures``.

    The range runs from ``first`` to ``last``, which default to the group's minimum and maximum
    index. All other columns must be constant within a group. Intended for aggregates with a
    bounded number of rows per group, such as histogram bins or minutes of the day.
    """
    index_col = F.col(index)
    window = Window.partitionBy(*by).orderBy(index)
    start = F.coalesce(F.lag(index_col).over(window) + 1, F.lit(first), index_col)
    stop = F.coalesce(F.when(F.lead(index_col).over(window).isNull(), last), index_col)
    spans = summary.withColumn("_span", F.sequence(start, stop))
    filled_index = F.col("_filled")
    filled_measures = {
        name: F.when(filled_index == index_col, F.col(name)).otherwise(0)
        for name in measures
    }
    return (
        spans.withColumn("_filled", F.explode("_span"))
        .withColumns({**filled_measures, index: filled_index})
        .drop("_span", "_filled")
    )
