"""Data quality checks for raw and prepared data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import MINUTES_PER_DAY, parse_minute_of_day
from mailclock.operators.columns import paired_slots
from mailclock.operators.reshape import parse_clock_columns
from mailclock.operators.summaries import total
from mailclock.runtime import create_local_df
from mailclock.schema import TEST, TRAIN


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and count of missing (null or NaN) values."""

    def count_present(name: str, data_type: str) -> str:
        value = (
            f"nanvl(`{name}`, NULL)"
            if data_type in ("float", "double")
            else f"`{name}`"
        )
        return f"count({value})"

    counts_sql = ", ".join(count_present(*column) for column in df.dtypes)
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    position = F.col("position")
    n_missing = F.col("n_rows") - F.col("n_present")
    return (
        df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS present")
        .select("n_rows", F.posexplode("present").alias("position", "n_present"))
        .select(
            names[position].alias("column_name"),
            types[position].alias("data_type"),
            "n_rows",
            "n_present",
            n_missing.alias("n_missing"),
            (n_missing > 0).alias("has_missing"),
        )
    )


def range_counts(value: Column, lo: int = 0, hi: int = MINUTES_PER_DAY) -> list[Column]:
    """Build the ``n_below``, ``n_inside`` and ``n_above`` aggregates for the range ``[lo, hi)``."""
    return [
        F.count_if(value < lo).alias("n_below"),
        F.count_if((value >= lo) & (value < hi)).alias("n_inside"),
        F.count_if(value >= hi).alias("n_above"),
    ]


def audit_clocks(history_df: DataFrame) -> DataFrame:
    """Count each time column's values that are null, unparseable, or before, in or after the day."""
    names, kinds, slots = zip(*parse_clock_columns(history_df.columns))
    raw_time, minute = F.col("clock"), F.col("minute")
    counts_df = (
        history_df.selectExpr(
            f"posexplode(array({', '.join(names)})) AS (position, clock)"
        )
        .withColumn("minute", parse_minute_of_day(raw_time))
        .groupBy("position")
        .agg(
            F.count_if(raw_time.isNull()).alias("n_null"),
            (F.count(raw_time) - F.count(minute)).alias("n_unreadable"),
            *range_counts(minute),
        )
    )
    columns_df = create_local_df(
        history_df.sparkSession,
        position=range(len(names)),
        kind=kinds,
        slot=pa.array(slots, "int32"),
    )
    return (
        columns_df.join(F.broadcast(counts_df), "position", "left")
        .drop("position")
        .fillna(0)
    )


def audit_slots(history_df: DataFrame) -> DataFrame:
    """Return customers whose non-null slots are not exactly the first ``m``, and the first error."""

    def non_null_bitmask(columns: Sequence[str]) -> Column:
        """Build a bitmask of the non-null slots, with the first slot in the lowest bit."""
        bits = (f"if({name} IS NULL, 0L, {1 << i}L)" for i, name in enumerate(columns))
        return F.expr(" | ".join(bits))

    slots, sent_columns, open_columns = zip(*paired_slots(history_df.columns))
    m = F.col("m")
    send_mask = F.col("sends")
    open_mask = F.col("opens")
    expected_mask = F.expr("shiftleft(1L, m) - 1")
    problem = (
        F.when(m.isNull() | ~m.between(1, len(slots)), "bad_m")
        .when(F.greatest(send_mask, open_mask) > expected_mask, "beyond_m")
        .when(send_mask != expected_mask, "missing_send")
        .when(open_mask != expected_mask, "missing_open")
    )
    mask_cols = {
        "sends": non_null_bitmask(sent_columns),
        "opens": non_null_bitmask(open_columns),
    }
    return (
        history_df.withColumns(mask_cols)
        .select(
            "customer_id",
            problem.alias("problem"),
            "m",
            F.bit_count(send_mask).alias("n_sends"),
            F.bit_count(open_mask).alias("n_opens"),
            F.bit_count(send_mask.bitwiseAND(open_mask)).alias("n_pairs"),
        )
        .filter(F.col("problem").isNotNull())
    )


def split_overlap(df: DataFrame) -> DataFrame:
    """Return one row counting customers per split, customers in both, and leaked test rows."""
    customers_df = df.groupBy("customer_id").agg(
        F.count_if(F.col("split") == TRAIN).alias("train_rows"),
        F.count_if(F.col("split") == TEST).alias("test_rows"),
    )
    in_train = F.col("train_rows") > 0
    in_test = F.col("test_rows") > 0
    return customers_df.agg(
        F.count_if(in_train).alias("train_customers"),
        F.count_if(in_test).alias("test_customers"),
        F.count_if(in_train & in_test).alias("shared_customers"),
        total(F.when(in_train, F.col("test_rows"))).alias("leaked_test_rows"),
        total("train_rows").alias("train_rows"),
        total("test_rows").alias("test_rows"),
    ).withColumn("has_leak", F.col("shared_customers") > 0)
