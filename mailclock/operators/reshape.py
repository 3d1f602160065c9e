"""Shuffle-free reshaping between the wide history (one row per customer) and long tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.features import is_finite
from mailclock.operators.columns import (
    paired_slots,
    prefix_columns,
    select_matching,
    slot_columns,
)
from mailclock.schema import FEATURES

CLOCK_KINDS = {"sent": "ts", "open": "to"}


def parse_clock_columns(columns: Sequence[str]) -> list[tuple[str, str, int]]:
    """Return ``(column name, kind, slot)`` for each clock column in ``columns``."""
    return [
        (name, kind, slot)
        for kind, prefix in CLOCK_KINDS.items()
        for slot, name in slot_columns(columns, prefix).items()
    ]


def melt_clocks(
    wide_df: DataFrame, id_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Unpivot the clock columns to ``column_name, kind, slot, clock`` rows, keeping nulls."""
    stack_args = [
        f"'{name}', '{kind}', {slot}, {name}"
        for name, kind, slot in parse_clock_columns(wide_df.columns)
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, kind, slot, clock)"
    return wide_df.selectExpr(*id_cols, stack_expr)


def with_clock_arrays(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    sent_prefix: str = "ts",
    open_prefix: str = "to",
) -> DataFrame:
    """Combine the slot columns into the parallel arrays ``slots``, ``sends`` and ``opens``."""
    slots, sent_cols, open_cols = zip(
        *paired_slots(wide_df.columns, sent_prefix, open_prefix)
    )
    return wide_df.selectExpr(
        *id_cols,
        f"array({', '.join(map(str, slots))}) AS slots",
        f"array({', '.join(sent_cols)}) AS sends",
        f"array({', '.join(open_cols)}) AS opens",
    )


def unpivot_pairs(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    sent_prefix: str = "ts",
    open_prefix: str = "to",
) -> DataFrame:
    """Unpivot to one row per slot where both clocks are non-null.

    Output columns: ``id_cols``, followed by ``slot, sent_clock, open_clock``.
    """
    # Use posexplode_outer so Spark does not build the array a second time to check if it is empty.
    return (
        with_clock_arrays(wide_df, id_cols, sent_prefix, open_prefix)
        .selectExpr(
            *id_cols, "slots", "sends", "posexplode_outer(opens) AS (place, open_clock)"
        )
        .selectExpr(
            *id_cols, "slots[place] AS slot", "sends[place] AS sent_clock", "open_clock"
        )
        .filter("sent_clock IS NOT NULL AND open_clock IS NOT NULL")
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``variable_col`` and ``value``, keeping only finite values."""
    values = [F.col(column).cast("double").alias(column) for column in columns]
    return df.unpivot(list(keep), values, variable_col, "value").filter(
        is_finite("value")
    )


def build_feature_table(history: DataFrame) -> DataFrame:
    """Select each customer's features, prefixing non-key columns with ``client_``."""
    return prefix_columns(history.select("customer_id", *FEATURES), "client_", FEATURES)


def build_activity_table(history: DataFrame) -> DataFrame:
    """Select each customer's send and open activity, prefixing non-key columns with ``email_``."""
    activity = select_matching(history, r"^x[0-9]$", invert=True)
    return prefix_columns(activity, "email_", activity.drop("customer_id").columns)
