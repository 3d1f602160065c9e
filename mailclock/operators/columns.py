"""Helpers to select and rename columns by name, and to block predicate pushdown on a column."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SlotPair(NamedTuple):
    """The names of the send-time and open-time columns of one e-mail slot."""

    slot: int
    sent: str
    opened: str


def slot_of(name: str) -> int:
    """Parse the slot number from a column name's numeric suffix, e.g. 12 for ``ts12``."""
    suffix = re.search(r"[0-9]+$", name)
    if suffix is None:
        raise ValueError(f"Column {name!r} has no slot number.")
    return int(suffix.group())


def slot_columns(columns: Iterable[str], prefix: str) -> dict[int, str]:
    """Map slot numbers to the columns named ``<prefix><number>``, in ascending slot order."""
    matches = [
        name for name in columns if re.fullmatch(rf"{re.escape(prefix)}[0-9]+", name)
    ]
    by_slot = {slot_of(name): name for name in sorted(matches, key=slot_of)}
    if len(by_slot) < len(matches):
        raise ValueError(
            f"Several {prefix} columns have the same slot number: {matches}"
        )
    return by_slot


def paired_slots(
    columns: Sequence[str], sent: str = "ts", opened: str = "to"
) -> list[SlotPair]:
    """Pair send and open columns by slot, regardless of their order, count or starting slot."""
    sent_cols = slot_columns(columns, sent)
    open_cols = slot_columns(columns, opened)
    if unpaired := sent_cols.keys() ^ open_cols.keys():
        raise ValueError(
            f"Slots {sorted(unpaired)} lack their {sent} or their {opened} column."
        )
    if not sent_cols:
        raise ValueError(f"There are no {sent} and {opened} columns.")
    return [SlotPair(slot, sent_cols[slot], open_cols[slot]) for slot in sent_cols]


def select_matching(df: DataFrame, pattern: str, invert: bool = False) -> DataFrame:
    """Select the columns whose name matches a regex, or the remaining columns if ``invert``."""
    return df.select(
        [name for name in df.columns if bool(re.search(pattern, name)) != invert]
    )


def prefix_columns(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Prepend ``prefix`` to the names of ``columns``."""
    return df.withColumnsRenamed({name: prefix + name for name in columns})


def pin_column(df: DataFrame, name: str) -> DataFrame:
    """Block predicate pushdown so later filters do not recompute the expensive column ``name``.

    Spark pushes a filter down by inlining the column's full expression, which with array functions
    rebuilds the array for every element. Filters on a generator's output cannot be pushed down, so
    exploding a single-element array acts as a barrier and leaves the rows unchanged.
    """
    return df.withColumn(name, F.explode(F.array(name)))
