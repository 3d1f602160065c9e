"""Incremental aggregation of the open log that counts redelivered entries exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.operators.logs import OPEN_ENTRY_KEY
from mailclock.sources.keyed_table import KeyedTable

_ENTRY_SCHEMA = (
    "customer_id BIGINT, slot BIGINT, open_clock STRING, logged_at TIMESTAMP"
)
_LOG_WEEK = "unix_seconds(logged_at) DIV (7 * 24 * 3600)"


class IncrementalOpenAggregator:
    """Maintain ``table`` as ``aggregate_fn`` of all distinct entries. Aggregates must be additive.

    Each batch first writes its new entries to a deduplication ledger and then adds them to the
    totals, under the same version. Both tables are read as of the preceding version, so a batch
    that fails at any point can safely be retried.
    """

    def __init__(
        self, table: KeyedTable, aggregate_fn: Callable[[DataFrame], DataFrame]
    ):
        self.table = table
        self.summarise = aggregate_fn
        self.ledger = KeyedTable(
            table.spark,
            f"{table.path}-ledger",
            _ENTRY_SCHEMA,
            OPEN_ENTRY_KEY,
            max_changes=1024,
            insert_only=True,
            partition=F.expr(_LOG_WEEK),
        )

    def add(self, batch: DataFrame, version: int, note: str = "") -> None:
        """Add the entries of ``batch`` to the totals, skipping any counted in an earlier version."""
        self.ledger.upsert(self._unseen(batch, version), version)
        increments = self.summarise(self.ledger.written(version))
        self.table.upsert(self.table.plus(increments, version), version, note=note)

    def _unseen(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the distinct entries of ``batch`` not yet in the ledger, using a single shuffle."""
        seen_entries = self.ledger.read(
            before=version, wanted=batch.select(OPEN_ENTRY_KEY)
        )
        return (
            batch.select(*OPEN_ENTRY_KEY, F.lit(False).alias("seen"))
            .union(seen_entries.select(*OPEN_ENTRY_KEY, F.lit(True)))
            .groupBy(OPEN_ENTRY_KEY)
            .agg(F.bool_or("seen").alias("seen"))
            .filter("NOT seen")
        )
