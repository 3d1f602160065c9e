"""Maintain a persisted send schedule by upserting batches of plan revisions."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.clock import send_minute
from mailclock.operators.schedules import (
    PLAN_KEY,
    drop_withdrawn_plans,
    get_latest_revisions,
)
from mailclock.schema import TABLE_SCHEMAS
from mailclock.sources.keyed_table import KeyedTable


class SendSchedule:
    """Table of each plan's latest revision. Batches may be replayed, overlap or arrive out of order.

    Withdrawn plans are kept as tombstones, so that a late-arriving older revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(
            spark, f"{base_dir}/schedule", TABLE_SCHEMAS["send_plans"], PLAN_KEY
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the revisions in ``batch`` that are newer than the stored ones."""
        revision = F.struct("planned_at", "plan_id")
        existing = self.table.read(wanted=batch.select(PLAN_KEY))
        updates = (
            get_latest_revisions(batch)
            .join(
                existing.select(*PLAN_KEY, revision.alias("stored")), PLAN_KEY, "left"
            )
            .filter(F.col("stored").isNull() | (revision > F.col("stored")))
        )
        self.table.upsert(updates, self.table.next_version())

    def current(self) -> DataFrame:
        """Return the active plans and their send minutes as of the last committed batch."""
        minute = send_minute(F.col("prediction")).alias("send_minute")
        return drop_withdrawn_plans(self.table.read()).select(
            *PLAN_KEY, "plan_id", "prediction", minute
        )


def split_revisions_into_batches(
    revisions: DataFrame, n_batches: int = 3
) -> list[DataFrame]:
    """Split a backlog of revisions into batches by contiguous ``plan_id`` range."""
    min_id, max_id = revisions.agg(F.min("plan_id"), F.max("plan_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)
    ]
    id_ranges = [
        (start, stop - 1) for start, stop in pairwise(boundaries) if start < stop
    ]
    return [
        revisions.filter(F.col("plan_id").between(*id_range)) for id_range in id_ranges
    ]
