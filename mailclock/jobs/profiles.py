"""Per-customer open profiles, updated incrementally from batches of the open log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.clock import utc_date
from mailclock.jobs.open_totals import IncrementalOpenAggregator
from mailclock.operators.emails import drop_invalid_opens
from mailclock.operators.logs import OPEN_ENTRY_KEY, parse_open_log
from mailclock.operators.summaries import block_count_aggs, with_morning_share
from mailclock.sources.keyed_table import KeyedTable

_TOTALS_SCHEMA = "customer_id BIGINT, n_night BIGINT, n_morning BIGINT, n_evening BIGINT, minute_sum BIGINT"


def _aggregate_by_customer(entries: DataFrame) -> DataFrame:
    by_customer = drop_invalid_opens(parse_open_log(entries)).groupBy("customer_id")
    minute_sum = F.sum("open_minute").alias("minute_sum")
    return by_customer.agg(*block_count_aggs(F.col("open_block")), minute_sum)


class OpenProfiles:
    """Persisted table of each customer's open counts per day part and mean open minute."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(
            spark, f"{base_dir}/profiles", _TOTALS_SCHEMA, ["customer_id"]
        )
        self.totals = IncrementalOpenAggregator(self.table, _aggregate_by_customer)

    def merge(self, batch: DataFrame, batch_id: str = "") -> None:
        """Merge a batch of the open log. Batches may be replayed, overlap or arrive out of order."""
        self.totals.add(batch, self.table.next_version(), batch_id)

    def catch_up(self, opens: DataFrame) -> None:
        """Merge the monthly batches that have not been committed yet, oldest first."""
        committed_batch_ids = set(self.table.versions().values())
        for batch_id, batch in split_into_monthly_batches(opens).items():
            if batch_id not in committed_batch_ids:
                self.merge(batch, batch_id)

    def current(self) -> DataFrame:
        """Return the profiles as of the last committed batch."""
        n_opens = F.col("n_night") + F.col("n_morning") + F.col("n_evening")
        profiles = self.table.read().withColumn(
            "mean_open_minute", F.col("minute_sum") / n_opens
        )
        return with_morning_share(profiles.drop("minute_sum"))


def split_into_monthly_batches(opens: DataFrame) -> dict[str, DataFrame]:
    """Split the log into batches by UTC month of ``received_at``, oldest first.

    Each batch id combines the month with an order-independent checksum of its entries, so a
    delivery with different entries for the same month is treated as a new batch.
    """
    received_at = F.col("received_at")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    entry_hash = F.xxhash64(
        *OPEN_ENTRY_KEY, *(F.isnull(name) for name in OPEN_ENTRY_KEY)
    )
    checksum = F.pmod(
        F.sum(entry_hash.cast("decimal(38, 0)")), F.lit(2**63 - 1)
    ).cast("long")
    monthly_stats = opens.groupBy(F.trunc(utc_date(received_at), "month")).agg(
        checksum, F.unix_micros(F.min(received_at)), F.unix_micros(F.max(received_at))
    )
    return {
        f"{month:%Y-%m}-{checksum:016x}": opens.filter(
            received_at.between(
                F.timestamp_micros(F.lit(min_micros)),
                F.timestamp_micros(F.lit(max_micros)),
            )
        )
        for month, checksum, min_micros, max_micros in sorted(monthly_stats.collect())
    }
