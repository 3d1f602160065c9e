"""Streaming jobs over the send and open logs, whose events may be late, duplicated or out of order.

Results do not depend on arrival order. Each micro-batch writes only the rows it changes, using its
batch ID as the table version, so replays are idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import (
    parse_hour,
    parse_minute_of_day,
    hour_to_day_part,
    utc_date,
    open_delay_minutes,
)
from mailclock.jobs.open_totals import IncrementalOpenAggregator
from mailclock.operators.labels import (
    BLOCK_COLUMNS,
    count_fast_opens,
    add_responder_label,
)
from mailclock.operators.logs import EMAIL_KEY, match_email_clocks
from mailclock.operators.schedules import (
    PLAN_KEY,
    get_current_plans,
    collect_open_minutes,
    compute_plan_residuals,
)
from mailclock.operators.summaries import block_count_aggs, with_morning_share
from mailclock.operators.waits import (
    WAIT_SUM_COLUMNS,
    compute_wait_sums,
    with_wait_metrics,
)
from mailclock.sources.keyed_table import KeyedTable
from mailclock.streaming.job import StreamJob, create_update_job

_DELAYS_SCHEMA = "customer_id BIGINT, slot BIGINT, sent_minute INT, open_minute INT, delay INT, open_block INT"
_LABELS_SCHEMA = (
    "customer_id BIGINT, n_emails BIGINT, n_fast BIGINT, n_fast_blocks INT, fast_responder INT,"
    " block_0 BIGINT, block_1 BIGINT, block_2 BIGINT"
)
_DAILY_COUNTS_SCHEMA = (
    "log_date DATE, n_unreadable BIGINT, n_negative BIGINT,"
    " n_night BIGINT, n_morning BIGINT, n_evening BIGINT"
)
_PLANS_SCHEMA = "policy STRING, customer_id BIGINT, prediction DOUBLE"
_RESIDUALS_SCHEMA = "policy STRING, customer_id BIGINT, residual DOUBLE"
_WAIT_METRICS_SCHEMA = (
    "policy STRING, n_customers BIGINT, mae DOUBLE, rmse DOUBLE,"
    " pct_under_60 DOUBLE, pct_under_120 DOUBLE, pct_over_480 DOUBLE,"
    " minutes DOUBLE, squares DOUBLE, under_60 BIGINT, under_120 BIGINT, over_480 BIGINT"
)


def _upsert_delays(table: KeyedTable, matched: DataFrame, batch_no: int) -> None:
    """Upsert delays of matched emails, deleting any whose earliest event now has an invalid time."""
    delays_df = matched.withColumns(
        {
            "sent_minute": parse_minute_of_day(F.col("sent_clock")),
            "open_minute": parse_minute_of_day(F.col("open_clock")),
            "open_hour": parse_hour(F.col("open_clock")),
        }
    ).withColumns(
        {
            "delay": open_delay_minutes(F.col("sent_minute"), F.col("open_minute")),
            "open_block": hour_to_day_part(F.col("open_hour")),
        }
    )
    table.upsert(
        delays_df, batch_no, remove=F.col("delay").isNull() | (F.col("open_hour") < 0)
    )


def delays_job(sends_df: DataFrame, opens_df: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that maintains the delay between each email's first send and first open.

    The state holds the earliest send and open events, so an open may arrive before its send, and a
    late event may replace one that arrived earlier.
    """
    delays_table = KeyedTable(
        sends_df.sparkSession, f"{output_dir}/delays", _DELAYS_SCHEMA, EMAIL_KEY
    )
    process_batch = partial(_upsert_delays, delays_table)
    return create_update_job(
        match_email_clocks(sends_df, opens_df),
        output_dir,
        "delays",
        process_batch,
        delays_table.read,
    )


def labels_job(sends_df: DataFrame, opens_df: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that maintains each customer's fast-responder label.

    State is keyed by email, so a hot customer key such as a shared mailbox causes no skew. Each
    micro-batch adds only the deltas from its own emails to a customer's stored counts.
    """
    spark = sends_df.sparkSession
    delays_table = KeyedTable(
        spark, f"{output_dir}/labels-delays", _DELAYS_SCHEMA, EMAIL_KEY
    )
    labels_table = KeyedTable(
        spark, f"{output_dir}/labels", _LABELS_SCHEMA, ["customer_id"]
    )

    def process_batch(matched: DataFrame, batch_no: int) -> None:
        _upsert_delays(delays_table, matched, batch_no)
        increments_df = count_fast_opens(
            delays_table.differences(batch_no), weight=F.col("sign")
        )
        labels_df = add_responder_label(labels_table.plus(increments_df, batch_no))
        labels_table.upsert(labels_df, batch_no, remove=F.col("n_emails") == 0)

    matched_df = match_email_clocks(sends_df, opens_df)
    return create_update_job(
        matched_df,
        output_dir,
        "labels",
        process_batch,
        lambda: labels_table.read().drop(*BLOCK_COLUMNS),
    )


def _aggregate_daily_counts(entries: DataFrame) -> DataFrame:
    hour = F.col("open_hour")
    return (
        entries.withColumn("open_hour", parse_hour(F.col("open_clock")))
        .groupBy(utc_date(F.col("logged_at")).alias("log_date"))
        .agg(
            F.count_if(hour.isNull()).alias("n_unreadable"),
            F.count_if(hour < 0).alias("n_negative"),
            *block_count_aggs(F.when(hour >= 0, hour_to_day_part(hour))),
        )
    )


def daily_blocks_job(opens_df: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that counts opens by day part, and invalid open times, per UTC log date."""
    daily_table = KeyedTable(
        opens_df.sparkSession, f"{output_dir}/days", _DAILY_COUNTS_SCHEMA, ["log_date"]
    )
    aggregator = IncrementalOpenAggregator(daily_table, _aggregate_daily_counts)
    return create_update_job(
        opens_df,
        output_dir,
        "days",
        aggregator.add,
        lambda: with_morning_share(daily_table.read()),
    )


def policy_waits_job(
    opens_df: DataFrame, revisions_df: DataFrame, output_dir: str
) -> StreamJob:
    """Create a job that maintains the wait metrics of each policy's plans.

    Plans are snapshotted from ``revisions_df`` on the first run. Residuals can only decrease, so
    each micro-batch upserts the new or smaller ones and applies the deltas to each policy's sums.
    """
    spark = opens_df.sparkSession
    residuals_table = KeyedTable(
        spark, f"{output_dir}/waits-residuals", _RESIDUALS_SCHEMA, PLAN_KEY
    )
    waits_table = KeyedTable(
        spark, f"{output_dir}/waits", _WAIT_METRICS_SCHEMA, ["policy"]
    )
    plans_table = KeyedTable(
        spark, f"{output_dir}/waits-plans", _PLANS_SCHEMA, PLAN_KEY
    )
    if not plans_table.versions():
        plans_table.upsert(get_current_plans(revisions_df), 0)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        customer_ids_df = batch_df.select("customer_id")
        previous_df = residuals_table.read(before=batch_no, wanted=customer_ids_df)
        updates_df = (
            compute_plan_residuals(
                plans_table.read(wanted=customer_ids_df), collect_open_minutes(batch_df)
            )
            .join(previous_df.withColumnRenamed("residual", "stored"), PLAN_KEY, "left")
            .filter("stored IS NULL OR residual < stored")
        )
        residuals_table.upsert(updates_df, batch_no)
        increments_df = compute_wait_sums(
            residuals_table.differences(batch_no), ["policy"], F.col("sign")
        )
        waits_table.upsert(
            with_wait_metrics(waits_table.plus(increments_df, batch_no)), batch_no
        )

    return create_update_job(
        opens_df,
        output_dir,
        "waits",
        process_batch,
        lambda: waits_table.read().drop(*WAIT_SUM_COLUMNS),
    )
