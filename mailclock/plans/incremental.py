"""Queries that maintain persisted tables incrementally.

When rerun with the same ``output_dir``, including after an interruption, each query processes the
data that has arrived since the previous run and returns the updated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailclock.jobs.profiles import OpenProfiles
from mailclock.jobs.recommendation import load_or_fit_model
from mailclock.jobs.schedule import SendSchedule, split_revisions_into_batches
from mailclock.operators.sampling import train_rows
from mailclock.plans.inputs import read_labelled
from mailclock.runtime import resolve_output_dir
from mailclock.sources.tables import read_table, stream_table
from mailclock.streaming.customers import labelled_emails_job, recommendations_job
from mailclock.streaming.logs import (
    daily_blocks_job,
    delays_job,
    labels_job,
    policy_waits_job,
)


def _read_log_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, name) for name in ("mail_sends", "mail_opens")
    ]


def stream_prepare_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the wide history table into a persisted table of labelled emails."""
    history = stream_table(spark, data_dir, "mail_history")
    return labelled_emails_job(
        history, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_email_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the send and open streams and persist the delays, handling late and duplicate rows."""
    return delays_job(
        *_read_log_streams(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_fast_responder_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the fast-responder labels as sends and opens arrive."""
    return labels_job(
        *_read_log_streams(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_daily_open_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the open stream into daily counts of opens per day part and invalid clock values."""
    opens = stream_table(spark, data_dir, "mail_opens")
    return daily_blocks_job(opens, resolve_output_dir(spark, output_dir)).catch_up()


def stream_policy_waits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the wait metrics of each planned policy as opens arrive."""
    opens = stream_table(spark, data_dir, "mail_opens")
    revisions = read_table(spark, data_dir, "send_plans")
    return policy_waits_job(
        opens, revisions, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_recommend_send_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict and persist a send time for each incoming recipient, fitting the model only once."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    model = load_or_fit_model(train_rows(read_labelled(spark, data_dir)), resolved_dir)
    recipients = stream_table(spark, data_dir, "recipients")
    return recommendations_job(recipients, model, resolved_dir).catch_up()


def upsert_send_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert plan revisions into the persisted send schedule, one batch at a time."""
    schedule = SendSchedule(spark, resolve_output_dir(spark, output_dir))
    for batch in split_revisions_into_batches(
        read_table(spark, data_dir, "send_plans")
    ):
        schedule.merge(batch)
    return schedule.current()


def incremental_open_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the open log into the persisted open profiles by month, without double counting."""
    profiles = OpenProfiles(spark, resolve_output_dir(spark, output_dir))
    profiles.catch_up(read_table(spark, data_dir, "mail_opens"))
    return profiles.current()
