"""Stateless streaming jobs, where each input row holds all the data needed for a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailclock.models.recommender import SendTimeModel
from mailclock.operators.labels import label_history
from mailclock.schema import KEYED_EMAIL_COLUMNS
from mailclock.streaming.job import StreamJob, create_append_job


def labelled_emails_job(history_df: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that appends the labelled emails of each incoming wide history row."""
    return create_append_job(
        label_history(history_df).select(*KEYED_EMAIL_COLUMNS), output_dir, "emails"
    )


def recommendations_job(
    recipients_df: DataFrame, model: SendTimeModel, output_dir: str
) -> StreamJob:
    """Create a job that appends a recommended send time for each incoming recipient."""
    return create_append_job(
        model.recommend(recipients_df), output_dir, "recommendations"
    )
