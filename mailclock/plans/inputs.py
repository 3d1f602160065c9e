"""Readers for the input tables shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators.emails import get_valid_emails
from mailclock.sources.tables import read_table


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide history table, which has one row per customer."""
    return read_table(spark, data_dir, "mail_history")


def read_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid emails from the history table, with their timing columns."""
    return get_valid_emails(read_history(spark, data_dir))


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled train and test examples, one row per opened email."""
    return read_table(spark, data_dir, "labelled_emails")


def read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the send log, open log and recipients table, in that order."""
    return [
        read_table(spark, data_dir, name)
        for name in ("mail_sends", "mail_opens", "recipients")
    ]
