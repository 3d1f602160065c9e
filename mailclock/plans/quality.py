"""Raw export ingestion and data quality checks for exports, history, logs and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailclock.jobs.preparation import ingest_exports
from mailclock.operators.audits import (
    audit_clocks,
    audit_slots,
    split_overlap,
    profile_table,
)
from mailclock.operators.exports import validate_headers, validate_lines, rejected_lines
from mailclock.operators.logs import reconcile_logs
from mailclock.plans.inputs import read_history, read_labelled, read_logs
from mailclock.runtime import resolve_output_dir
from mailclock.sources.tables import read_table


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each export file and report its slot layout."""
    return validate_headers(read_table(spark, data_dir, "export_lines"))


def export_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export lines that fail validation, with the reason, so that they can be fixed."""
    return rejected_lines(validate_lines(read_table(spark, data_dir, "export_lines")))


def ingest_history_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest exports as a typed history with surrogate keys in file order; quarantine bad lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return ingest_exports(lines, resolve_output_dir(spark, output_dir)).history


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing-value count of each history column."""
    return profile_table(read_history(spark, data_dir))


def clock_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and out-of-range times in each clock column, before cleaning."""
    return audit_clocks(read_history(spark, data_dir))


def slot_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose declared e-mail count does not match their populated slots."""
    return audit_slots(read_history(spark, data_dir))


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unopened e-mails, orphan opens and duplicates per customer; flag unknown customers."""
    return reconcile_logs(*read_logs(spark, data_dir))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for customers in both train and test, since leakage would inflate test scores."""
    overlap = split_overlap(read_labelled(spark, data_dir))
    return overlap.drop("train_rows", "test_rows")
