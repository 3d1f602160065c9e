"""Reshape, split and write e-mail history from the wide table or the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailclock.jobs.preparation import run_preparation
from mailclock.operators.emails import (
    unpivot_opened_emails,
    drop_invalid_opens,
    filter_same_day_opens,
)
from mailclock.operators.logs import (
    label_logged_emails,
    match_clocks_with_features,
    find_never_mailed,
    pivot_logs_to_history,
)
from mailclock.operators.reshape import (
    build_activity_table,
    build_feature_table,
    melt_clocks,
)
from mailclock.operators.sampling import with_shuffle_rank, with_split
from mailclock.operators.scaling import standardize
from mailclock.plans.inputs import read_emails, read_history, read_labelled, read_logs
from mailclock.runtime import run_concurrently, resolve_output_dir
from mailclock.schema import FEATURES, KEYED_EMAIL_COLUMNS
from mailclock.sources.splits import read_prepared, write_prepared
from mailclock.sources.tables import overwrite_table, read_table


def feature_activity_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer feature and e-mail activity tables, then join them on ``customer_id``."""
    history = read_history(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    features, activity = run_concurrently(
        spark,
        lambda: overwrite_table(build_feature_table(history), base_dir, "features"),
        lambda: overwrite_table(build_activity_table(history), base_dir, "activity"),
    )
    return features.join(activity, "customer_id")


def melt_clock_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the history's send and open time columns to one row per value, including nulls."""
    return melt_clocks(read_history(spark, data_dir))


def unpivot_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per opened e-mail, with raw send and open times and customer features."""
    emails = unpivot_opened_emails(read_history(spark, data_dir))
    return emails.select(
        "customer_id", "slot", *FEATURES, "n_sent", "sent_clock", "open_clock"
    )


def preview_emails(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the first ``n`` e-mails by customer and slot, for a deterministic spot check."""
    sort_keys = ["customer_id", "slot"]
    preview = unpivot_emails(spark, data_dir).orderBy(sort_keys).limit(n)
    return preview.select(
        F.row_number().over(Window.orderBy(sort_keys)).alias("row_no"), "*"
    )


def email_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return send and open minutes, delays and the time-of-day block for each valid e-mail."""
    time_cols = ["sent_minute", "open_minute", "open_hour"]
    return read_emails(spark, data_dir).select(
        "customer_id",
        "slot",
        *time_cols,
        "signed_delay",
        "delay",
        "same_day",
        "open_block",
    )


def same_day_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return e-mails opened on the day they were sent, so the delay never crosses midnight."""
    emails = filter_same_day_opens(read_emails(spark, data_dir))
    return emails.select("customer_id", "slot", "delay", "open_block")


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to an exact, deterministic 70/30 train/test split."""
    return with_split(read_history(spark, data_dir).select("customer_id"))


def shuffle_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers in a reproducible random order that is independent of the input order."""
    ranked = with_shuffle_rank(
        read_history(spark, data_dir).select("customer_id"), ["customer_id"]
    )
    return ranked.select("customer_id", "shuffle_rank")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the recipients' two continuous features to zero mean and unit variance."""
    scaled = standardize(
        read_table(spark, data_dir, "recipients"), {"x1": "z1", "x2": "z2"}
    )
    return scaled.select("customer_id", "z1", "z2")


def prepare_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history as labelled train and test CSV tables, and return their valid rows."""
    prepared = run_preparation(
        read_history(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return drop_invalid_opens(prepared.emails)


def prepared_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled e-mails as one CSV table per split, and read them back unchanged."""
    emails = read_labelled(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    write_prepared(emails, base_dir)
    return read_prepared(spark, base_dir, columns=emails.drop("split").columns).select(
        emails.columns
    )


def match_sends_to_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged send to its open event and the customer's features."""
    return match_clocks_with_features(*read_logs(spark, data_dir))


def logs_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's last 15 logged e-mails as the wide history used by preparation."""
    history = pivot_logs_to_history(*read_logs(spark, data_dir))
    return overwrite_table(
        history, resolve_output_dir(spark, output_dir), "mail_history"
    )


def prepare_logged_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled e-mails directly from the logs, with no limit on e-mails per customer."""
    emails = label_logged_emails(*read_logs(spark, data_dir)).select(
        *KEYED_EMAIL_COLUMNS
    )
    return overwrite_table(
        emails, resolve_output_dir(spark, output_dir), "logged_emails"
    )


def never_mailed_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start recipients, who have no sends and must be scored on features alone."""
    return find_never_mailed(
        read_table(spark, data_dir, "recipients"),
        read_table(spark, data_dir, "mail_sends"),
    )
