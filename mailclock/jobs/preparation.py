"""Build labelled train and test tables from raw exports or a wide-format history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.draws import SEED
from mailclock.operators.audits import range_counts, split_overlap
from mailclock.operators.exports import (
    build_history_from_valid_lines,
    validate_lines,
    rejected_lines,
)
from mailclock.operators.labels import DEFAULT_RULE, ResponderRule, label_history
from mailclock.operators.sampling import TRAIN_FRACTION, with_split
from mailclock.operators.summaries import total
from mailclock.runtime import cached, run_concurrently, create_local_df
from mailclock.schema import PREPARED_COLUMNS, SPLITS, TEST, TRAIN
from mailclock.sources.exports import read_export_lines
from mailclock.sources.files import list_committed_dirs, writer_with_success_marker
from mailclock.sources.scratch import ScratchDir
from mailclock.sources.splits import (
    read_prepared,
    find_incomplete_splits,
    write_prepared,
)
from mailclock.sources.tables import overwrite_table

_REPORT_COLUMNS = (
    *("n_files", "n_customers", "n_rejected"),
    *("train_customers", "test_customers", "shared_customers"),
    *("n_emails", "n_negative", "train_rows", "test_rows", "n_dropped"),
)


class IngestionResult(NamedTuple):
    """The tables written by export ingestion."""

    history: DataFrame
    rejected: DataFrame


class PreparationResult(NamedTuple):
    """The history with split assignments, the written tables, and counts read back from them."""

    customers: DataFrame
    emails: DataFrame
    clock_audit: DataFrame
    sizes: Row


def ingest_exports(lines: DataFrame, output_dir: str) -> IngestionResult:
    """Write valid lines to ``mail_history`` and quarantine invalid ones in ``rejected_lines``."""
    spark = lines.sparkSession
    with ScratchDir(spark) as scratch:
        validated = scratch.store(validate_lines(lines))
        history, rejected = run_concurrently(
            spark,
            lambda: overwrite_table(
                build_history_from_valid_lines(validated, scratch),
                output_dir,
                "mail_history",
            ),
            lambda: overwrite_table(
                rejected_lines(validated), output_dir, "rejected_lines"
            ),
        )
    return IngestionResult(history, rejected)


def _label_parseable_emails(
    customers: DataFrame, clean_test: bool, rule: ResponderRule
) -> DataFrame:
    """Label all parseable e-mails. Rows excluded by cleaning are kept with a null label."""
    keep_negative = False if clean_test else F.col("split") == TEST
    emails = label_history(customers, rule, keep_negative, list_dropped=True)
    return emails.select("split", *PREPARED_COLUMNS, "sent_minute")


def _drop_unlabelled(emails: DataFrame) -> DataFrame:
    return emails.filter("fast_responder IS NOT NULL").drop("sent_minute")


def label_splits(
    customers: DataFrame, clean_test: bool = False, rule: ResponderRule = DEFAULT_RULE
) -> DataFrame:
    """Return the labelled e-mails of a wide-format history that has a ``split`` column.

    Rows with negative open hours are dropped from the train split. The test split keeps them unless
    ``clean_test`` is set, because the model will encounter them in production.
    """
    return _drop_unlabelled(_label_parseable_emails(customers, clean_test, rule))


def _build_clock_audit(emails: DataFrame) -> DataFrame:
    """Count e-mails per split and open hour before cleaning, with range checks on the sent minute."""
    grouped = emails.groupBy("split", "open_hour")
    audit = grouped.agg(
        F.count("*").alias("n_emails"), *range_counts(F.col("sent_minute"))
    )
    return audit.withColumnsRenamed(
        {
            "n_below": "sent_before_day",
            "n_inside": "sent_in_day",
            "n_above": "sent_after_day",
        }
    )


def run_preparation(
    history: DataFrame,
    output_dir: str,
    *,
    rule: ResponderRule = DEFAULT_RULE,
    fmt: str = "csv",
    clean_test: bool = False,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    resume: bool = False,
) -> PreparationResult:
    """Split the customers, label their e-mails, and overwrite ``train``, ``test`` and the audit.

    Clock strings are parsed once and never shuffled. The split depends only on customer ids, so
    ``resume`` can reuse tables fully written by an earlier run with the same settings.
    Raises ``ValueError`` if any customer appears in both written tables.
    """
    spark = history.sparkSession
    audit_path = f"{output_dir}/clock_audit.parquet"
    customers = with_split(history, train_share=train_fraction, seed=seed)
    pending_splits = find_incomplete_splits(spark, output_dir) if resume else SPLITS
    if pending_splits or not list_committed_dirs(spark, audit_path):
        with cached(
            _label_parseable_emails(customers, clean_test, rule)
        ) as parsed_emails:
            run_concurrently(
                spark,
                lambda: write_prepared(
                    _drop_unlabelled(parsed_emails), output_dir, fmt, pending_splits
                ),
                lambda: writer_with_success_marker(
                    _build_clock_audit(parsed_emails)
                ).parquet(audit_path, "overwrite"),
            )
    audit = spark.read.parquet(audit_path)
    emails = read_prepared(spark, output_dir, fmt)
    split_stats = split_overlap(emails).first()
    if split_stats.has_leak:
        raise ValueError(
            f"{split_stats.shared_customers} customers are in both tables under {output_dir}."
        )
    return PreparationResult(customers, emails, audit, split_stats)


def prepare_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    rule: ResponderRule = DEFAULT_RULE,
    in_pieces: bool = False,
) -> DataFrame:
    """Validate a directory of CSV exports, write train and test tables, and return a run report.

    The report is a single row of reconciliation counts covering every file, line and e-mail.
    """
    with ScratchDir(spark) as scratch:
        lines = read_export_lines(spark, input_dir, in_pieces, scratch.store)
        n_files = lines.filter("line_no = 1").count()
        ingested = ingest_exports(lines, output_dir)
    prepared = run_preparation(ingested.history, output_dir, rule=rule)

    split = F.col("split")
    negative_hour_count = F.when(F.col("open_hour") < 0, F.col("n_emails"))
    count_dfs = [
        ingested.rejected.agg(F.count("*").alias("n_rejected")),
        prepared.customers.agg(
            F.count("*").alias("n_customers"),
            *(
                F.count_if(split == split_name).alias(f"{split_name}_customers")
                for split_name in SPLITS
            ),
        ),
        prepared.clock_audit.agg(
            total("n_emails").alias("n_emails"),
            total(negative_hour_count).alias("n_negative"),
            total(F.when(split == TRAIN, negative_hour_count)).alias("n_dropped"),
        ),
    ]
    # The written tables omit customers without e-mails, so counts from the split assignment override theirs.
    report = prepared.sizes.asDict() | {"n_files": n_files}
    for row in run_concurrently(spark, *(df.first for df in count_dfs)):
        report |= row.asDict()
    report_df = create_local_df(
        spark, **{name: [report[name]] for name in _REPORT_COLUMNS}
    )
    return overwrite_table(report_df, output_dir, "run_report")
