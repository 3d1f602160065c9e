"""Operators for the long-format history: send and open logs keyed by customer and slot.

Logs contain retries, redeliveries and late-arriving entries. They are also skewed: a shared mailbox
can account for a third of a log. Operations therefore either partition by email, which spreads a
hot customer across tasks, or pre-aggregate before shuffling by customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.features import all_finite
from mailclock.operators.emails import drop_invalid_opens, with_open_time, with_timing
from mailclock.operators.joins import join_dimension, find_hot_keys
from mailclock.operators.labels import DEFAULT_RULE, ResponderRule, label_customers
from mailclock.runtime import checkpointed
from mailclock.schema import FEATURES, MAX_SLOTS, SLOTS

EMAIL_KEY = ["customer_id", "slot"]

# Deduplication key for the open log: rows that match on it are redeliveries of the same entry.
OPEN_ENTRY_KEY = ["customer_id", "slot", "open_clock", "logged_at"]


def _drop_null_keys(log: DataFrame) -> DataFrame:
    return log.filter("customer_id IS NOT NULL AND slot IS NOT NULL")


def _entry_sort_key(clock_col: str) -> Column:
    """Build a sort key for an email's log entries: ``logged_at``, then clock string, nulls last."""
    clock = F.col(clock_col)
    return F.struct("logged_at", clock.isNull().alias("no_clock"), clock.alias("clock"))


def _union_logs(
    sends: DataFrame, opens: DataFrame, send_value: Column, open_value: Column
) -> DataFrame:
    """Union both logs, keyed by email, with either ``send`` or ``open`` populated in each row."""
    send_rows = _drop_null_keys(sends).select(*EMAIL_KEY, send_value.alias("send"))
    open_rows = _drop_null_keys(opens).select(*EMAIL_KEY, open_value.alias("open"))
    return send_rows.unionByName(open_rows, allowMissingColumns=True)


def parse_open_log(opens: DataFrame) -> DataFrame:
    """Parse open times, dropping rows with a null customer ID or an unparseable clock."""
    return with_open_time(opens.filter(F.col("customer_id").isNotNull()))


def deduplicate_opens(opens: DataFrame) -> DataFrame:
    """Drop redelivered entries. Repeat opens of the same email remain separate entries."""
    return opens.select(OPEN_ENTRY_KEY).distinct()


def first_opens(opens: DataFrame) -> DataFrame:
    """Return each email's first open with its open time, if that open's clock can be parsed."""
    first_clock = F.min(_entry_sort_key("open_clock"))["clock"].alias("open_clock")
    return with_open_time(_drop_null_keys(opens).groupBy(EMAIL_KEY).agg(first_clock))


def get_first_entries(sends: DataFrame, opens: DataFrame) -> DataFrame:
    """Return ``is_sent``, ``is_opened`` and the first-entry clocks for each email in either log.

    A single aggregation over both logs replaces two deduplications and a join. It does not depend
    on arrival order, so it also works on streaming DataFrames.
    """
    entries = _union_logs(
        sends, opens, _entry_sort_key("sent_clock"), _entry_sort_key("open_clock")
    )
    first_entries = entries.groupBy(EMAIL_KEY).agg(
        *(F.min(side).alias(side) for side in ("send", "open"))
    )
    return first_entries.selectExpr(
        *EMAIL_KEY,
        "send IS NOT NULL AS is_sent",
        "open IS NOT NULL AS is_opened",
        "send.clock AS sent_clock",
        "open.clock AS open_clock",
    )


def match_email_clocks(sends: DataFrame, opens: DataFrame) -> DataFrame:
    """Return the send and open clocks of each email that appears in both logs."""
    return (
        get_first_entries(sends, opens)
        .filter("is_sent AND is_opened")
        .drop("is_sent", "is_opened")
    )


def match_clocks_with_features(
    sends: DataFrame, opens: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Left-join features to :func:`match_email_clocks`; they are null for deleted customers."""
    hot_keys = find_hot_keys(opens, "customer_id")
    return join_dimension(
        match_email_clocks(sends, opens),
        recipients,
        "customer_id",
        hot_keys,
        "slot",
        "left",
    )


def count_emails_sent(sends: DataFrame, output_col: str) -> DataFrame:
    """Count the distinct emails sent to each customer."""
    emails = _drop_null_keys(sends).select(EMAIL_KEY).distinct()
    return emails.groupBy("customer_id").agg(F.count("*").alias(output_col))


def label_logged_emails(
    sends: DataFrame,
    opens: DataFrame,
    recipients: DataFrame,
    rule: ResponderRule = DEFAULT_RULE,
) -> DataFrame:
    """Return emails with timing and labels for customers whose features are all finite.

    There is no limit on the number of emails per customer.
    """
    valid_df = drop_invalid_opens(with_timing(match_email_clocks(sends, opens)))
    timing_cols = ["open_minute", "open_hour", "delay", "open_block"]
    emails = checkpointed(valid_df.select(*EMAIL_KEY, *timing_cols))
    customers = (
        label_customers(emails, rule)
        .select("customer_id", "fast_responder")
        .join(count_emails_sent(sends, "n_sent"), "customer_id")
        .join(recipients.filter(all_finite(FEATURES)), "customer_id")
    )
    return join_dimension(
        emails, customers, "customer_id", find_hot_keys(opens, "customer_id"), "slot"
    )


def pivot_logs_to_history(
    sends: DataFrame, opens: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Pivot the logs to a wide history of each mailed customer's latest 15 emails.

    ``n_logged`` counts all emails sent to the customer, including older ones.
    """
    # Spark also applies the row_number() limit in each task before the shuffle, so a hot customer
    # contributes at most 15 rows per task to the window.
    recency_window = Window.partitionBy("customer_id").orderBy(F.desc("slot"))
    latest_emails = (
        get_first_entries(sends, opens)
        .filter("is_sent")
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= MAX_SLOTS)
        .groupBy("customer_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot, sent_clock, open_clock))) AS kept"
            )
        )
    )
    return (
        latest_emails.join(count_emails_sent(sends, "n_logged"), "customer_id")
        .join(recipients, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "n_logged",
            *FEATURES,
            "size(kept) AS m",
            *(f"get(kept, {slot - 1}).sent_clock AS ts{slot}" for slot in SLOTS),
            *(f"get(kept, {slot - 1}).open_clock AS to{slot}" for slot in SLOTS),
        )
    )


def reconcile_logs(
    sends: DataFrame, opens: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Count opened and unopened emails, orphan opens and extra log entries per customer."""
    emails = (
        _union_logs(sends, opens, F.lit(1), F.lit(1))
        .groupBy(EMAIL_KEY)
        .agg(F.count("send").alias("sends"), F.count("open").alias("opens"))
    )
    is_sent = F.col("sends") > 0
    is_opened = F.col("opens") > 0
    customers = emails.groupBy("customer_id").agg(
        F.count_if(is_sent).alias("n_sent"),
        F.count_if(is_sent & is_opened).alias("n_opened"),
        F.count_if(is_sent & ~is_opened).alias("n_unopened"),
        F.count_if(is_opened & ~is_sent).alias("n_orphan_opens"),
        (F.sum("sends") - F.count_if(is_sent)).alias("n_extra_sends"),
        (F.sum("opens") - F.count_if(is_opened)).alias("n_extra_opens"),
    )
    known_customers = recipients.select("customer_id", F.lit(True).alias("is_known"))
    return customers.join(known_customers, "customer_id", "left").fillna(
        {"is_known": False}
    )


def find_never_mailed(recipients: DataFrame, sends: DataFrame) -> DataFrame:
    """Return recipients with no sends, flagged ``is_scorable`` if all their features are finite."""
    mailed_ids = sends.select("customer_id").distinct()
    never_mailed = recipients.join(mailed_ids, "customer_id", "left_anti")
    return never_mailed.withColumn("is_scorable", all_finite(FEATURES).eqNullSafe(True))
