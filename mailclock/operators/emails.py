"""Unpivot the wide history into e-mail rows, add timing columns and apply common filters."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import (
    NIGHT,
    parse_hour,
    parse_minute_of_day,
    hour_to_day_part,
    is_valid_clock,
    signed_delay,
    open_delay_minutes,
)
from mailclock.functions.features import all_finite
from mailclock.operators.columns import pin_column
from mailclock.operators.reshape import (
    parse_clock_columns,
    unpivot_pairs,
    with_clock_arrays,
)
from mailclock.schema import FEATURES

# An e-mail opened in less than this many minutes counts as a fast response.
FAST_RESPONSE_MINUTES = 60


class HourRange(NamedTuple):
    """A range of hours of the day, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int = 7
    end: int = 24


def filter_complete_customers(history: DataFrame) -> DataFrame:
    """Keep customers with finite features and e-mail count, and rename ``m`` to ``n_sent``."""
    return history.filter(all_finite([*FEATURES, "m"])).withColumnRenamed("m", "n_sent")


def customer_columns(history: DataFrame) -> list[str]:
    """Return the non-clock columns, which are repeated on each of a customer's e-mail rows."""
    clock_cols = {name for name, _, _ in parse_clock_columns(history.columns)}
    return [name for name in history.columns if name not in clock_cols]


def unpivot_opened_emails(history: DataFrame) -> DataFrame:
    """Return one row per opened e-mail of a complete customer, with both raw clock strings."""
    customers = filter_complete_customers(history)
    return unpivot_pairs(customers, customer_columns(customers))


def with_open_time(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``open_clock``; add ``open_minute, open_hour, open_block``."""
    clock = F.col("open_clock")
    time_cols = {
        "open_minute": parse_minute_of_day(clock, checked=True),
        "open_hour": parse_hour(clock, checked=True),
    }
    valid_df = df.filter(is_valid_clock(clock)).withColumns(time_cols)
    return valid_df.withColumn("open_block", hour_to_day_part(F.col("open_hour")))


def with_timing(df: DataFrame) -> DataFrame:
    """Keep rows where both clocks are valid; add the open time, ``sent_minute`` and the delays."""
    clock = F.col("sent_clock")
    sent = F.col("sent_minute")
    opened = F.col("open_minute")
    delay_cols = {
        "signed_delay": signed_delay(sent, opened),
        "delay": open_delay_minutes(sent, opened),
        "same_day": opened >= sent,
    }
    return (
        with_open_time(df.filter(is_valid_clock(clock)))
        .withColumn("sent_minute", parse_minute_of_day(clock, checked=True))
        .withColumns(delay_cols)
    )


def drop_invalid_opens(emails: DataFrame) -> DataFrame:
    """Drop opens with a negative hour, a known tracker bug. No upper bound is applied."""
    return emails.filter(F.col("open_hour") >= 0)


def parse_emails(history: DataFrame) -> DataFrame:
    """Return uncleaned e-mail rows with timing columns, including negative open hours."""
    return with_timing(unpivot_opened_emails(history))


def get_valid_emails(history: DataFrame) -> DataFrame:
    """Return cleaned e-mail rows with timing columns, the input to downstream analysis."""
    return drop_invalid_opens(parse_emails(history))


def nest_emails_by_customer(
    history: DataFrame, keep_negative: Column | bool = False
) -> DataFrame:
    """Return one row per complete customer, with the parallel arrays ``slots`` and ``emails``.

    Each e-mail is a struct of ``sent_minute``, ``open_minute`` and ``open_hour``. It is null if
    either clock is invalid, or if its open hour is negative and ``keep_negative`` is not true.
    Per-customer aggregates can be computed within the row, which avoids a shuffle and also works
    on streaming DataFrames.
    """

    def parse_email(sent: Column, opened: Column) -> Column:
        hour = parse_hour(opened, checked=True)
        is_valid = (
            is_valid_clock(opened)
            & is_valid_clock(sent)
            & ((hour >= 0) | keep_negative)
        )
        times = F.struct(
            parse_minute_of_day(sent, checked=True).alias("sent_minute"),
            parse_minute_of_day(opened, checked=True).alias("open_minute"),
            hour.alias("open_hour"),
        )
        return F.when(is_valid, times)

    customers = filter_complete_customers(history)
    df = with_clock_arrays(customers, customer_columns(customers))
    return df.withColumn("emails", F.zip_with("sends", "opens", parse_email)).drop(
        "sends", "opens"
    )


def distinct_open_minutes(history: DataFrame) -> DataFrame:
    """Return the sorted, distinct open ``minutes`` of each customer with a valid open."""
    minutes = F.sort_array(F.array_distinct(F.array_compact("emails.open_minute")))
    minutes_df = nest_emails_by_customer(history).select(
        "customer_id", minutes.alias("minutes")
    )
    return pin_column(minutes_df, "minutes").filter("size(minutes) > 0")


def filter_same_day_opens(emails: DataFrame) -> DataFrame:
    """Keep e-mails opened on the day they were sent."""
    return emails.filter("same_day")


def filter_fast_opens(
    emails: DataFrame, within: int = FAST_RESPONSE_MINUTES
) -> DataFrame:
    """Keep e-mails opened in less than ``within`` minutes."""
    return emails.filter(F.col("delay") < within)


def filter_daytime_opens(
    emails: DataFrame, hours: HourRange | None = None
) -> DataFrame:
    """Keep e-mails opened between 07:00 and midnight; night opens are too rare to schedule for.

    A custom ``hours`` range filters on ``open_hour``, or on ``open_minute`` if that is missing.
    """
    if hours is None:
        return emails.filter(F.col("open_block") > NIGHT)
    hour = F.expr(
        "open_hour" if "open_hour" in emails.columns else "floor(open_minute / 60)"
    )
    return emails.filter((hour >= hours.start) & (hour < hours.end))


def filter_habitual_daytime_opens(labelled_emails: DataFrame) -> DataFrame:
    """Keep the daytime opens of habitual readers, i.e. customers who are not fast responders."""
    return filter_daytime_opens(labelled_emails).filter(F.col("fast_responder") == 0)
