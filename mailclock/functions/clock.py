"""Column expressions for clock strings, minutes of the day, delays and day parts.

Clock strings are expected as ``HH:MM`` but are parsed by position without range validation, so that
audits can report out-of-range values: ``-1:30`` is minute -30 and ``24:05`` is minute 1445.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# Day part codes, and the start hours of morning, evening and night.
NIGHT, MORNING, EVENING = BLOCKS = (0, 1, 2)
DAY_PART_EDGES = (7, 13, 24)

# E-mails are sent this many minutes before the predicted open time.
SLACK_MINUTES = 15

# Characters 1-2 and 4-5 must each be an ASCII integer, with an optional sign or padding space.
_CLOCK_PATTERN = r"(?s)^(?:[0-9+\- ][0-9]|[0-9] ).(?:[0-9+\- ][0-9]|[0-9](?: |\z))"


def is_valid_clock(clock: Column) -> Column:
    """Check whether the string has a parseable hour and minute. Null input returns null."""
    return clock.rlike(_CLOCK_PATTERN)


def parse_hour(clock: Column, *, checked: bool = False) -> Column:
    """Parse the hour without range validation, returning null for a malformed clock string.

    ``checked=True`` skips the format check for rows already filtered with :func:`is_valid_clock`.
    """
    hour = clock.substr(1, 2).try_cast("int")
    return hour if checked else F.when(is_valid_clock(clock), hour)


def parse_minute_of_day(clock: Column, *, checked: bool = False) -> Column:
    """Parse the minute of the day, returning null for a malformed clock string.

    Two-character fields limit the result to -549..6039, which bounds the size of any table keyed
    by minute.
    """
    minute = parse_hour(clock, checked=True) * 60 + clock.substr(4, 2).try_cast("int")
    return minute if checked else F.when(is_valid_clock(clock), minute)


def signed_delay(sent_minute: Column, open_minute: Column) -> Column:
    """Return the open minute minus the sent minute; negative if the delay wraps past midnight."""
    return open_minute - sent_minute


def open_delay_minutes(
    sent_minute: Column, open_minute: Column, period: int = MINUTES_PER_DAY
) -> Column:
    """Return the minutes from send to open, treating a negative delay as a next-day open.

    The period is added once instead of applying a modulo, so out-of-range times stay detectable.
    """
    delay = signed_delay(sent_minute, open_minute)
    return F.when(delay < 0, delay + period).otherwise(delay)


def send_minute(prediction: Column, slack: int = SLACK_MINUTES) -> Column:
    """Return the send minute for a predicted open minute, without rounding or wrapping."""
    return prediction - slack


def wait_minutes(
    open_minute: Column, prediction: Column, slack: int = SLACK_MINUTES
) -> Column:
    """Return the minutes an e-mail stays unread when scheduled from ``prediction``.

    An e-mail sent even one minute after the open time waits until the next day.
    """
    return open_delay_minutes(send_minute(prediction, slack), open_minute)


def hour_to_day_part(
    hour: Column, edges: tuple[int, int, int] = DAY_PART_EDGES
) -> Column:
    """Map an hour to its day part. Out-of-range hours map to night, and null maps to null."""
    morning_start, evening_start, night_start = edges
    return (
        F.when(hour < morning_start, NIGHT)
        .when(hour < evening_start, MORNING)
        .when(hour < night_start, EVENING)
        .when(hour >= night_start, NIGHT)
    )


def day_part_send_minute(
    day_part: Column, edges: tuple[int, int, int] = DAY_PART_EDGES
) -> Column:
    """Return the prediction that schedules a send at the start of the day part; null for night."""
    morning_start, evening_start, _ = edges
    start_hour = F.when(day_part == MORNING, morning_start).when(
        day_part == EVENING, evening_start
    )
    return start_hour * 60 + SLACK_MINUTES


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
