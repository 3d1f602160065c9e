"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from mailclock.schema import SLOTS


def _clock_part_sql(clock: str, start: int) -> str:
    return f"trim(substr({clock}, {start}, 2), ' ')"


def _if_parseable_sql(clock: str, value: str) -> str:
    checks = (
        f"regexp_full_match({_clock_part_sql(clock, start)}, '[+-]?[0-9]+')"
        for start in (1, 4)
    )
    return f"CASE WHEN {' AND '.join(checks)} THEN {value} END"


def clock_hour_sql(clock: str) -> str:
    """Build an expression for the hour of a clock string, or null if it is unparseable."""
    return _if_parseable_sql(clock, f"TRY_CAST({_clock_part_sql(clock, 1)} AS INT)")


def clock_minute_sql(clock: str) -> str:
    """Build an expression for the minute of day of a clock string, or null if it is unparseable."""
    hour, minutes = (
        f"TRY_CAST({_clock_part_sql(clock, start)} AS INT)" for start in (1, 4)
    )
    return _if_parseable_sql(clock, f"60 * {hour} + {minutes}")


def day_block_sql(hour: str) -> str:
    """Build an expression that maps an hour to its day part: 0 night, 1 morning, 2 evening."""
    return f"""CASE WHEN {hour} BETWEEN 7 AND 12 THEN 1
                    WHEN {hour} BETWEEN 13 AND 23 THEN 2 ELSE 0 END"""


def wrap_minutes_sql(minutes: str) -> str:
    """Build an expression that wraps negative minutes around midnight by adding one day."""
    return f"({minutes} + CASE WHEN {minutes} < 0 THEN 1440 ELSE 0 END)"


def first_entries_sql(log_table: str, clock: str) -> str:
    """Build a query that deduplicates a log table, keeping the earliest entry for each email."""
    return f"""
    SELECT customer_id, slot, {clock} FROM {log_table}
    WHERE customer_id IS NOT NULL AND slot IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, slot ORDER BY logged_at, {clock} NULLS LAST) = 1"""


SLOT_ROWS = f"""
slots AS (
    SELECT customer_id, x1, x2, x3, m AS n_sent, unnest({list(SLOTS)}) AS slot,
           unnest([{", ".join(f"ts{slot}" for slot in SLOTS)}]) AS sent_clock,
           unnest([{", ".join(f"to{slot}" for slot in SLOTS)}]) AS open_clock
    FROM mail_history)"""

# Derives parseable emails, valid emails and customer labels from the sent/open clocks in `pairs`.
_TIMING_CTE = f"""
parsed AS (
    SELECT *, {clock_minute_sql("sent_clock")} AS sent_minute, {clock_minute_sql("open_clock")} AS open_minute,
           {clock_hour_sql("open_clock")} AS open_hour
    FROM pairs),
readable AS (
    SELECT *, {wrap_minutes_sql("open_minute - sent_minute")} AS delay, {day_block_sql("open_hour")} AS open_block
    FROM parsed WHERE sent_minute IS NOT NULL AND open_minute IS NOT NULL),
emails AS (SELECT * FROM readable WHERE open_hour >= 0),
labels AS (
    SELECT customer_id, count(*) AS n_emails, count(*) FILTER (delay < 60) AS n_fast,
           (count(DISTINCT open_block) FILTER (delay < 60))::INT AS n_fast_blocks,
           (n_emails >= 4 AND 2 * n_fast >= n_emails AND n_fast_blocks >= 2)::INT AS fast_responder
    FROM emails GROUP BY customer_id),
labelled AS (SELECT emails.*, fast_responder FROM emails JOIN labels USING (customer_id))"""

HISTORY_EMAILS = f"""{SLOT_ROWS},
pairs AS (
    SELECT * FROM slots
    WHERE isfinite(x1) AND isfinite(x2) AND x3 IS NOT NULL AND n_sent IS NOT NULL
      AND sent_clock IS NOT NULL AND open_clock IS NOT NULL),
{_TIMING_CTE}"""

LOGGED_EMAILS = f"""
first_sends AS ({first_entries_sql("mail_sends", "sent_clock")}),
first_opens AS ({first_entries_sql("mail_opens", "open_clock")}),
pairs AS (SELECT * FROM first_sends JOIN first_opens USING (customer_id, slot)),
{_TIMING_CTE}"""

SEGMENTS = """
segments AS (
    SELECT DISTINCT customer_id, x2_half, fast_responder, 2 * x2_half + fast_responder AS segment
    FROM (SELECT *, (x2 > median(x2) OVER ())::INT AS x2_half FROM labelled))"""

OPEN_ENTRIES = f"""
entries AS (
    SELECT *, {clock_hour_sql("open_clock")} AS open_hour, {clock_minute_sql("open_clock")} AS open_minute
    FROM (SELECT DISTINCT customer_id, slot, open_clock, logged_at FROM mail_opens))"""

CURRENT_PLANS = """
plans AS (
    SELECT * FROM (
        SELECT * FROM send_plans
        QUALIFY row_number() OVER (
            PARTITION BY policy, customer_id ORDER BY planned_at DESC, plan_id DESC) = 1)
    WHERE isfinite(prediction))"""

PLAN_RESIDUALS = f"""{CURRENT_PLANS},
opens AS (SELECT customer_id, {clock_minute_sql("open_clock")} AS open_minute FROM mail_opens),
residuals AS (
    SELECT policy, customer_id, prediction,
           min({wrap_minutes_sql("open_minute - (prediction - 15)")}) AS residual
    FROM plans JOIN opens USING (customer_id)
    WHERE open_minute IS NOT NULL GROUP BY ALL)"""

WAIT_METRICS = """
    avg(residual) AS mae, sqrt(avg(residual::DOUBLE * residual)) AS rmse,
    100 * avg((residual < 60)::INT) AS pct_under_60,
    100 * avg((residual < 120)::INT) AS pct_under_120,
    100 * avg((residual > 480)::INT) AS pct_over_480"""

# Expects the CTEs vals(name, v) and sizes(name, bins). Defines `binned` (each value's bin) and
# `bars` (every bin, including empty ones).
HISTOGRAM = """
ranges AS (
    SELECT name, bins, count(*) AS total,
           min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS lo,
           max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS hi
    FROM vals JOIN sizes USING (name) GROUP BY name, bins),
binned AS (
    SELECT vals.*, least(floor((v - lo) * bins / (hi - lo)), bins - 1)::INT AS bin
    FROM vals JOIN ranges USING (name)),
bars AS (
    SELECT name, bin, lo + bin * (hi - lo) / bins AS bin_lo,
           lo + (bin + 1) * (hi - lo) / bins AS bin_hi,
           coalesce(found, 0) AS n, n / (total * (hi - lo) / bins) AS density
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges)
    LEFT JOIN (SELECT name, bin, count(*) AS found FROM binned GROUP BY ALL) USING (name, bin))"""
