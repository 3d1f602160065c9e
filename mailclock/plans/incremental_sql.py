"""DuckDB SQL reference queries for :mod:`mailclock.plans.incremental`, run as a single batch."""

from __future__ import annotations

from mailclock.plans.inputs_sql import (
    CURRENT_PLANS,
    HISTORY_EMAILS,
    LOGGED_EMAILS,
    OPEN_ENTRIES,
    PLAN_RESIDUALS,
    WAIT_METRICS,
)

_BLOCK_COUNTS = """
    count(*) FILTER (open_hour BETWEEN 0 AND 6 OR open_hour > 23) AS n_night,
    count(*) FILTER (open_hour BETWEEN 7 AND 12) AS n_morning,
    count(*) FILTER (open_hour BETWEEN 13 AND 23) AS n_evening"""

_MORNING_SHARE = "n_morning / nullif(n_morning + n_evening, 0) AS morning_share"

STREAM_PREPARE_HISTORY = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, slot, x1, x2, x3, open_minute, open_hour, delay, open_block, fast_responder,
       n_sent
FROM labelled
"""

STREAM_EMAIL_DELAYS = f"""
WITH {LOGGED_EMAILS}
SELECT customer_id, slot, sent_minute, open_minute, delay, open_block FROM emails
"""

STREAM_FAST_RESPONDER_LABELS = f"WITH {LOGGED_EMAILS} SELECT * FROM labels"

STREAM_DAILY_OPEN_BLOCKS = f"""
WITH {OPEN_ENTRIES}
SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date,
       count(*) FILTER (open_hour IS NULL) AS n_unreadable,
       count(*) FILTER (open_hour < 0) AS n_negative, {_BLOCK_COUNTS}, {_MORNING_SHARE}
FROM entries GROUP BY log_date
"""

STREAM_POLICY_WAITS = f"""
WITH {PLAN_RESIDUALS}
SELECT policy, count(*) AS n_customers, {WAIT_METRICS} FROM residuals GROUP BY policy
"""

UPSERT_SEND_SCHEDULE = f"""
WITH {CURRENT_PLANS}
SELECT policy, customer_id, plan_id, prediction, prediction - 15 AS send_minute FROM plans
"""

INCREMENTAL_OPEN_PROFILES = f"""
WITH {OPEN_ENTRIES}
SELECT customer_id, {_BLOCK_COUNTS}, avg(open_minute) AS mean_open_minute, {_MORNING_SHARE}
FROM entries WHERE customer_id IS NOT NULL AND open_hour >= 0 GROUP BY customer_id
"""
