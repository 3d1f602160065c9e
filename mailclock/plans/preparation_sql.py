"""DuckDB SQL reference queries for :mod:`mailclock.plans.preparation`."""

from __future__ import annotations

from mailclock.plans.inputs_sql import HISTORY_EMAILS, LOGGED_EMAILS, SLOT_ROWS
from mailclock.schema import CLOCK_COLUMNS, SLOTS

FEATURE_ACTIVITY_TABLES = f"""
SELECT customer_id, x1 AS client_x1, x2 AS client_x2, x3 AS client_x3,
       {", ".join(f"{name} AS email_{name}" for name in ("m", *CLOCK_COLUMNS))}
FROM mail_history
"""

MELT_CLOCK_COLUMNS = f"""
WITH {SLOT_ROWS}
SELECT customer_id, 'ts' || slot AS column_name, 'sent' AS kind, slot, sent_clock AS clock
FROM slots UNION ALL SELECT customer_id, 'to' || slot, 'open', slot, open_clock FROM slots
"""

UNPIVOT_EMAILS = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, slot, x1, x2, x3, n_sent, sent_clock, open_clock FROM pairs
"""

PREVIEW_EMAILS = f"""
SELECT (row_number() OVER (ORDER BY customer_id, slot))::INT AS row_no, *
FROM ({UNPIVOT_EMAILS}) QUALIFY row_no <= 50
"""

EMAIL_TIMING_FEATURES = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, slot, sent_minute, open_minute, open_hour,
       open_minute - sent_minute AS signed_delay, delay, signed_delay >= 0 AS same_day, open_block
FROM emails
"""

SAME_DAY_EMAILS = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, slot, delay, open_block FROM emails WHERE open_minute >= sent_minute
"""


def _z_score_sql(column: str) -> str:
    over_finite = f"FILTER (isfinite({column})) OVER ()"
    return f"""CASE WHEN isfinite({column}) THEN CASE
        WHEN min({column}) {over_finite} = max({column}) {over_finite} THEN 0
        ELSE ({column} - avg({column}) {over_finite}) / stddev_pop({column}) {over_finite} END END"""


STANDARDIZE_FEATURES = f"""
SELECT customer_id, {_z_score_sql("x1")} AS z1, {_z_score_sql("x2")} AS z2 FROM recipients
"""

# The next two queries read the train/test assignment from the table sides(customer_id, split).
PREPARED_EMAILS_GIVEN_SPLIT = f"""
WITH {HISTORY_EMAILS},
kept AS (
    SELECT * FROM readable JOIN sides USING (customer_id) WHERE open_hour >= 0 OR split = 'test'),
relabelled AS (
    SELECT customer_id, (count(*) >= 4 AND 2 * count(*) FILTER (delay < 60) >= count(*)
        AND count(DISTINCT open_block) FILTER (delay < 60) >= 2)::INT AS fast_responder
    FROM kept GROUP BY customer_id)
SELECT split, customer_id, x1, x2, x3, open_minute, open_hour, delay, open_block, fast_responder,
       n_sent
FROM kept JOIN relabelled USING (customer_id)
"""

CLOCK_AUDIT_GIVEN_SPLIT = f"""
WITH {HISTORY_EMAILS}
SELECT split, open_hour, count(*) AS n_emails, count(*) FILTER (sent_minute < 0) AS sent_before_day,
       count(*) FILTER (sent_minute BETWEEN 0 AND 1439) AS sent_in_day,
       count(*) FILTER (sent_minute > 1439) AS sent_after_day
FROM readable JOIN sides USING (customer_id) GROUP BY ALL
"""

PREPARED_CSV_ROUND_TRIP = """
SELECT customer_id, split, x1, x2, x3, n_sent, open_minute, open_block, fast_responder
FROM labelled_emails
"""

MATCH_SENDS_TO_OPENS = f"""
WITH {LOGGED_EMAILS}
SELECT customer_id, slot, sent_clock, open_clock, x1, x2, x3
FROM pairs LEFT JOIN recipients USING (customer_id)
"""

_PIVOTED_CLOCKS = ", ".join(
    f"max({clock_col}) FILTER (place = {slot}) AS {prefix}{slot}"
    for prefix, clock_col in (("ts", "sent_clock"), ("to", "open_clock"))
    for slot in SLOTS
)

LOGS_TO_HISTORY = f"""
WITH {LOGGED_EMAILS},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_logged,
           row_number() OVER (PARTITION BY customer_id ORDER BY slot)
               - greatest(n_logged - 15, 0) AS place
    FROM first_sends LEFT JOIN first_opens USING (customer_id, slot))
SELECT customer_id, n_logged, x1, x2, x3, max(place)::INT AS m, {_PIVOTED_CLOCKS}
FROM placed LEFT JOIN recipients USING (customer_id) GROUP BY ALL
"""

PREPARE_LOGGED_EMAILS = f"""
WITH {LOGGED_EMAILS}
SELECT customer_id, slot, x1, x2, x3, open_minute, open_hour, delay, open_block, fast_responder,
       n_sent
FROM labelled JOIN recipients USING (customer_id)
JOIN (SELECT customer_id, count(*) AS n_sent FROM first_sends GROUP BY ALL) USING (customer_id)
WHERE isfinite(x1) AND isfinite(x2) AND x3 IS NOT NULL
"""

NEVER_MAILED_RECIPIENTS = """
SELECT customer_id, x1, x2, x3,
       coalesce(isfinite(x1) AND isfinite(x2) AND x3 IS NOT NULL, false) AS is_scorable
FROM recipients ANTI JOIN mail_sends USING (customer_id)
"""
