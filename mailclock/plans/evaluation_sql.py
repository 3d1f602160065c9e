"""DuckDB SQL reference queries for :mod:`mailclock.plans.evaluation`.

The two sweeps evaluate every minute against every email by brute force, unlike the Spark code.
"""

from __future__ import annotations

from mailclock.plans.inputs_sql import (
    CURRENT_PLANS,
    HISTOGRAM,
    HISTORY_EMAILS,
    PLAN_RESIDUALS,
    WAIT_METRICS,
    first_entries_sql,
    clock_hour_sql,
    clock_minute_sql,
    wrap_minutes_sql,
)

_PLANNED_EMAILS_CTE = f"""{CURRENT_PLANS},
planned AS (
    SELECT *, {clock_minute_sql("open_clock")} AS open_minute, {clock_hour_sql("open_clock")} AS open_hour
    FROM plans JOIN ({first_entries_sql("mail_opens", "open_clock")}) USING (customer_id)
    WHERE open_minute IS NOT NULL)"""

FIXED_TIME_POLICY_METRICS = f"""
WITH {HISTORY_EMAILS}
SELECT count(*) AS n_customers, {WAIT_METRICS}
FROM (SELECT min({wrap_minutes_sql("open_minute - 480")}) AS residual FROM emails GROUP BY customer_id)
"""

SEND_TIME_SWEEP = f"""
WITH {HISTORY_EMAILS},
waits AS (
    SELECT send_minute, min({wrap_minutes_sql("open_minute - send_minute")}) AS residual
    FROM (SELECT customer_id, open_minute, unnest(range(1440))::INT AS send_minute FROM emails)
    GROUP BY send_minute, customer_id)
SELECT send_minute, count(*) AS n_customers, {WAIT_METRICS},
       row_number() OVER (ORDER BY sum(residual), send_minute) = 1 AS is_best
FROM waits GROUP BY send_minute
"""

BEST_SEND_TIME_BY_SEGMENT = f"""
WITH tried AS (
    SELECT split, customer_id, x3, open_minute, unnest(range(1440))::INT AS send_minute,
           (x2 > (SELECT median(x2) FROM labelled_emails WHERE split = 'train'))::INT AS x2_half
    FROM labelled_emails),
waits AS (
    SELECT split, customer_id, x3, x2_half, send_minute,
           min({wrap_minutes_sql("open_minute - send_minute")}) AS wait
    FROM tried GROUP BY ALL)
SELECT x3, x2_half, send_minute, count(*) FILTER (split = 'train') AS train_customers,
       count(*) FILTER (split = 'test') AS test_customers,
       avg(wait) FILTER (split = 'train') AS train_mae,
       avg(wait) FILTER (split = 'test') AS test_mae
FROM waits GROUP BY x3, x2_half, send_minute HAVING train_customers > 0
QUALIFY row_number() OVER (PARTITION BY x3, x2_half ORDER BY train_mae, send_minute) = 1
"""

CUSTOMER_RESIDUALS = f"WITH {PLAN_RESIDUALS} SELECT * FROM residuals"

COMPARE_PLANNED_POLICIES = f"""
WITH {PLAN_RESIDUALS}
SELECT policy, count(*) AS n_customers, {WAIT_METRICS},
       (row_number() OVER (ORDER BY avg(residual), policy))::INT AS mae_rank
FROM residuals GROUP BY policy
"""

PER_EMAIL_WAIT_METRICS = f"""
WITH {_PLANNED_EMAILS_CTE}
SELECT policy, count(*) AS n_emails, {WAIT_METRICS}
FROM (SELECT policy, {wrap_minutes_sql("open_minute - (prediction - 15)")} AS residual FROM planned)
GROUP BY policy
"""

PLANNED_HOUR_DISTRIBUTION = f"""
WITH {CURRENT_PLANS}, vals AS (SELECT policy AS name, prediction AS v FROM plans),
sizes AS (SELECT DISTINCT name, 24 AS bins FROM vals), {HISTOGRAM}
SELECT name AS policy, bin, bin_lo / 60 AS hour_lo, bin_hi / 60 AS hour_hi, n AS n_plans,
       n / (sum(n) OVER (PARTITION BY name) * (hour_hi - hour_lo)) AS density
FROM bars
"""

ASYMMETRIC_LOSS_GRADIENTS = f"""
WITH {_PLANNED_EMAILS_CTE}
SELECT policy, customer_id, slot, w * r * r AS loss, -2 * w * r AS gradient, 2 * w AS hessian
FROM (SELECT *, open_minute - prediction AS r, CASE WHEN r < 0 THEN 100 ELSE 1 END::DOUBLE AS w
      FROM planned WHERE open_hour BETWEEN 7 AND 23)
"""
