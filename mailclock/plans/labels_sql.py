"""DuckDB SQL reference queries for :mod:`mailclock.plans.labels`."""

from __future__ import annotations

from mailclock.plans.inputs_sql import HISTORY_EMAILS, SEGMENTS

FAST_RESPONDER_LABELS = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, n_emails, n_fast, n_fast / n_emails AS fast_rate, n_fast_blocks, fast_responder
FROM labels
"""

FAST_OPEN_BLOCK_MATRIX = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, nullif(count(*) FILTER (open_block = 0), 0) AS block_0,
       nullif(count(*) FILTER (open_block = 1), 0) AS block_1,
       nullif(count(*) FILTER (open_block = 2), 0) AS block_2,
       count(DISTINCT open_block)::INT AS n_blocks
FROM emails JOIN labels USING (customer_id)
WHERE delay < 60 AND n_emails >= 4 AND 2 * n_fast >= n_emails GROUP BY customer_id
"""

LABEL_FUNNEL = f"""
WITH {HISTORY_EMAILS},
reached AS (
    SELECT *, CASE WHEN fast_responder = 1 THEN 4
                   WHEN n_emails >= 4 AND 2 * n_fast >= n_emails THEN 3
                   WHEN n_fast > 0 THEN 2 ELSE 1 END AS last_stage
    FROM labels)
SELECT stage::INT AS stage, count(customer_id) AS n_customers,
       coalesce(sum(n_emails), 0)::BIGINT AS n_emails, coalesce(sum(n_fast), 0)::BIGINT AS n_fast
FROM range(1, 5) stages(stage) LEFT JOIN reached ON stage <= last_stage GROUP BY stage
"""

LABEL_THRESHOLD_SWEEP = f"""
WITH {HISTORY_EMAILS},
relabelled AS (
    SELECT customer_id, bound, count(*) FILTER (delay < bound) AS under,
           count(*) >= 4 AND 2 * under >= count(*)
               AND count(DISTINCT open_block) FILTER (delay < bound) >= 2 AS responds
    FROM (SELECT *, unnest(range(15, 121, 15)) AS bound FROM emails) GROUP BY customer_id, bound)
SELECT bound::INT AS limit_minutes, coalesce(sum(under), 0)::BIGINT AS n_fast_emails,
       count(*) FILTER (responds) AS n_responders,
       count(*) FILTER (responds::INT <> fast_responder) AS n_changed
FROM range(15, 121, 15) limits(bound)
LEFT JOIN relabelled USING (bound) LEFT JOIN labels USING (customer_id) GROUP BY bound
"""

FAST_RESPONDER_OPENS = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, slot, delay, open_block FROM labelled WHERE fast_responder = 1 AND delay < 60
"""

HABITUAL_OPENS = f"""
WITH {HISTORY_EMAILS}
SELECT customer_id, slot, open_minute, open_block FROM labelled
WHERE fast_responder = 0 AND open_hour BETWEEN 7 AND 23
"""

CUSTOMER_MODEL_TABLE = """
SELECT DISTINCT split, customer_id, x1, x3, fast_responder, (x3 IN (0, 3))::INT AS x3_flag
FROM labelled_emails
"""

OPEN_BLOCK_SHARES = """
SELECT split, count(*) FILTER (open_block = 0) AS n_night,
       count(*) FILTER (open_block = 1) AS n_morning, count(*) FILTER (open_block = 2) AS n_evening,
       n_morning / nullif(n_morning + n_evening, 0) AS morning_share
FROM labelled_emails GROUP BY split
"""

X2_QUANTILE_BINS = f"""
WITH {HISTORY_EMAILS},
cuts AS (
    SELECT 2 AS n_bins, quantile_cont(x2, [0, 0.5, 1]) AS edges FROM emails HAVING count(*) > 0
    UNION ALL
    SELECT 4, quantile_cont(x2, [0, 0.25, 0.5, 0.75, 1]) FROM emails HAVING count(*) > 0),
bins AS (
    SELECT n_bins, bin, edges[bin + 1] AS bin_lo, edges[bin + 2] AS bin_hi
    FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM cuts))
SELECT bins.*, count(x2) AS n_emails, count(DISTINCT customer_id) AS n_customers
FROM bins LEFT JOIN emails ON (x2 > bin_lo OR bin = 0) AND x2 <= bin_hi GROUP BY ALL
"""

CUSTOMER_SEGMENTS = f"WITH {HISTORY_EMAILS}, {SEGMENTS} SELECT * FROM segments"
