"""DuckDB SQL reference queries for the exact results in :mod:`mailclock.plans.modelling`."""

from __future__ import annotations

from mailclock.plans.inputs_sql import OPEN_ENTRIES

# Fit logistic regression coefficients b0, b1 and b2 in 20 Newton steps, using Cramer's rule.
_PROPENSITY = """
cases AS (
    SELECT DISTINCT split, customer_id, x1, x3, fast_responder, (x3 IN (0, 3))::INT AS f
    FROM labelled_emails),
newton(step, b0, b1, b2) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, b0 + (c00 * g0 + c01 * g1 + c02 * g2) / det,
           b1 + (c01 * g0 + c11 * g1 + c12 * g2) / det, b2 + (c02 * g0 + c12 * g1 + c22 * g2) / det
    FROM (
        SELECT *, h11 * h22 - h12 * h12 AS c00, h22 * h12 - h01 * h22 AS c01,
               h01 * h12 - h22 * h11 AS c02, h00 * h22 - h22 * h22 AS c11,
               h01 * h22 - h00 * h12 AS c12, h00 * h11 - h01 * h01 AS c22,
               h00 * c00 + h01 * c01 + h22 * c02 AS det
        FROM (
            SELECT step, b0, b1, b2, sum(e) AS g0, sum(e * x1) AS g1, sum(e * f) AS g2,
                   sum(w) AS h00, sum(w * x1) AS h01, sum(w * x1 * x1) AS h11,
                   sum(w * x1 * f) AS h12, sum(w * f) AS h22
            FROM (SELECT *, 1 / (1 + exp(-(b0 + b1 * x1 + b2 * f))) AS p,
                         fast_responder - p AS e, p * (1 - p) AS w
                  FROM newton JOIN cases ON split = 'train' AND step < 20)
            GROUP BY step, b0, b1, b2))),
fitted AS (SELECT [b0, b1, b2] AS b FROM newton WHERE step = 20)"""

_PROBABILITY = """1 / (1 + exp(-list_dot_product(
    (SELECT b FROM fitted), [1, x1, (x3 IN (0, 3))::DOUBLE])))"""


def _auc_sql(score: str, partition_by: str) -> tuple[str, str]:
    """Return SQL expressions for the mid-rank of ``score`` and the Mann-Whitney AUC based on it."""
    n_ties = f"count(*) OVER (PARTITION BY {partition_by}, {score})"
    n_positive = "sum(fast_responder)::DOUBLE"
    return (
        f"rank() OVER (PARTITION BY {partition_by} ORDER BY {score}) + ({n_ties} - 1) / 2 AS mid_rank",
        f"""(sum(mid_rank * fast_responder) - {n_positive} * ({n_positive} + 1) / 2)
            / nullif({n_positive} * sum(1 - fast_responder), 0) AS auc""",
    )


_FEATURE_RANK, _FEATURE_AREA = _auc_sql("v", "split, feature")
_PROBABILITY_RANK, _PROBABILITY_AREA = _auc_sql("p", "split")

FEATURE_AUC = f"""
WITH vals AS (
    SELECT split, fast_responder, unnest(['x1', 'x2', 'x3_flag']) AS feature,
           unnest([x1, x2, (x3 IN (0, 3))::DOUBLE]) AS v
    FROM (SELECT DISTINCT split, customer_id, x1, x2, x3, fast_responder FROM labelled_emails))
SELECT split, feature, count(*) FILTER (fast_responder = 1) AS n_positive,
       count(*) FILTER (fast_responder = 0) AS n_negative, {_FEATURE_AREA}
FROM (SELECT *, {_FEATURE_RANK} FROM vals) GROUP BY split, feature
"""

PROPENSITY_COEFFICIENTS = f"""
WITH RECURSIVE {_PROPENSITY}
SELECT unnest(['intercept', 'x1', 'x3_flag']) AS term, unnest(b) AS coefficient,
       (SELECT count(*) FROM cases WHERE split = 'train') AS n_cases
FROM fitted
"""

PROPENSITY_SCORES = f"""
WITH RECURSIVE {_PROPENSITY}
SELECT *, (fast_prob > 0.5)::INT AS fast_pred
FROM (SELECT split, customer_id, open_minute, (x3 IN (0, 3))::INT AS x3_flag,
             {_PROBABILITY} AS fast_prob
      FROM labelled_emails)
"""

PROPENSITY_VALIDATION = f"""
WITH RECURSIVE {_PROPENSITY}
SELECT split, count(*) AS n_cases, count(*) FILTER (fast_responder = 1) AS n_positive,
       {_PROBABILITY_AREA}, avg(((p > 0.5)::INT = fast_responder)::INT) AS accuracy
FROM (SELECT *, {_PROBABILITY_RANK} FROM (SELECT *, {_PROBABILITY} AS p FROM cases))
GROUP BY split
"""

_WEIGHT = "(CASE WHEN open_minute < prediction THEN 100 ELSE 1 END)"

SEGMENT_BOOSTED_TIMES = f"""
WITH RECURSIVE segmented AS (
    SELECT x3, (x2 > median(x2) OVER ())::INT AS x2_half, open_minute
    FROM labelled_emails WHERE split = 'train' AND open_block IN (1, 2)),
steps(x3, x2_half, round_no, prediction) AS (
    SELECT DISTINCT x3, x2_half, 0, 0::DOUBLE FROM segmented
    UNION ALL
    SELECT x3, x2_half, round_no + 1,
           prediction + 0.3 * sum({_WEIGHT} * (open_minute - prediction)) / sum({_WEIGHT})
    FROM steps JOIN segmented USING (x3, x2_half)
    WHERE round_no < 10 GROUP BY x3, x2_half, round_no, prediction)
SELECT x3, x2_half, round_no, count(*) AS n_rows, prediction,
       avg({_WEIGHT} * pow(open_minute - prediction, 2)) AS mean_loss
FROM steps JOIN segmented USING (x3, x2_half)
WHERE round_no > 0 GROUP BY x3, x2_half, round_no, prediction
"""

# Iteratively reweighted means converge to the expectile within a few iterations.
CUSTOMER_EXPECTILE_TIMES = f"""
WITH RECURSIVE {OPEN_ENTRIES},
daytime AS (SELECT * FROM entries WHERE customer_id IS NOT NULL AND open_hour BETWEEN 7 AND 23),
steps(customer_id, n_opens, prediction, step) AS (
    SELECT customer_id, count(*), avg(open_minute), 0 FROM daytime GROUP BY customer_id
    UNION ALL
    SELECT customer_id, n_opens, sum({_WEIGHT} * open_minute) / sum({_WEIGHT}), step + 1
    FROM steps JOIN daytime USING (customer_id)
    WHERE step < 20 GROUP BY customer_id, n_opens, step)
SELECT customer_id, n_opens, prediction, prediction - 15 AS send_minute FROM steps WHERE step = 20
"""
