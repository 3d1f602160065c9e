"""DuckDB SQL reference queries for :mod:`mailclock.plans.exploration`."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from mailclock.plans.inputs_sql import (
    HISTOGRAM,
    HISTORY_EMAILS,
    SEGMENTS,
    day_block_sql,
    clock_hour_sql,
)
from mailclock.schema import FEATURES


def _finite_values_cte(
    table: str, columns: Sequence[str], group_expr: str = "NULL"
) -> str:
    """Build the ``vals(name, grp, v)`` CTE, which unpivots the finite values of ``columns``."""
    selects = (
        f"SELECT '{c}' AS name, {group_expr} AS grp, {c}::DOUBLE AS v FROM {table} WHERE isfinite(v)"
        for c in columns
    )
    return f"vals AS ({' UNION ALL '.join(selects)})"


def _box_stats_sql(subquery: str, keys: str) -> str:
    """Build a query for box plot statistics of column ``v`` in ``subquery``, grouped by ``keys``."""
    within_fences = "v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""
    SELECT {keys}, count(*) AS n_emails, q1, median, q3, min(v) FILTER ({within_fences}) AS whisker_low,
           max(v) FILTER ({within_fences}) AS whisker_high, count(*) FILTER (NOT {within_fences}) AS n_outliers
    FROM ({subquery}) JOIN (
        SELECT {keys}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3
        FROM ({subquery}) GROUP BY {keys}) USING ({keys})
    GROUP BY {keys}, q1, median, q3"""


def _grid_bin_sql(column: str) -> str:
    lo = f"(min({column}::DOUBLE) OVER ())"
    hi = f"(max({column}::DOUBLE) OVER ())"
    bin_index = f"least(floor(({column} - {lo}) * 20 / ({hi} - {lo})), 19)"
    return f"(CASE WHEN {lo} = {hi} THEN 10 ELSE {bin_index} END)::INT"


def _pair_grid_sql(source: str, by: str, columns: Sequence[str]) -> str:
    panels = " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, {by},
                   {_grid_bin_sql(a)} AS bin_a, {_grid_bin_sql(b)} AS bin_b FROM {source}"""
        for a, b in combinations(columns, 2)
    )
    return f"WITH {HISTORY_EMAILS} SELECT *, count(*) AS n_emails FROM ({panels}) GROUP BY ALL"


_AUTO_BIN_COUNTS_CTE = """
sizes AS (
    SELECT name, CASE
        WHEN name = 'open_hour' THEN 24
        WHEN iqr = 0 THEN least(floor(sqrt(n)), 50)
        ELSE least(ceil(span / (2 * iqr / cbrt(n))), 50) END::INT AS bins
    FROM (SELECT name, count(*) AS n, max(v) - min(v) AS span,
                 quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
          FROM vals GROUP BY name))"""

_DENSITY_CURVES_CTE = """
points AS (
    SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 99 AS grid_value
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM (
        SELECT name, grp, count(*) AS n, min(v) AS lo, max(v) AS hi,
               stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM vals GROUP BY name, grp HAVING count(DISTINCT v) > 1))),
curves AS (
    SELECT name, grp, point_no, n, grid_value,
           avg(exp(-pow((grid_value - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS exact,
           CASE WHEN exact < 1e-12 THEN 0 ELSE exact END AS density
    FROM points JOIN vals USING (name, grp) GROUP BY name, grp, point_no, n, grid_value)"""

_FAST_TAIL_CTE = """
tail AS (
    SELECT *, (SELECT quantile_cont(delay, 0.2) FROM emails) AS threshold
    FROM emails WHERE delay < threshold)"""

FEATURE_HISTOGRAMS = f"""
WITH {_finite_values_cte("mail_history", [*FEATURES, "m"])},
sizes(name, bins) AS (VALUES ('x1', 10), ('x2', 10), ('x3', 10), ('m', 15)), {HISTOGRAM}
SELECT name AS column_name, bin, bin_lo, bin_hi, n AS n_customers FROM bars
"""

FEATURE_PAIR_GRID_BY_X3 = f"""
SELECT *, count(*) AS n_customers
FROM (SELECT x3, {_grid_bin_sql("x1")} AS x1_bin, {_grid_bin_sql("x2")} AS x2_bin FROM mail_history
      WHERE isfinite(x1) AND isfinite(x2) AND x3 IS NOT NULL)
GROUP BY ALL
"""

FEATURE_DENSITY_BY_X3 = f"""
WITH {_finite_values_cte("mail_history", ["x1", "x2"], "x3")}, {_DENSITY_CURVES_CTE}
SELECT name AS feature, grp AS x3, point_no, n AS n_values, grid_value, density FROM curves
"""

OPEN_HOUR_COUNTS = f"""
WITH {HISTORY_EMAILS}
SELECT open_hour, count(*) AS n_emails, count(DISTINCT customer_id) AS n_customers,
       (row_number() OVER (ORDER BY count(*) DESC, open_hour))::INT AS frequency_rank
FROM readable GROUP BY open_hour
"""

TIMING_DENSITY_HISTOGRAMS = f"""
WITH {HISTORY_EMAILS}, {_finite_values_cte("emails", ["delay", "sent_minute", "open_hour"])},
{_AUTO_BIN_COUNTS_CTE}, {HISTOGRAM}
SELECT name AS series, bin, bin_lo, bin_hi, n AS n_emails, density FROM bars
"""

FASTEST_FIFTH_EMAILS = f"""
WITH {HISTORY_EMAILS}, {_FAST_TAIL_CTE} SELECT customer_id, slot, delay, threshold FROM tail
"""

FAST_TAIL_DENSITY = f"""
WITH {HISTORY_EMAILS}, {_FAST_TAIL_CTE}, {_finite_values_cte("tail", ["delay"])}, {_AUTO_BIN_COUNTS_CTE}, {HISTOGRAM}
SELECT bin, bin_lo, bin_hi, n AS n_emails, density, n = 0 AS is_empty FROM bars
"""

DELAY_VALUE_GAPS = f"""
WITH {HISTORY_EMAILS}
SELECT minutes AS delay, count(slot) AS n_emails, count(slot) = 0 AS is_gap
FROM (SELECT unnest(range(min(delay), max(delay) + 1))::INT AS minutes FROM emails)
LEFT JOIN emails ON emails.delay = minutes GROUP BY minutes
"""

OPEN_HOUR_BOX_BY_EMAILS_SENT = f"""
WITH {HISTORY_EMAILS} {_box_stats_sql("SELECT n_sent, open_hour AS v FROM emails", "n_sent")}
"""

_SCOPED_DELAYS = """
    SELECT 'all' AS scope, open_block, delay AS v FROM emails
    UNION ALL SELECT 'same_day', open_block, delay FROM emails WHERE open_minute >= sent_minute"""

DELAY_BOX_BY_BLOCK = (
    f"WITH {HISTORY_EMAILS} {_box_stats_sql(_SCOPED_DELAYS, 'scope, open_block')}"
)

_HOURS_BY_QUARTILE = """
    SELECT (x2 > q[1])::INT + (x2 > q[2])::INT + (x2 > q[3])::INT AS x2_quartile, open_hour AS v
    FROM (SELECT *, (SELECT quantile_cont(x2, [0.25, 0.5, 0.75]) FROM emails) AS q FROM emails)"""

OPEN_HOUR_BOX_BY_X2_QUARTILE = (
    f"WITH {HISTORY_EMAILS} {_box_stats_sql(_HOURS_BY_QUARTILE, 'x2_quartile')}"
)

EMAIL_PAIR_GRID_BY_BLOCK = _pair_grid_sql("emails", "open_block", [*FEATURES, "delay"])

EMAIL_PAIR_GRID_BY_LABEL = _pair_grid_sql("labelled", "fast_responder", FEATURES)

HABITUAL_PAIR_GRID = _pair_grid_sql(
    "labelled WHERE fast_responder = 0 AND open_block IN (1, 2)", "open_block", FEATURES
)

_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT fast_responder, '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_emails,
               avg({a}) AS mean_a, avg({b}) AS mean_b,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                   AS correlation
        FROM labelled GROUP BY fast_responder"""
    for a, b in combinations(FEATURES, 2)
)

FEATURE_CORRELATIONS_BY_LABEL = f"WITH {HISTORY_EMAILS} {_CORRELATIONS}"

OPEN_HOUR_DENSITY_BY_SEGMENT = f"""
WITH {HISTORY_EMAILS}, {SEGMENTS},
vals AS (
    SELECT unnest(['x2_half', 'segment']) AS name, unnest([x2_half, segment]) AS grp,
           open_hour::DOUBLE AS v
    FROM emails JOIN segments USING (customer_id)), {_DENSITY_CURVES_CTE}
SELECT name AS group_kind, grp AS group_no, point_no, n AS n_emails, grid_value, density FROM curves
"""

EMAIL_FEATURE_DENSITIES = f"""
WITH {HISTORY_EMAILS},
grouped AS (
    SELECT {{kind: 'block', number: open_block}} AS grp, * FROM labelled
    UNION ALL SELECT {{kind: 'label', number: fast_responder}}, * FROM labelled
    UNION ALL SELECT {{kind: 'habitual', number: open_block}}, * FROM labelled
    WHERE fast_responder = 0 AND open_block > 0),
vals AS (
    SELECT unnest(['x1', 'x2', 'x3']) AS name, grp, unnest([x1, x2, x3]) AS v FROM grouped),
{_DENSITY_CURVES_CTE}
SELECT grp.kind AS group_kind, grp.number AS group_no, name AS feature, point_no, n AS n_emails,
       grid_value, density
FROM curves
"""

DELAY_DENSITY_BY_BLOCK = f"""
WITH {HISTORY_EMAILS}, {_finite_values_cte("emails", ["delay"], "open_block")}, {_DENSITY_CURVES_CTE}
SELECT grp AS open_block, point_no, n AS n_emails, grid_value, density FROM curves
"""

# Exact distinct counts that approx_customers_by_open_hour estimates.
EXACT_CUSTOMERS_BY_OPEN_HOUR = f"""
SELECT period_kind, period_no, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM (SELECT customer_id, unnest(['hour', 'block']) AS period_kind,
             unnest([open_hour, {day_block_sql("open_hour")}]) AS period_no
      FROM (SELECT customer_id, {clock_hour_sql("open_clock")} AS open_hour FROM mail_opens)
      WHERE customer_id IS NOT NULL AND open_hour >= 0)
GROUP BY ALL
"""

_COMPARED_COLUMNS = [*FEATURES, "n_sent", "open_minute", "open_block", "fast_responder"]

TRAIN_TEST_DISTRIBUTIONS = f"""
WITH {_finite_values_cte("labelled_emails", _COMPARED_COLUMNS, "split")},
sizes AS (SELECT DISTINCT name, 10 AS bins FROM vals), {HISTOGRAM},
sides AS (
    SELECT name AS column_name, bin, bin_lo, bin_hi, count(*) FILTER (grp = 'train') AS train_rows,
           count(*) FILTER (grp = 'test') AS test_rows
    FROM bars LEFT JOIN binned USING (name, bin) GROUP BY ALL)
SELECT *, train_rows / nullif(sum(train_rows) OVER (PARTITION BY column_name), 0) AS train_share,
       test_rows / nullif(sum(test_rows) OVER (PARTITION BY column_name), 0) AS test_share
FROM sides
"""
