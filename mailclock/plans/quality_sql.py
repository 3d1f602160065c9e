"""DuckDB SQL reference queries for :mod:`mailclock.plans.quality`."""

from __future__ import annotations

from mailclock.plans.inputs_sql import SLOT_ROWS, clock_minute_sql
from mailclock.schema import CLOCK_COLUMNS, SLOTS

_EXPORTS_CTE = r"""
cells AS (
    SELECT file_name, line_no, unnest(parts) AS cell, unnest(range(len(parts))) AS place
    FROM (SELECT *, string_split(line_text, ',') AS parts FROM export_lines WHERE line_text <> '')),
names AS (
    SELECT file_name, place, cell AS name,
           TRY_CAST(regexp_extract(cell, '^T[SO](0|[1-9][0-9]?)$', 1) AS INT) AS suffix
    FROM cells WHERE line_no = 1),
suffixes AS (
    SELECT file_name, suffix, count(DISTINCT name) AS sides,
           row_number() OVER (PARTITION BY file_name ORDER BY suffix) AS slot
    FROM names WHERE suffix IS NOT NULL GROUP BY file_name, suffix),
headers AS (
    SELECT file_name, coalesce(columns, 0)::INT AS n_columns, coalesce(pairs, 0)::INT AS n_pairs,
           coalesce(singles, 0)::INT AS n_unpaired, first_slot,
           coalesce(numbers = 4 AND pairs BETWEEN 1 AND 15 AND singles = 0 AND strange = 0
                    AND columns = different, false) AS is_valid,
           n_data_lines
    FROM (SELECT file_name, count(*) FILTER (line_no <> 1 AND line_text <> '') AS n_data_lines
          FROM export_lines GROUP BY file_name)
    LEFT JOIN (SELECT file_name, count(*) AS columns, count(DISTINCT name) AS different,
                      count(*) FILTER (name IN ('X1', 'X2', 'X3', 'M')) AS numbers,
                      columns - numbers - count(suffix) AS strange
               FROM names GROUP BY file_name) USING (file_name)
    LEFT JOIN (SELECT file_name, count(*) FILTER (sides = 2) AS pairs,
                      count(*) FILTER (sides = 1) AS singles, min(suffix) AS first_slot
               FROM suffixes GROUP BY file_name) USING (file_name)),
named_cells AS (
    SELECT file_name, line_no, name, slot, nullif(nullif(cell, ''), 'NaN') AS value
    FROM cells LEFT JOIN names USING (file_name, place) LEFT JOIN suffixes USING (file_name, suffix)
    WHERE line_no <> 1),
verdicts AS (
    SELECT file_name, line_no, CASE
        WHEN NOT is_valid THEN 'bad_header'
        WHEN count(*) <> n_columns THEN 'cell_count'
        WHEN bool_or(value IS NOT NULL AND NOT coalesce(CASE
            WHEN name IN ('X1', 'X2') THEN isfinite(TRY_CAST(value AS DOUBLE))
                AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            WHEN name IN ('X3', 'M') THEN TRY_CAST(value AS INT) IS NOT NULL
                AND regexp_full_match(value, '[+-]?[0-9]+')
            ELSE true END, false)) THEN 'bad_number' END AS reason
    FROM named_cells JOIN headers USING (file_name)
    GROUP BY file_name, line_no, is_valid, n_columns)"""

EXPORT_HEADER_CHECK = f"WITH {_EXPORTS_CTE} SELECT * FROM headers"

EXPORT_REJECTED_LINES = f"""
WITH {_EXPORTS_CTE}
SELECT file_name, line_no, reason, line_text
FROM verdicts JOIN export_lines USING (file_name, line_no) WHERE reason IS NOT NULL
"""

_CLOCK_CELLS = ", ".join(
    f"max(value) FILTER (name LIKE '{prefix.upper()}%' AND slot = {slot}) AS {prefix}{slot}"
    for prefix in ("ts", "to")
    for slot in SLOTS
)

INGEST_HISTORY_EXPORTS = f"""
WITH {_EXPORTS_CTE}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS customer_id, file_name, line_no,
       (max(value) FILTER (name = 'X1'))::DOUBLE AS x1,
       (max(value) FILTER (name = 'X2'))::DOUBLE AS x2,
       (max(value) FILTER (name = 'X3'))::INT AS x3,
       (max(value) FILTER (name = 'M'))::INT AS m, {_CLOCK_CELLS}
FROM named_cells JOIN verdicts USING (file_name, line_no)
WHERE reason IS NULL GROUP BY file_name, line_no
"""

_HISTORY_TYPES = {
    "customer_id": "bigint",
    "x1": "double",
    "x2": "double",
    "x3": "int",
    "m": "int",
}
_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
        count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if data_type == "double" else ""}) AS n
        FROM mail_history"""
    for name, data_type in (
        _HISTORY_TYPES | dict.fromkeys(CLOCK_COLUMNS, "string")
    ).items()
)

HISTORY_PROFILE = f"""
SELECT column_name, data_type, n_rows, n_rows - n AS n_present, n AS n_missing, n > 0 AS has_missing
FROM ({_COLUMN_COUNTS})
"""

CLOCK_RANGE_AUDIT = f"""
WITH {SLOT_ROWS},
clocks AS (
    SELECT customer_id, 'sent' AS kind, slot, sent_clock AS clock FROM slots
    UNION ALL SELECT customer_id, 'open', slot, open_clock FROM slots),
columns AS (SELECT kind, unnest({list(SLOTS)}) AS slot FROM (VALUES ('sent'), ('open')) t(kind))
SELECT kind, slot, count(customer_id) FILTER (clock IS NULL) AS n_null,
       count(*) FILTER (clock IS NOT NULL AND minutes IS NULL) AS n_unreadable,
       count(*) FILTER (minutes < 0) AS n_below,
       count(*) FILTER (minutes BETWEEN 0 AND 1439) AS n_inside,
       count(*) FILTER (minutes > 1439) AS n_above
FROM columns LEFT JOIN (SELECT *, {clock_minute_sql("clock")} AS minutes FROM clocks) USING (kind, slot)
GROUP BY kind, slot
"""

SLOT_COUNT_AUDIT = f"""
WITH {SLOT_ROWS}
SELECT customer_id, CASE
         WHEN n_sent IS NULL OR n_sent NOT BETWEEN 1 AND 15 THEN 'bad_m'
         WHEN bool_or(slot > n_sent AND coalesce(sent_clock, open_clock) IS NOT NULL)
           THEN 'beyond_m'
         WHEN bool_or(slot <= n_sent AND sent_clock IS NULL) THEN 'missing_send'
         WHEN bool_or(slot <= n_sent AND open_clock IS NULL) THEN 'missing_open' END AS problem,
       n_sent AS m, count(sent_clock)::INT AS n_sends, count(open_clock)::INT AS n_opens,
       count(sent_clock || open_clock)::INT AS n_pairs
FROM slots GROUP BY customer_id, n_sent HAVING problem IS NOT NULL
"""

LOG_RECONCILIATION = """
WITH sent AS (SELECT customer_id, slot, count(*) AS sends FROM mail_sends GROUP BY ALL),
opened AS (SELECT customer_id, slot, count(*) AS opens FROM mail_opens GROUP BY ALL)
SELECT customer_id, count(sends) AS n_sent, count(sends + opens) AS n_opened,
       n_sent - n_opened AS n_unopened, count(opens) - n_opened AS n_orphan_opens,
       coalesce(sum(sends - 1), 0)::BIGINT AS n_extra_sends,
       coalesce(sum(opens - 1), 0)::BIGINT AS n_extra_opens, count(known) > 0 AS is_known
FROM sent FULL JOIN opened USING (customer_id, slot)
LEFT JOIN (SELECT customer_id, 1 AS known FROM recipients) USING (customer_id)
WHERE customer_id IS NOT NULL AND slot IS NOT NULL GROUP BY customer_id
"""

SPLIT_LEAKAGE_CHECK = """
WITH marked AS (
    SELECT *, split = 'test' AND customer_id IN (
        SELECT customer_id FROM labelled_emails WHERE split = 'train') AS leaked
    FROM labelled_emails)
SELECT count(DISTINCT customer_id) FILTER (split = 'train') AS train_customers,
       count(DISTINCT customer_id) FILTER (split = 'test') AS test_customers,
       count(DISTINCT customer_id) FILTER (leaked) AS shared_customers,
       count(*) FILTER (leaked) AS leaked_test_rows, leaked_test_rows > 0 AS has_leak
FROM marked
"""
