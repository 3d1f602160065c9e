"""Brute-force DuckDB SQL reference implementations of the corpus reports, used by the tests."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# All n-grams of length ``size`` in the word array ``w``.
_NGRAMS_SQL = (
    "[array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS w
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS w, least(len(w), 13) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
           unnest({_NGRAMS_SQL}) AS run
    FROM items WHERE size > 0
), runs AS (
    SELECT row_no, size, unnest(range(1, len(w) - size + 2)) AS start,
           unnest({_NGRAMS_SQL}) AS run
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w)
), hit_words AS (
    SELECT row_no, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (size, run)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN}) AS w, least(len(w), 3) AS size
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest({_NGRAMS_SQL}) AS shingle FROM docs WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, links.other FROM reach JOIN links ON reach.other = links.one
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM docs LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

QUALITY_COUNTS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, {_WORD_PATTERN}) AS w,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), runs AS (
    SELECT row_no, unnest(range(1, len(w) - 1)) AS start,
           unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS run
    FROM docs
), twins AS (
    SELECT row_no, start FROM runs QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(start, start + 3)) AS place FROM twins) GROUP BY row_no
)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (row_no)
"""

# Water-filling: order sources by when they reach their repeat cap. At each position, assume all
# earlier sources are capped and divide the remaining budget by the remaining weight. The maximum
# over all positions is the number of words per unit of weight.
MIX_TARGETS = f"""
WITH docs AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})) AS size
    FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM docs GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER rest - 2 * sum(source_size) OVER ()) / sum(weight) OVER rest n
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(n) FROM levels)) AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
"""

URL_RULE_MATCHES = f"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text, {_LOWER_TEXT_SQL} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
) AS rule
FROM parts
"""
