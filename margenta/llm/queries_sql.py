"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = "coalesce(text, '')"
_LINE_KEY = _LOWERCASE_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEMPLATE.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

DEDUPLICATED_LINES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split({_TEXT}, chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM texts
), keyed AS (
    SELECT *, {_LINE_KEY} AS line_key FROM lines
), shared AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT line_key, doc_id FROM keyed WHERE length(line_key) >= 20)
    GROUP BY line_key HAVING count(*) >= 3
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark
), windows AS (
    SELECT item, words[place:place + size - 1] AS phrase
    FROM items, range(1, len(words) - size + 2) AS places(place) WHERE size > 0
), phrases AS (
    SELECT row_no, size, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
), hit_words AS (
    SELECT row_no, item, unnest(range(place, place + size)) AS word_no
    FROM phrases JOIN windows USING (phrase) WHERE len(phrase) = size
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS hit, count(DISTINCT item) AS found,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""
