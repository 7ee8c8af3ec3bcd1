"""DuckDB reference implementations of the queries expressible in SQL. Not run by the library."""

from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[n:n + size - 1], ' ')
                                  FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[n:n + size - 1], ' ')
                   FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word
    FROM phrases JOIN windows USING (size, phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

LINE_DEDUP_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split({_TEXT_SQL}, chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS line_key
    FROM lines),
shared AS (
    SELECT line_key, max(doc_id) AS holder FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> holder) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                           FILTER (doc_id = coalesce(holder, doc_id)), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (line_key)
GROUP BY doc_id
"""

EXACT_DEDUP_SQL = f"""
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY length({_TEXT_SQL}) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace({_TEXT_SQL}, '{_WHITESPACE_PATTERN}', '', 'g') AS content FROM documents)
"""
