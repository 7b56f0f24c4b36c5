"""Brute-force DuckDB reference queries for the corpus reports."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([words[n:n + 4] FOR n IN range(1, len(words) - 3)]) AS content
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT src, dst
    FROM shared JOIN sizes AS one ON one.doc_id = src JOIN sizes AS other ON other.doc_id = dst
    WHERE 100 * common >= 85 * (one.n + other.n - common)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = doc_id
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NORMALIZED_WORD}) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT}, {_NORMALIZED_WORD}) AS words,
           least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, width,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS content
    FROM items WHERE width > 0
), text_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS content
    FROM texts, (SELECT DISTINCT width FROM item_windows)
), hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM text_windows JOIN item_windows USING (content)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
