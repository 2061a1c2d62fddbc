"""Brute-force DuckDB reference queries that compute the expected results of the corpus jobs."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

CONTAMINATION_REPORT = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words, least(len(words), 10) AS size
    FROM benchmark
),
wanted AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (SELECT doc_id, item_id, unnest(range(first, first + size)) AS place FROM phrases JOIN wanted USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

COPIED_PASSAGE_REPORT = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
phrases AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 49)) AS first,
        unnest([array_to_string(words[i:i + 49], ' ') FOR i IN generate_series(1, len(words) - 49)]) AS phrase
    FROM texts
),
copied AS (SELECT doc_id, first FROM phrases QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id),
removed AS (SELECT doc_id, unnest(range(first, first + 50)) AS place FROM copied),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
