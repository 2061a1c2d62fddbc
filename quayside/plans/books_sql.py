"""DuckDB reference queries for the clause and literal search jobs in :mod:`quayside.plans.books`."""

CLAUSES = r"""
WITH pieces AS (
    SELECT book_id, unnest(parts) AS clause, generate_subscripts(parts, 1) AS place
    FROM (SELECT book_id, regexp_split_to_array(text, '[\n,.\x{FF0C}\x{3002}\x{3000}]') AS parts FROM books)
),
placed AS (SELECT *, sum(length(clause) + 1) OVER (PARTITION BY book_id ORDER BY place) AS passed FROM pieces)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY place) - 1)::INT AS clause_no,
       (passed - length(clause) - 1)::INT AS span_start, clause
FROM placed WHERE clause != ''"""

SPEECH_MANIFEST = f"""
SELECT clause, count(*) AS occurrences, count(DISTINCT book_id) AS book_count, 'zh-TW' AS lang,
       replace(url_encode(clause), '%2F', '/') AS encoded, sha256('zh-TW' || chr(10) || clause) || '.mp3' AS file_name
FROM ({CLAUSES}) GROUP BY clause"""

LITERAL_SPANS = """
WITH gaps AS (
    SELECT book_id, rule_id, length(term) AS width, length(unnest(parts)) AS gap, generate_subscripts(parts, 1) AS place
    FROM (SELECT book_id, rule_id, term, string_split(lower(text), lower(term))[:-2] AS parts
          FROM books, highlight_rules
          WHERE kind = 'literal' AND term != '')
),
spans AS (SELECT *, (sum(gap + width) OVER (PARTITION BY book_id, rule_id ORDER BY place))::INT AS span_stop FROM gaps)
SELECT book_id, rule_id, (span_stop - width)::INT AS span_start, span_stop,
       substring(text, span_start + 1, width) AS matched
FROM spans JOIN books USING (book_id)"""
