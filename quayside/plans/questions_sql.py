"""DuckDB reference queries for the jobs in :mod:`quayside.plans.questions`."""

from quayside.plans.common_sql import json_file_records


def _with_vector_norms(relation: str) -> str:
    """Build a subquery that deduplicates rows and adds ``vector``, ``norm``, ``unit_vector`` and a ``usable`` flag."""
    return f"""(
    SELECT *, CASE WHEN norm = 0 THEN vector WHEN norm > 0 THEN [x / norm FOR x IN vector] END AS unit_vector,
           len(vector) = 64 AND norm IS NOT NULL AS usable
    FROM (SELECT *, CASE WHEN len([x FOR x IN vector IF isfinite(x)]) = len(vector)
                         THEN sqrt(coalesce(list_sum([x * x FOR x IN vector]), 0)) END AS norm
          FROM (SELECT DISTINCT *, embedding::DOUBLE[] AS vector FROM {relation})))"""


def _valid_vectors(relation: str) -> str:
    return f"(SELECT * FROM {_with_vector_norms(relation)} WHERE usable)"


def _bigram_counts(relation: str, key: str, text_col: str) -> str:
    """Build a subquery that returns ``key`` and a hashed bigram count ``embedding`` for rows with non-null text."""
    return f"""(
    WITH points AS (SELECT {key}, [unicode(c) FOR c IN string_split({text_col}, '')] AS p
                    FROM {relation} WHERE {text_col} IS NOT NULL),
    pairs AS (SELECT {key}, (31 * unnest(p[:-2]) + unnest(p[2:])) % 64 AS place FROM points),
    counts AS (SELECT {key}, place, count(*) AS n FROM pairs GROUP BY ALL)
    SELECT {key}, list(coalesce(n, 0)::DOUBLE ORDER BY place) AS embedding
    FROM (SELECT {key}, unnest(range(64)) AS place FROM points) LEFT JOIN counts USING ({key}, place) GROUP BY ALL)"""


_FILE_INDEX_CTE = f"""
records AS (
    SELECT row_number() OVER (ORDER BY file_id, pos) - 1 AS doc_id, file_id, pos::INT AS pos,
           record ->> 'Q' AS question, record ->> 'A' AS answer
    FROM {json_file_records("qa")}
),
indexed AS (SELECT * FROM records JOIN {_with_vector_norms(_bigram_counts("records", "doc_id", "question"))} USING (doc_id))"""

UNIT_VECTORS = f"SELECT doc_id, len(vector)::INT AS dims, norm, unit_vector FROM {_with_vector_norms('qa_entries')}"

PAIR_COSINES = """
WITH pairs AS (
    SELECT a.doc_id, a.see_also_id, a.embedding[:len(b.embedding)]::DOUBLE[] AS x,
           b.embedding[:len(a.embedding)]::DOUBLE[] AS y
    FROM qa_entries a LEFT JOIN qa_entries b ON a.see_also_id = b.doc_id WHERE a.see_also_id IS NOT NULL
)
SELECT doc_id, see_also_id,
       CASE WHEN x IS NULL OR y IS NULL OR len([v FOR v IN x || y IF isfinite(v)]) < 2 * len(x) THEN NULL
            WHEN lengths > 0 THEN list_sum([v * y[i] FOR v, i IN x]) / lengths ELSE 0 END AS cosine
FROM (SELECT *, sqrt(list_sum([v * v FOR v IN x]) * list_sum([v * v FOR v IN y])) AS lengths FROM pairs)"""

DOCUMENT_VECTORS = f"""
SELECT doc_id, embedding FROM documents LEFT JOIN {_bigram_counts("documents", "doc_id", "text")} USING (doc_id)"""

FILE_INDEX = f"WITH {_FILE_INDEX_CTE} SELECT doc_id, file_id, pos, question, unit_vector AS embedding FROM indexed"

FILE_INDEX_ANSWERS = f"""
WITH {_FILE_INDEX_CTE},
scores AS (
    SELECT query_id, doc_id, list_inner_product(q.embedding, unit_vector) AS score, question, answer
    FROM {_bigram_counts("(SELECT DISTINCT * FROM qa_queries)", "query_id", "text")} q, indexed
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id))::INT AS hit_rank,
       doc_id, score, question, answer
FROM scores QUALIFY hit_rank <= 3"""

APPENDED_INDEX = f"""
SELECT doc_id, if(epoch(added_at) < epoch(TIMESTAMP '2025-03-16'), 1, 2) AS load_no, unit_vector AS embedding
FROM {_valid_vectors("qa_entries")}"""

INDEX_STATUSES = f"""
SELECT doc_id,
       CASE WHEN vector IS NULL THEN 'no_vector' WHEN len(vector) != 64 THEN 'wrong_dimension'
            WHEN norm IS NULL THEN 'bad_value' ELSE 'indexed' END AS status,
       if(usable, unit_vector, NULL) AS embedding
FROM {_with_vector_norms("qa_entries")}"""

BEST_ANSWERS = f"""
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS hit_rank,
       doc_id, score, question, answer
FROM (SELECT query_id, doc_id, list_inner_product(q.vector, e.unit_vector) AS score, question, answer
      FROM {_valid_vectors("qa_queries")} q, {_valid_vectors("qa_entries")} e)
QUALIFY hit_rank <= 3"""

EUCLIDEAN_NEIGHBOURS = f"""
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY squared_distance, doc_id))::INT AS hit_rank,
       doc_id, squared_distance
FROM (SELECT query_id, doc_id, list_distance(q.vector, e.vector) ** 2 AS squared_distance
      FROM {_valid_vectors("qa_queries")} q, {_valid_vectors("qa_entries")} e)
QUALIFY hit_rank <= 3"""

SELF_JOIN_NEIGHBOURS = f"""
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbour_id))::INT AS hit_rank,
       neighbour_id, score
FROM (SELECT a.vec_id, b.vec_id AS neighbour_id, list_inner_product(a.vector, b.vector) AS score
      FROM {_valid_vectors("embeddings")} a JOIN {_valid_vectors("embeddings")} b ON a.vec_id != b.vec_id)
QUALIFY hit_rank <= 3"""
