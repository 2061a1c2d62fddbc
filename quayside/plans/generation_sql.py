"""DuckDB reference queries for the request-building jobs in :mod:`quayside.plans.generation`."""

from quayside.plans.common_sql import trim_to_null

PROMPT_REQUESTS = f"""
SELECT DISTINCT query_id, {trim_to_null("text")} AS prompt, 'You are a helpful assistant.' AS system_instruction,
       0.1::DOUBLE AS temperature, 0.95::DOUBLE AS top_p, 50 AS top_k, 1 AS candidate_count, 42 AS seed,
       500 AS max_output_tokens, ['STOP!'] AS stop_sequences,
       0::DOUBLE AS presence_penalty, 0::DOUBLE AS frequency_penalty
FROM qa_queries WHERE prompt IS NOT NULL"""

SUMMARY_REQUESTS = """
SELECT file_id, file_name, octet_length(content) AS size_bytes,
       CASE WHEN size_bytes = 0 THEN 'empty' WHEN TRY(decode(content)) IS NULL THEN 'unreadable'
            ELSE 'ready' END AS status,
       CASE WHEN status = 'ready' THEN [TRY(decode(content)), 'Summarize this file.'] END AS contents
FROM stored_files WHERE folder = 'docs' AND ends_with(file_name, '.txt')"""

IMAGE_REQUESTS = """
SELECT file_id, file_name, 'user' AS role, 'Describe this image.' AS instruction, to_base64(content) AS image_base64,
       1::DOUBLE AS temperature, 64 AS top_k, 0.95::DOUBLE AS top_p, '1h' AS keep_alive, false AS think
FROM stored_files WHERE folder = 'images' AND ends_with(file_name, '.jpg') AND octet_length(content) > 0"""
