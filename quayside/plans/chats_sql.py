"""DuckDB reference queries for the jobs in :mod:`quayside.plans.chats`."""

from quayside.plans.common_sql import json_file_records, trim_to_null

_REQUESTS_CTE = f"""
chunks AS (SELECT DISTINCT * FROM chat_events WHERE kind = 'chunk' AND seq >= 1),
replies AS (
    SELECT conv_id, request_id, chunk_count, string_agg(coalesce(text, ''), '' ORDER BY seq) AS reply
    FROM chunks JOIN (SELECT conv_id, request_id, min(seq) AS chunk_count FROM chunks WHERE done GROUP BY ALL)
    USING (conv_id, request_id)
    WHERE seq <= chunk_count GROUP BY conv_id, request_id, chunk_count HAVING count(*) = chunk_count
),
prompts AS (
    SELECT DISTINCT conv_id, request_id, {trim_to_null("text")} AS prompt FROM chat_events
    WHERE seq = 0 AND kind = 'prompt' AND prompt IS NOT NULL
),
clears AS (SELECT conv_id, request_id FROM chat_events WHERE seq = 0 AND kind = 'clear'),
entries AS (
    SELECT conv_id, NULL::BIGINT AS request_id, turn AS place, role, text FROM chat_turns
    UNION ALL
    SELECT conv_id, request_id, unnest([0, 1]), unnest(['user', 'model']), unnest([prompt, reply])
    FROM prompts JOIN replies USING (conv_id, request_id)
)"""

_TURN_EXPR = """
if(request_id IS NULL, place,
   coalesce(max(place) FILTER (request_id IS NULL) OVER (PARTITION BY conv_id), -1)
   + count(request_id) OVER (PARTITION BY conv_id ORDER BY request_id, place))"""

_MESSAGE_EXPR = "{'role': if(role = 'model', 'assistant', role), 'content': text}"

COMPLETE_REPLIES = f"WITH {_REQUESTS_CTE} SELECT * FROM replies"

UNFINISHED_REPLIES = f"""
WITH {_REQUESTS_CTE}
SELECT conv_id, request_id, prompt, count(seq)::INT AS chunks_seen,
       CASE WHEN count(seq) = 0 THEN 'no_reply' WHEN bool_or(done) THEN 'gap' ELSE 'cut_off' END AS reason,
       coalesce(string_agg(text, '' ORDER BY seq) FILTER (seq = place), '') AS partial_reply
FROM prompts ANTI JOIN replies USING (conv_id, request_id)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY conv_id, request_id ORDER BY seq) AS place FROM chunks)
USING (conv_id, request_id)
GROUP BY conv_id, request_id, prompt"""

TRANSCRIPTS = f"WITH {_REQUESTS_CTE} SELECT conv_id, {_TURN_EXPR} AS turn, role, text, request_id FROM entries"

CURRENT_HISTORIES = f"""
WITH {_REQUESTS_CTE}
SELECT conv_id, {_TURN_EXPR} AS turn, role, text FROM entries e
WHERE NOT EXISTS (FROM clears c WHERE c.conv_id = e.conv_id
                  AND (e.request_id IS NULL OR c.request_id > e.request_id))"""

CHAT_REQUESTS = f"""
WITH {_REQUESTS_CTE},
asked AS (
    SELECT *, (SELECT max(c.request_id) FROM clears c
               WHERE c.conv_id = p.conv_id AND c.request_id < p.request_id) AS since
    FROM prompts p
),
sent AS (
    SELECT a.conv_id, a.request_id, e.request_id AS source, place, role, text
    FROM asked a JOIN entries e USING (conv_id)
    WHERE (e.request_id IS NULL OR e.request_id < a.request_id) AND (since IS NULL OR e.request_id > since)
    UNION ALL SELECT conv_id, request_id, request_id, 0, 'user', prompt FROM prompts
)
SELECT conv_id, request_id, count(*)::INT AS message_count,
       list({_MESSAGE_EXPR} ORDER BY source NULLS FIRST, place) AS messages
FROM sent GROUP BY ALL"""

CHAT_MESSAGES = f"""
SELECT conv_id, count(*)::INT AS message_count, list({_MESSAGE_EXPR} ORDER BY turn) AS messages
FROM chat_turns GROUP BY ALL"""

CONTENT_PARTS = """
SELECT conv_id, coalesce(list({'role': role, 'parts': [{'text': text}]} ORDER BY turn) FILTER (kept), []) AS contents,
       (count(*) FILTER (kept IS NOT TRUE))::INT AS dropped_turns
FROM (SELECT *, role IN ('user', 'model') AS kept FROM chat_turns) GROUP BY ALL"""

HISTORY_FILE_TURNS = f"""
SELECT file_id, pos AS turn, record ->> 'role' AS role, record ->> 'text' AS text FROM {json_file_records("history")}"""
