"""DuckDB reference queries for the jobs in :mod:`quayside.plans.feeds`."""

from quayside.plans.common_sql import parse_double, parse_integer


def _valid_responses(feed: str, path: str) -> str:
    """Build a subquery for HTTP 200 responses with an array of objects at JSON ``path``, exposed as ``records``."""
    return f"""(
    SELECT * FROM (SELECT *, TRY(json_extract(body, '{path}[*]')) AS records FROM feed_responses
                   WHERE feed = '{feed}' AND http_status = 200 AND TRY(json_type(body, '{path}')) = 'ARRAY')
    WHERE len([each FOR each IN records IF json_type(each) = 'OBJECT']) = len(records))"""


def _extract_text_fields(*names: str) -> str:
    return ", ".join(f"record ->> '{name}' AS {name}" for name in names)


_LATEST_FIRST = "ORDER BY fetched_at DESC, response_id DESC"
_ELEMENTS = "unnest(range(len(records)))::INT AS pos, unnest(records) AS record"

_ROUTES_CTE = f"""
good AS (
    SELECT *, {parse_integer("TRY(body ->> '$.result.count')", "BIGINT")} AS record_count
    FROM {_valid_responses("routes", "$.result.results")} WHERE record_count >= 0
),
counts AS (
    SELECT feed_key, record_count, (record_count + 999) // 1000 AS page_count FROM good WHERE page_limit = 1
    QUALIFY row_number() OVER (PARTITION BY feed_key {_LATEST_FIRST}) = 1
),
pages AS (
    SELECT feed_key, (page_offset // 1000 + 1)::INT AS page_no, records FROM good JOIN counts USING (feed_key)
    WHERE page_limit = 1000 AND page_offset % 1000 = 0 AND page_offset BETWEEN 0 AND counts.record_count - 1
    QUALIFY row_number() OVER (PARTITION BY feed_key, page_offset {_LATEST_FIRST}) = 1
),
stops AS (
    SELECT feed_key, page_no, pos, {parse_integer("record ->> 'stop_id'", "BIGINT")} AS stop_id,
           {_extract_text_fields("district", "route", "arrives", "latitude", "longitude")}
    FROM (SELECT feed_key, page_no, {_ELEMENTS} FROM pages)
)"""

CAFES = f"""
WITH latest AS (
    SELECT * FROM {_valid_responses("cafes", "$")} QUALIFY row_number() OVER (PARTITION BY feed_key {_LATEST_FIRST}) = 1
)
SELECT feed_key, response_id, pos, {_extract_text_fields("id", "city", "name", "address", "url", "socket", "latitude", "longitude")}
FROM (SELECT feed_key, response_id, {_ELEMENTS} FROM latest)"""

CAFE_POINTS = f"""
SELECT *, concat_ws(chr(10), nullif(name, ''), nullif(url, '')) AS label
FROM (SELECT feed_key, pos, id, city, name, address, url,
             {parse_double("latitude")} AS latitude, {parse_double("longitude")} AS longitude FROM ({CAFES}))
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"""

ROUTE_STOPS = f"WITH {_ROUTES_CTE} SELECT * FROM stops"

ROUTE_COVERAGE = f"""
WITH {_ROUTES_CTE}
SELECT feed_key, record_count, page_count, count(page_no) AS pages_found,
       (count(page_no) = page_count) IS TRUE AS complete
FROM (SELECT DISTINCT feed_key FROM feed_responses WHERE feed = 'routes')
LEFT JOIN counts USING (feed_key) LEFT JOIN pages USING (feed_key)
GROUP BY feed_key, record_count, page_count"""

CLAMPED_ROUTE_PAGES = f"""
WITH {_ROUTES_CTE},
served AS (
    SELECT feed_key, asked_page, least(greatest(asked_page, 1), page_count)::INT AS page_no
    FROM counts, unnest([0, 2, 99]) AS _(asked_page)
)
SELECT * FROM served JOIN stops USING (feed_key, page_no)"""
