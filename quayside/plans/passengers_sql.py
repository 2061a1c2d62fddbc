"""DuckDB reference queries for the jobs in :mod:`quayside.plans.passengers`."""

from quayside.plans.common_sql import body_field, parse_double, parse_integer

_VALUE_COLUMNS = (
    "survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked"
)
_FIELDS = [
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
]
_CASE_FOLD_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_MATCHES_CTE = f"""
searches AS (
    SELECT DISTINCT seq, term, greatest(page_no, 1) AS page_no, coalesce(per_page, 20) AS per_page
    FROM api_requests WHERE op = 'list'
),
terms AS (SELECT DISTINCT term, '%' || translate(coalesce(term, ''), {_CASE_FOLD_ARGS}) || '%' AS pattern FROM searches),
names AS MATERIALIZED (SELECT *, translate(name, {_CASE_FOLD_ARGS}) AS folded FROM passengers),
found AS MATERIALIZED (SELECT term AS found_by, names.* FROM terms JOIN names ON folded LIKE pattern),
matches AS (SELECT * FROM searches JOIN found ON term IS NOT DISTINCT FROM found_by)"""

_CHANGES_CTE = f"""
changes AS (
    SELECT DISTINCT seq, op, passenger_id,
           {parse_integer(body_field("Survived"))} AS survived, {parse_integer(body_field("Pclass"))} AS pclass,
           {body_field("Name")} AS name, {body_field("Sex")} AS sex, {parse_double(body_field("Age"))} AS age,
           {parse_integer(body_field("SibSp"))} AS sibsp, {parse_integer(body_field("Parch"))} AS parch,
           {body_field("Ticket")} AS ticket, {parse_double(body_field("Fare"))} AS fare,
           {body_field("Cabin")} AS cabin, {body_field("Embarked")} AS embarked,
           list_has_all(TRY(json_keys(body)), {_FIELDS}) IS TRUE AS complete,
           (complete AND survived IN (0, 1) AND pclass IN (1, 2, 3) AND length(name) <= 100
            AND sex IN ('male', 'female') AND ({body_field("Age")} IS NULL OR age BETWEEN 0 AND 120)
            AND sibsp >= 0 AND parch >= 0 AND length(ticket) <= 30 AND fare >= 0
            AND (cabin IS NULL OR length(cabin) <= 30) AND (embarked IS NULL OR embarked IN ('C', 'Q', 'S'))
           ) IS TRUE AS valid
    FROM api_requests WHERE op IN ('insert', 'update', 'delete')
)"""

_VERSIONS_CTE = f"""{_CHANGES_CTE},
judged AS (
    SELECT c.*, coalesce(
               (SELECT arg_max(e.op = 'insert', e.seq) FROM changes e WHERE e.passenger_id = c.passenger_id
                AND e.seq < c.seq AND (e.op = 'delete' OR e.op = 'insert' AND e.valid)),
               c.passenger_id IN (SELECT passenger_id FROM passengers), false) AS live
    FROM changes c
),
outcomes AS (
    SELECT *,
           CASE WHEN op = 'insert' THEN if(valid AND NOT live AND passenger_id IS NOT NULL, 'created', 'rejected')
                WHEN op = 'delete' THEN if(live, 'deleted', 'not_found')
                WHEN NOT complete THEN 'rejected' WHEN NOT live THEN 'not_found'
                ELSE if(valid, 'updated', 'rejected') END AS outcome
    FROM judged
),
versions AS (
    SELECT passenger_id, {_VALUE_COLUMNS}, NULL::BIGINT AS last_seq, true AS present FROM passengers
    UNION ALL
    SELECT passenger_id, {_VALUE_COLUMNS}, seq, op != 'delete' FROM outcomes WHERE outcome IN ('created', 'updated', 'deleted')
)"""

SEARCH_PAGES = f"""
WITH {_MATCHES_CTE},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY seq) AS total,
           row_number() OVER (PARTITION BY seq ORDER BY passenger_id) - (page_no - 1)::BIGINT * per_page AS pos
    FROM matches
)
SELECT seq, page_no, per_page, total, pos::INT AS pos, passenger_id, {_VALUE_COLUMNS}
FROM ranked WHERE pos BETWEEN 1 AND per_page"""

SEARCH_COUNTS = f"""
WITH {_MATCHES_CTE}
SELECT seq, term, per_page, n AS total, CASE WHEN per_page >= 1 THEN ceil(n / per_page)::BIGINT END AS page_count
FROM searches, (SELECT count(*) AS n FROM matches WHERE matches.seq = searches.seq)"""

NUMBERED_PAGES = """
SELECT passenger_id, name, place // 20 + 1 AS page_no, (place % 20 + 1)::INT AS pos, total,
       ceil(total / 20)::BIGINT AS page_count
FROM (SELECT *, row_number() OVER (ORDER BY passenger_id) - 1 AS place, count(*) OVER () AS total FROM passengers)"""

LOOKUPS = f"""
SELECT DISTINCT seq, if(name IS NULL, 'not_found', 'found') AS outcome, passenger_id, {_VALUE_COLUMNS}
FROM api_requests LEFT JOIN passengers USING (passenger_id) WHERE op = 'get'"""

LOOKUPS_BETWEEN_CHANGES = f"""
WITH {_VERSIONS_CTE},
gets AS (SELECT DISTINCT seq, passenger_id FROM api_requests WHERE op = 'get'),
seen AS (
    SELECT seq, versions.* FROM gets JOIN versions USING (passenger_id) WHERE last_seq IS NULL OR last_seq < seq
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY last_seq DESC NULLS LAST) = 1 AND present
)
SELECT seq, if(present, 'found', 'not_found') AS outcome, gets.passenger_id, {_VALUE_COLUMNS}, last_seq AS version_seq
FROM gets LEFT JOIN seen USING (seq)"""

EXPORTED_RECORDS = "SELECT *, 12 AS field_count FROM passengers"

INSERT_OUTCOMES = f"""
WITH {_CHANGES_CTE}
SELECT seq, 'created' AS outcome,
       (SELECT coalesce(max(passenger_id), 0) FROM passengers) + row_number() OVER (ORDER BY seq) AS passenger_id,
       {_VALUE_COLUMNS}
FROM changes WHERE op = 'insert' AND valid
UNION ALL BY NAME
SELECT seq, 'rejected' AS outcome FROM changes WHERE op = 'insert' AND NOT valid"""

UPDATED_TABLE = f"""
WITH {_CHANGES_CTE}
SELECT * FROM (
    SELECT *, NULL::BIGINT AS last_seq FROM passengers
    UNION ALL
    SELECT passenger_id, {_VALUE_COLUMNS}, seq FROM changes SEMI JOIN passengers USING (passenger_id)
    WHERE op = 'update' AND valid
) QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY last_seq DESC NULLS LAST) = 1"""

DELETE_OUTCOMES = """
WITH deletes AS (SELECT DISTINCT seq, passenger_id FROM api_requests WHERE op = 'delete')
SELECT seq, passenger_id,
       if(name IS NOT NULL AND seq = min(seq) OVER (PARTITION BY passenger_id), 'deleted', 'not_found') AS outcome,
       (SELECT count(*) FROM passengers ANTI JOIN deletes USING (passenger_id)) AS rows_left
FROM deletes LEFT JOIN passengers USING (passenger_id)"""

MERGED_TABLE = f"""
WITH {_VERSIONS_CTE}
SELECT * EXCLUDE (present) FROM versions
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY last_seq DESC NULLS LAST) = 1 AND present"""

CHANGE_OUTCOMES = (
    f"WITH {_VERSIONS_CTE} SELECT seq, op, passenger_id, outcome FROM outcomes"
)
