"""DuckDB reference SQL for the extraction queries, used to compute expected results in tests."""

from filmloom import schemas
from filmloom.functions.sql import (
    CATALOG_SQL,
    LATEST_CREDITS_SQL,
    is_json_object,
    joined,
)

_DETAILS_SCHEMA = """'{
    "adult": "BOOLEAN", "backdrop_path": "TEXT",
    "belongs_to_collection": {"id": "BIGINT", "name": "TEXT", "poster_path": "TEXT", "backdrop_path": "TEXT"},
    "budget": "BIGINT", "genres": [{"id": "BIGINT", "name": "TEXT"}], "homepage": "TEXT", "id": "BIGINT",
    "imdb_id": "TEXT", "origin_country": ["TEXT"], "original_language": "TEXT", "original_title": "TEXT",
    "overview": "TEXT", "popularity": "DOUBLE", "poster_path": "TEXT",
    "production_companies": [{"id": "BIGINT", "logo_path": "TEXT", "name": "TEXT", "origin_country": "TEXT"}],
    "production_countries": [{"iso_3166_1": "TEXT", "name": "TEXT"}],
    "release_date": "TEXT", "revenue": "BIGINT", "runtime": "BIGINT",
    "spoken_languages": [{"english_name": "TEXT", "iso_639_1": "TEXT", "name": "TEXT"}],
    "status": "TEXT", "tagline": "TEXT", "title": "TEXT", "video": "BOOLEAN",
    "vote_average": "DOUBLE", "vote_count": "BIGINT"}'"""

_MEMBERS_SCHEMA = """'[{"name": "TEXT", "job": "TEXT"}]'"""

_CREDIT_COLUMNS = f"""
    {joined("[member.name FOR member IN cast_members[1:5]]")} AS cast_names,
    coalesce(len(cast_members), 0) AS cast_size,
    {joined("[member.name FOR member IN crew_members IF member.job = 'Director']")} AS director,
    coalesce(len(crew_members), 0) AS crew_size
"""

DISTINCT_CALLS_SQL = f"""
SELECT DISTINCT *,
    CASE WHEN status_code = 404 THEN 'not_found'
         WHEN status_code = 200 AND {is_json_object("body")} THEN 'found' END AS verdict
FROM api_responses
"""

DECIDING_CALLS_SQL = f"""
SELECT * REPLACE (CASE WHEN verdict = 'found' THEN body END AS body) FROM ({DISTINCT_CALLS_SQL})
WHERE verdict IS NOT NULL AND attempt BETWEEN 1 AND 4
QUALIFY row_number() OVER (PARTITION BY request_id, endpoint ORDER BY attempt) = 1
"""

FETCH_OUTCOMES_SQL = f"""
WITH asked AS (SELECT request_id, unnest(['details', 'credits']) AS endpoint, film_id FROM fetch_requests),
last_calls AS (SELECT * FROM ({DISTINCT_CALLS_SQL}) WHERE attempt = 4),
outcomes AS (
    SELECT request_id, endpoint, asked.film_id, coalesce(d.verdict, 'failed') AS outcome,
        coalesce(d.attempt, 4) AS attempts, [0, 1, 3, 7][attempts] AS waited_seconds,
        coalesce(d.status_code, last_calls.status_code) AS status_code, d.body
    FROM asked
    LEFT JOIN ({DECIDING_CALLS_SQL}) d USING (request_id, endpoint)
    LEFT JOIN last_calls USING (request_id, endpoint)
)
SELECT * FROM outcomes WHERE endpoint = 'details'
    OR request_id IN (SELECT request_id FROM outcomes WHERE endpoint = 'details' AND outcome = 'found')
"""

COMPLETED_REQUESTS_SQL = f"""
WITH deciding AS ({DECIDING_CALLS_SQL}),
paired AS (
    SELECT request_id, from_json(d.body, {_DETAILS_SCHEMA}) AS details,
        from_json(c.body -> 'cast', {_MEMBERS_SCHEMA}) AS cast_members,
        from_json(c.body -> 'crew', {_MEMBERS_SCHEMA}) AS crew_members,
        greatest(d.sent_at, c.sent_at) AS completed_at
    FROM deciding d JOIN deciding c USING (request_id)
    WHERE d.endpoint = 'details' AND d.verdict = 'found' AND c.endpoint = 'credits'
)
SELECT request_id, details.*, {_CREDIT_COLUMNS}, completed_at FROM paired
"""

EXTRACTED_FILMS_SQL = f"""
SELECT * EXCLUDE (completed_at) FROM ({COMPLETED_REQUESTS_SQL})
WHERE request_id IN (SELECT request_id FROM fetch_requests)
"""

EXTRACT_AUDIT_SQL = f"""
WITH counts AS (
    SELECT count(*) FILTER (endpoint = 'details') AS requested,
        count(*) FILTER (endpoint = 'credits' AND outcome != 'failed') AS succeeded,
        count(*) FILTER (endpoint = 'details' AND outcome = 'not_found') AS details_not_found,
        count(*) FILTER (endpoint = 'details' AND outcome = 'failed') AS details_failed,
        count(*) FILTER (endpoint = 'credits' AND outcome = 'failed') AS credits_failed,
        count(*) FILTER (endpoint = 'credits' AND outcome = 'not_found') AS without_credits,
        coalesce(sum(attempts), 0)::BIGINT AS calls
    FROM ({FETCH_OUTCOMES_SQL})
)
SELECT requested, succeeded, requested - succeeded AS failed, * EXCLUDE (requested, succeeded) FROM counts
"""

REQUEST_STATES_SQL = f"""
WITH furthest AS (
    SELECT * FROM ({FETCH_OUTCOMES_SQL}) QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY endpoint) = 1
), recorded AS (
    SELECT request_id, endpoint, max(attempt) AS highest FROM api_responses WHERE attempt BETWEEN 1 AND 4 GROUP BY ALL
)
SELECT request_id, film_id,
    CASE WHEN outcome = 'failed' THEN if(highest = 4, 'given_up', 'pending')
         WHEN endpoint = 'details' THEN 'not_found' ELSE 'done' END AS state,
    if(state = 'pending', endpoint, NULL) AS next_endpoint,
    if(state = 'pending', coalesce(highest, 0) + 1, NULL) AS next_attempt,
    [0, 1, 2, 4][next_attempt] AS wait_seconds
FROM furthest LEFT JOIN recorded USING (request_id, endpoint)
"""

REFETCH_PLAN_SQL = f"""
WITH answers AS (
    SELECT film_id AS id, max(sent_at) FILTER (verdict = 'found') AS last_found_at,
        bool_or(sent_at >= (SELECT max(sent_at) - INTERVAL 7 DAY FROM api_responses)) AS is_recent
    FROM ({DISTINCT_CALLS_SQL}) WHERE endpoint = 'details' AND verdict IS NOT NULL GROUP BY film_id
)
SELECT id, row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS place,
    if(last_found_at IS NULL, 'never_fetched', 'stale') AS reason, last_found_at
FROM ({CATALOG_SQL}) LEFT JOIN answers USING (id) WHERE is_recent IS NOT TRUE
"""

DETAIL_PAYLOADS_SQL = f"""
SELECT request_id, attempt, is_valid, details.* FROM (
    SELECT *, verdict IS NOT NULL AS is_valid, from_json(if(is_valid, body, NULL), {_DETAILS_SCHEMA}) AS details
    FROM ({DISTINCT_CALLS_SQL}) WHERE endpoint = 'details' AND status_code = 200
)
"""

SCHEMA_DRIFT_SQL = f"""
WITH documents AS MATERIALIZED (
    SELECT endpoint, sent_at, body, count(*) OVER (PARTITION BY endpoint) AS documents
    FROM ({DISTINCT_CALLS_SQL}) WHERE verdict = 'found' AND endpoint IN ('details', 'credits')
)
SELECT endpoint, key AS key_name,
    if(endpoint = 'details', key IN {tuple(schemas.DETAILS_SCHEMA)}, key IN ('id', 'cast', 'crew')) AS is_expected,
    count(*) AS present_count, count(*) FILTER (type = 'NULL') AS null_count,
    max(documents) - count(*) AS absent_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM documents, json_each(body) GROUP BY endpoint, key
"""

CREDIT_ROWS_SQL = f"""
WITH latest AS ({LATEST_CREDITS_SQL})
SELECT film_id, 'cast' AS credit_kind, place::INT AS place, member.id AS person_id, member.name, member.role_name,
    NULL::TEXT AS job, NULL::TEXT AS department, place <= 5 AS is_top_billed, false AS is_director
FROM (SELECT film_id, unnest(cast_members) AS member, generate_subscripts(cast_members, 1) AS place FROM latest)
UNION ALL
SELECT film_id, 'crew', place::INT, member.id, member.name, NULL, member.job, member.department, false,
    member.job IS NOT DISTINCT FROM 'Director'
FROM (SELECT film_id, unnest(crew_members) AS member, generate_subscripts(crew_members, 1) AS place FROM latest)
"""

PERSON_DIRECTORY_SQL = f"""
SELECT person_id, first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS name,
    count(DISTINCT name) AS name_count, count(DISTINCT film_id) AS movie_count,
    count(DISTINCT film_id) FILTER (credit_kind = 'cast') AS acted_count,
    count(DISTINCT film_id) FILTER (credit_kind = 'crew') AS crewed_count,
    count(DISTINCT film_id) FILTER (is_director) AS directed_count
FROM (SELECT *, count(*) OVER (PARTITION BY person_id, name) AS uses FROM ({CREDIT_ROWS_SQL}))
WHERE person_id IS NOT NULL GROUP BY person_id
"""

REFRESHED_CREDITS_SQL = f"""
WITH fresh AS (SELECT film_id AS id, {_CREDIT_COLUMNS}, fetched_at AS credits_at FROM ({LATEST_CREDITS_SQL}))
SELECT fresh.*, {" OR ".join(f"fresh.{c} IS DISTINCT FROM stored.{c}" for c in schemas.CREDIT_COLUMNS)} AS changed
FROM film_catalog stored JOIN fresh ON stored.id = fresh.id
UNION ALL
SELECT id, cast_names, cast_size, director, crew_size, NULL, false FROM film_catalog ANTI JOIN fresh USING (id)
"""
