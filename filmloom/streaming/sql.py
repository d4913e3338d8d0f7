"""DuckDB reference queries that tests use to verify the final state of each live table."""

from filmloom.cleaning.sql import CONVERTED_ROWS_SQL, cleaned
from filmloom.functions.sql import CATALOG_SQL
from filmloom.ingest.sql import COMPLETED_REQUESTS_SQL, DISTINCT_CALLS_SQL
from filmloom.search.sql import SEARCH_MATCH_PREDICATE

_IS_VALID = "id IS NOT NULL AND title IS NOT NULL AND status = 'Released'"
_IS_LATEST = (
    "row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, row_id DESC) = 1"
)

JOINED_RESPONSES_SQL = f"""
SELECT request_id, id, title, status, budget, revenue, cast_names, cast_size, director, crew_size, completed_at
FROM ({COMPLETED_REQUESTS_SQL})
"""

CLEAN_CATALOG_SQL = cleaned(CONVERTED_ROWS_SQL, "row_id", also=", row_id")

LATEST_METRICS_SQL = f"""
WITH updated AS (
    SELECT id, title, revenue_musd, vote_count, vote_average, popularity, fetched_at AS as_of,
        count(*) OVER (PARTITION BY id) AS update_count
    FROM ({CONVERTED_ROWS_SQL}) WHERE {_IS_VALID} QUALIFY {_IS_LATEST}
)
SELECT * FROM updated
UNION ALL
SELECT id, title, revenue_musd, vote_count, vote_average, popularity, NULL, 0
FROM ({CATALOG_SQL}) ANTI JOIN updated USING (id)
"""

CURRENT_BOX_OFFICE_SQL = f"""
SELECT year(release_date)::INT AS year, count(*) AS movie_count, avg(budget_musd) AS avg_budget,
    sum(budget_musd) AS total_budget, avg(revenue_musd) AS avg_revenue, sum(revenue_musd) AS total_revenue
FROM (SELECT * FROM ({CONVERTED_ROWS_SQL}) QUALIFY {_IS_LATEST})
WHERE {_IS_VALID} AND release_date IS NOT NULL AND budget_musd + revenue_musd IS NOT NULL GROUP BY ALL
"""

DAILY_MOST_POPULAR_SQL = f"""
WITH peaks AS (
    SELECT fetched_at::DATE AS fetch_day, id, title, popularity AS peak_popularity
    FROM ({CONVERTED_ROWS_SQL}) WHERE {_IS_VALID} AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_day, id ORDER BY popularity DESC, row_id) = 1
)
SELECT fetch_day, (row_number() OVER (PARTITION BY fetch_day ORDER BY peak_popularity DESC, id))::INT AS place,
    id, title, peak_popularity
FROM peaks QUALIFY place <= 10
"""

FETCH_HEALTH_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, endpoint, count(*) AS calls,
    count(*) FILTER (verdict = 'found') AS found, count(*) FILTER (verdict = 'not_found') AS not_found,
    count(*) FILTER (verdict IS NULL) AS errors, count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (attempt > 1) AS retries, avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM ({DISTINCT_CALLS_SQL}) GROUP BY ALL
"""

FAILURE_BURSTS_SQL = f"""
WITH failed AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY endpoint ORDER BY sent_at) + INTERVAL 60 SECOND AS after_gap
    FROM ({DISTINCT_CALLS_SQL}) WHERE coalesce(status_code, 0) NOT IN (200, 404)
)
SELECT endpoint, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS failures,
    count(DISTINCT request_id) AS requests_hit
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY endpoint ORDER BY sent_at) AS burst FROM failed)
GROUP BY endpoint, burst
"""

SEARCH_ALERTS_SQL = f"""
WITH new_films AS MATERIALIZED (
    SELECT * FROM ({CONVERTED_ROWS_SQL}) WHERE {_IS_VALID} AND id NOT IN (SELECT id FROM film_catalog)
)
SELECT search_id, id, title, fetched_at AS first_matched_at FROM saved_searches JOIN new_films ON {SEARCH_MATCH_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY search_id, id ORDER BY fetched_at, row_id) = 1
"""
