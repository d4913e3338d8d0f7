"""DuckDB reference queries for testing the data quality queries."""

from filmloom import schemas
from filmloom.cleaning.sql import CONVERTED_ROWS_SQL
from filmloom.functions.sql import CATALOG_SQL, strip, stripped_names
from filmloom.reports.sql import NAME_INDEX_SQL

COLUMN_PROFILE_SQL = f"""
WITH counted AS (
    SELECT column_name, cell, count(*) AS cells
    FROM raw_films UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, fetched_at))))
    GROUP BY ALL
), names AS (SELECT unnest({list(schemas.RAW_COLUMNS)}) AS column_name)
SELECT column_name, coalesce(sum(cells) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(cells) FILTER ({strip("cell")} = ''), 0)::BIGINT AS blank_count,
    count(cell) AS distinct_count, max(length(cell))::INT AS max_length,
    first(cell ORDER BY cells DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (cell IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counted USING (column_name) GROUP BY column_name
"""

CATALOG_FINDINGS_SQL = f"""
WITH films AS (
    SELECT *, [{stripped_names("genres")}, {stripped_names("director")}] AS lists FROM ({CATALOG_SQL})
), checked AS (
    SELECT id, unnest([
        if(budget_musd < 0 OR revenue_musd < 0 OR runtime < 0 OR popularity < 0 OR vote_count < 0,
            'negative_figure', NULL),
        if(budget_musd > 0 AND budget_musd < 0.001, 'token_budget', NULL),
        if(vote_average < 0 OR vote_average > 10, 'rating_out_of_range', NULL),
        if(vote_count = 0 AND vote_average > 0, 'rating_without_votes', NULL),
        if({strip("title")} = '', 'blank_title', NULL),
        if({strip("belongs_to_collection")} = '', 'blank_collection', NULL),
        if(list_bool_or([list_contains(names, '') FOR names IN lists]), 'empty_name', NULL),
        if(list_bool_or([len(named) > list_unique(named)
            FOR named IN [[name FOR name IN names IF name != ''] FOR names IN lists]]), 'repeated_name', NULL)
    ]) AS rule_name, title FROM films
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
"""

CHANGE_HISTORY_SQL = f"""
WITH fetches AS (
    SELECT id, fetched_at, struct_pack(title, status, revenue_musd, vote_count, vote_average) AS tracked
    FROM ({CONVERTED_ROWS_SQL}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY row_id DESC) = 1
), compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY fetched_at) AS is_new FROM fetches
), versions AS (
    SELECT id, version_no, tracked, min(fetched_at) AS valid_from, count(*) AS fetch_count
    FROM (SELECT *, (sum(is_new::INT) OVER (PARTITION BY id ORDER BY fetched_at))::INT AS version_no FROM compared)
    GROUP BY ALL
)
SELECT id, version_no, tracked.*, valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, fetch_count
FROM versions
"""

# DuckDB's edit distance counts bytes, so compare titles by their single-code-point deletions instead.
DUPLICATE_LISTINGS_SQL = r"""
WITH films AS (
    SELECT id, title, director, release_date, regexp_replace(lower(title), '[^\p{L}\p{Nd}]', '', 'g') AS plain,
        [plain[:i - 1] || plain[i + 1:] FOR i IN generate_series(1, length(plain))] AS shortened
    FROM film_catalog WHERE director != '' AND plain != ''
)
SELECT a.id AS id_a, b.id AS id_b, a.title AS title_a, b.title AS title_b, (a.plain != b.plain)::INT AS title_edits,
    abs(a.release_date - b.release_date)::INT AS days_apart
FROM films a JOIN films b ON a.director = b.director AND a.id < b.id
WHERE days_apart <= 31 AND (
    list_contains(a.shortened, b.plain) OR list_contains(b.shortened, a.plain)
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)]))
"""

MERGED_LISTINGS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([id_a, id_b]) AS source, unnest([id_b, id_a]) AS target FROM ({DUPLICATE_LISTINGS_SQL})
), reached(id, origin) AS (
    SELECT id, id FROM film_catalog UNION SELECT target, origin FROM reached JOIN links ON source = id
)
SELECT {", ".join(f"first({c} ORDER BY id) FILTER ({c} IS NOT NULL) AS {c}" for c in schemas.CATALOG_SCHEMA)},
    list(id ORDER BY id)[2:] AS merged_ids
FROM ({CATALOG_SQL}) JOIN (SELECT id, min(origin) AS lowest FROM reached GROUP BY id) USING (id) GROUP BY lowest
"""

TRENDING_FILMS_SQL = f"""
WITH gains AS (
    SELECT id, last(title ORDER BY fetched_at, row_id) AS title,
        last(vote_count ORDER BY fetched_at, row_id) - first(vote_count ORDER BY fetched_at, row_id) AS votes_gained,
        date_sub('second', min(fetched_at), max(fetched_at)) / 86400 AS days_observed,
        votes_gained / days_observed AS votes_per_day
    FROM ({CONVERTED_ROWS_SQL})
    WHERE id IS NOT NULL AND title IS NOT NULL AND status = 'Released' AND vote_count >= 0 GROUP BY id
)
SELECT (row_number() OVER (ORDER BY votes_per_day DESC, id))::INT AS place, *
FROM gains WHERE votes_gained > 0 AND days_observed >= 1 QUALIFY place <= 20
"""

# Use case folding and NFC normalisation instead of Unicode collation, which also equates rarer look-alike characters.
NAME_VARIANTS_SQL = f"""
SELECT *, first(name) OVER alike AS usual_name, first(movie_count) OVER alike AS usual_count
FROM (SELECT list_name, name, count(DISTINCT id) AS movie_count FROM ({NAME_INDEX_SQL}) WHERE name != '' GROUP BY ALL)
WINDOW alike AS (PARTITION BY list_name, lower(upper(nfc_normalize(name))) ORDER BY movie_count DESC, name)
QUALIFY name != usual_name
"""
