"""DuckDB reference SQL used to test the search queries."""

from filmloom import schemas
from filmloom.functions.sql import CATALOG_SQL, LATEST_CREDITS_SQL, distinct_names

EXAMPLE_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue_musd NULLS LAST, id) AS place, * FROM ({CATALOG_SQL})
WHERE regexp_matches(genres, 'dram.', 'i') AND regexp_matches(genres, 'ROMANCE|crime', 'i')
    AND regexp_matches(cast_names, 'IÑO|ÜL', 'i') AND vote_average >= 0
"""

ACTOR_GENRES_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id) AS place, * FROM ({CATALOG_SQL})
WHERE genres ILIKE '%Science Fiction%' AND genres ILIKE '%Action%' AND cast_names ILIKE '%Torvin Quellmark%'
"""

ACTOR_DIRECTOR_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY runtime NULLS LAST, id) AS place, * FROM ({CATALOG_SQL})
WHERE cast_names ILIKE '%Ysmera Vrañik%' AND director ILIKE '%Caspel O''Dravenne%'
"""

# True if a film matches a saved search. An invalid regex matches nothing.
SEARCH_MATCH_PREDICATE = """
    len(list_filter(coalesce(genre_patterns, []),
        lambda pattern: pattern != '' AND try(regexp_matches(genres, pattern, 'i')) IS NOT TRUE)) = 0
    AND (coalesce(cast_pattern, '') = '' OR try(regexp_matches(cast_names, cast_pattern, 'i')))
    AND (coalesce(director_pattern, '') = '' OR try(regexp_matches(director, director_pattern, 'i')))
    AND (min_rating IS NULL OR isnan(min_rating) OR vote_average >= min_rating)
"""

_SEARCH_ORDER = ", ".join(
    f"if(coalesce(sort_by, 'vote_average') = '{column}' AND sort_ascending {predicate}, {column}, NULL) {direction}"
    for column in schemas.CATALOG_SCHEMA
    for predicate, direction in (
        ("IS TRUE", "ASC NULLS LAST"),
        ("IS NOT TRUE", "DESC NULLS LAST"),
    )
)

SAVED_SEARCH_RESULTS_SQL = f"""
SELECT search_id, id, row_number() OVER (PARTITION BY search_id ORDER BY {_SEARCH_ORDER}, id) AS place, title
FROM saved_searches JOIN ({CATALOG_SQL}) ON {SEARCH_MATCH_PREDICATE}
"""

FULL_CAST_SEARCH_SQL = f"""
WITH roles AS (
    SELECT film_id AS id, billing::INT AS billing, member.role_name FROM (
        SELECT film_id, unnest(cast_members) AS member, generate_subscripts(cast_members, 1) AS billing
        FROM ({LATEST_CREDITS_SQL})
    ) WHERE member.name ILIKE '%Torvin Quellmark%' QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY billing) = 1
)
SELECT row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id) AS place, id, title, vote_average, billing,
    role_name, (cast_names ILIKE '%Torvin Quellmark%') IS TRUE AS in_stored_cast
FROM ({CATALOG_SQL}) JOIN roles USING (id)
"""

SIMILAR_BY_PEOPLE_SQL = f"""
WITH teams AS (
    SELECT id, belongs_to_collection AS franchise, {distinct_names("concat_ws('|', cast_names, director)")} AS people
    FROM film_catalog
), members AS (SELECT id, franchise, len(people) AS size, unnest(people) AS person FROM teams WHERE size >= 4)
SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS similarity, (a.franchise = b.franchise) IS TRUE AS same_franchise
FROM members a JOIN members b ON a.person = b.person AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size, a.franchise, b.franchise HAVING similarity >= 0.5
"""
