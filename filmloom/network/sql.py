"""DuckDB SQL reference implementations of the exact network queries, used in tests."""

from filmloom.functions.sql import LATEST_CREDITS_SQL


def _memberships_sql(members_expr: str) -> str:
    return f"""
    SELECT DISTINCT film_id, member.id AS person_id
    FROM (SELECT film_id, unnest({members_expr}) AS member FROM ({LATEST_CREDITS_SQL})) WHERE person_id IS NOT NULL
    """


COLLABORATION_GROUPS_SQL = f"""
WITH RECURSIVE members AS MATERIALIZED ({_memberships_sql("list_concat(cast_members, crew_members)")}),
labels(person_id, group_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM members
    UNION ALL
    SELECT other.person_id, min(labels.group_id)
    FROM labels JOIN members own USING (person_id) JOIN members other USING (film_id)
    JOIN recurring.labels known ON known.person_id = other.person_id AND labels.group_id < known.group_id
    GROUP BY other.person_id
), sizes AS (
    SELECT group_id, count(DISTINCT person_id) AS group_size, count(DISTINCT film_id) AS group_films
    FROM labels JOIN members USING (person_id) GROUP BY group_id
)
SELECT * FROM labels JOIN sizes USING (group_id)
"""

DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE roles AS MATERIALIZED ({_memberships_sql("cast_members")}),
actors AS (SELECT person_id, count(*) AS films FROM roles GROUP BY person_id),
reached(person_id, distance, via_film_id) USING KEY (person_id) AS (
    (SELECT person_id, 0, NULL::BIGINT FROM actors ORDER BY films DESC, person_id LIMIT 1)
    UNION ALL
    SELECT other.person_id, min(distance) + 1, min(film_id)
    FROM reached JOIN roles own USING (person_id) JOIN roles other USING (film_id)
    WHERE other.person_id NOT IN (SELECT person_id FROM recurring.reached)
    GROUP BY other.person_id
)
SELECT person_id, distance, via_film_id FROM actors LEFT JOIN reached USING (person_id)
"""
