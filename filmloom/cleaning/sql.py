"""DuckDB reference SQL that computes the expected results of the cleaning queries for tests."""

from collections.abc import Callable

from filmloom import schemas
from filmloom.cleaning.nested import NAME_LIST_COLUMNS
from filmloom.functions.sql import (
    CATALOG_SQL,
    date,
    joined,
    literal_as_json,
    number,
    strip,
    whole_number,
)
from filmloom.sources.sql import records

CATALOG_COLUMNS = ", ".join(schemas.CATALOG_SCHEMA)


def flatten_columns_sql(to_json: Callable[[str], str] = literal_as_json) -> str:
    """Build a select list that flattens the five nested columns to names, converting each to JSON with `to_json`."""
    name_expr = (
        "coalesce(nullif(item ->> '$.name', ''), nullif(item ->> '$.english_name', ''))"
    )
    array_exprs = {
        column: f"json_extract({to_json(column)}, '$[*]')"
        for column in NAME_LIST_COLUMNS
    }
    select_exprs = (
        f"{joined(f'[{name_expr} FOR item IN {array_exprs[column]}]')} AS {column}"
        for column in NAME_LIST_COLUMNS
    )
    return f"{to_json('belongs_to_collection')} ->> '$.name' AS belongs_to_collection, {', '.join(select_exprs)}"


def convert_rows_sql(
    raw_table: str, to_json: Callable[[str], str] = literal_as_json
) -> str:
    """Build SQL that converts each raw row and counts its non-null catalogue and status columns as `filled`."""
    placeholders = "('No Data', 'N/A', 'NA', 'None', 'Unknown')"
    conversions = [
        *(
            f"{whole_number(f'{c}::TEXT')} AS {c}"
            for c in ("id", "vote_count", "cast_size", "crew_size")
        ),
        *(f"{number(f'{c}::TEXT')} AS {c}" for c in ("popularity", "vote_average")),
        *(
            f"if({c} IN {placeholders} OR {strip(c)} = '', NULL, {c}) AS {c}"
            for c in ("overview", "tagline")
        ),
        f"nullif({number('runtime::TEXT')}, 0) AS runtime",
        f"{date('release_date')} AS release_date",
        flatten_columns_sql(to_json),
    ]
    return f"""
    SELECT *, {" + ".join(f"({c} IS NOT NULL)::INT" for c in (*schemas.CATALOG_SCHEMA, "status"))} AS filled FROM (
        SELECT * REPLACE ({", ".join(conversions)}),
            nullif({number("budget::TEXT")}, 0) / 1e6 AS budget_musd,
            nullif({number("revenue::TEXT")}, 0) / 1e6 AS revenue_musd
        FROM {raw_table}
    )"""


def cleaned(
    rows_sql: str,
    order: str,
    passes: str = "filled >= 10 AND status = 'Released'",
    also: str = "",
) -> str:
    """Build SQL that deduplicates converted rows by id and selects the valid ones as the catalogue."""
    return f"""
    SELECT {CATALOG_COLUMNS} {also}
    FROM (SELECT * FROM ({rows_sql}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1)
    WHERE id IS NOT NULL AND title IS NOT NULL AND {passes}
    """


CONVERTED_ROWS_SQL = convert_rows_sql("raw_films")

CLEAN_FILMS_SQL = cleaned(CONVERTED_ROWS_SQL, "row_id")

FLATTENED_CELLS_SQL = f"SELECT row_id, {flatten_columns_sql()} FROM raw_films"

CONVERTED_VALUES_SQL = f"""
SELECT row_id, id, release_date, budget_musd, revenue_musd, runtime, popularity, vote_average, vote_count,
    cast_size, crew_size, overview, tagline
FROM ({CONVERTED_ROWS_SQL})
"""

REJECTED_ROWS_SQL = f"""
SELECT row_id, id,
    CASE WHEN id IS NULL THEN 'missing_id' WHEN row_id > lowest THEN 'duplicate'
         WHEN title IS NULL THEN 'missing_title' WHEN filled < 10 THEN 'too_sparse'
         WHEN status IS DISTINCT FROM 'Released' THEN 'not_released' END AS reason,
    if(reason = 'duplicate', lowest, NULL) AS first_row_id, filled AS filled_columns
FROM (SELECT *, min(row_id) OVER (PARTITION BY id) AS lowest FROM ({CONVERTED_ROWS_SQL}))
WHERE reason IS NOT NULL
"""

CLEAN_AUDIT_SQL = f"""
SELECT count(*) AS rows_in,
    {", ".join(f"count(*) FILTER ({number(c)} = 0) AS zero_{c}" for c in ("budget", "revenue", "runtime"))},
    count(*) FILTER (reason IN ('missing_id', 'duplicate', 'missing_title')) AS removed_duplicate_or_invalid,
    count(*) FILTER (reason = 'too_sparse') AS removed_sparse,
    count(*) FILTER (reason = 'not_released') AS removed_unreleased,
    count(*) FILTER (reason IS NULL) AS rows_out
FROM raw_films LEFT JOIN ({REJECTED_ROWS_SQL}) USING (row_id)
"""

_KNOWN_CELL_COUNT_SQL = " + ".join(
    f"({column} IS NOT NULL)::INT" for column in schemas.RAW_COLUMNS
)
_SAVED_RECORDS_SQL = f"""(
    SELECT *, list_count(cells) - ({_KNOWN_CELL_COUNT_SQL}) AS unknown_cells
    FROM ({records("raw_csv_files", schemas.RAW_COLUMNS)})
)"""

RECLEANED_FILES_SQL = cleaned(
    convert_rows_sql(_SAVED_RECORDS_SQL),
    order="file_id, record_no",
    passes="filled + unknown_cells >= 10 AND (status = 'Released' OR NOT list_contains(header, 'status'))",
)

MERGED_CATALOG_SQL = f"""
WITH batch AS ({CLEAN_FILMS_SQL})
SELECT *, if(id IN (SELECT id FROM film_catalog), 'updated', 'inserted') AS action FROM batch
UNION ALL
SELECT {CATALOG_COLUMNS}, 'kept' FROM ({CATALOG_SQL}) ANTI JOIN batch USING (id)
"""

MERGE_IMPACT_SQL = (
    f"WITH fresh AS MATERIALIZED ({CLEAN_FILMS_SQL}), stored AS ({CATALOG_SQL})"
    + "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, count(*) AS movie_count,
        count(fresh.{column}) FILTER (stored.{column} IS NULL) AS filled,
        count(stored.{column}) FILTER (fresh.{column} IS NULL) AS cleared,
        count(*) FILTER (stored.{column} != fresh.{column}) AS altered
    FROM stored JOIN fresh USING (id) HAVING count(*) > 0
    """ for column in schemas.CATALOG_SCHEMA if column != "id")
)

COMPANY_DIRECTORY_SQL = f"""
WITH lists AS (
    SELECT {whole_number("id")} AS film_id, fetched_at, row_id,
        json_extract({literal_as_json("production_companies")}, '$[*]') AS items
    FROM raw_films
), mentions AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM lists WHERE film_id IS NOT NULL
)
SELECT (item ->> '$.id')::BIGINT AS company_id, item ->> '$.name' AS name, item ->> '$.logo_path' AS logo_path,
    item ->> '$.origin_country' AS origin_country,
    count(DISTINCT item ->> '$.name') OVER (PARTITION BY company_id) AS name_count,
    count(DISTINCT film_id) OVER (PARTITION BY company_id) AS film_count
FROM mentions WHERE json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY fetched_at DESC, row_id DESC, item_no) = 1
"""
