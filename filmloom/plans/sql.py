"""DuckDB reference queries for testing the multi-stage pipelines."""

from filmloom.cleaning.sql import cleaned, convert_rows_sql, flatten_columns_sql
from filmloom.ingest.sql import EXTRACTED_FILMS_SQL
from filmloom.reports import sql as reports
from filmloom.sources.sql import LOADED_CATALOG_SQL

FETCHED_CATALOG_SQL = cleaned(
    convert_rows_sql(f"({EXTRACTED_FILMS_SQL})", "to_json({})".format), "request_id"
)

SAVED_RAW_SQL = f"""
SELECT request_id, id, nullif(title, '') AS title, nullif(overview, '') AS overview,
    nullif(cast_names, '') AS cast_names, nullif(director, '') AS director, {flatten_columns_sql("to_json({})".format)}
FROM ({EXTRACTED_FILMS_SQL})
"""

SAVED_FILES_SUMMARY_SQL = f"""
WITH film_catalog AS (
    SELECT * FROM ({LOADED_CATALOG_SQL}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1
)
SELECT * FROM ({reports.SUMMARY_STATISTICS_SQL})
"""

REPORT_OUTLINE_SQL = f"""
WITH tables(section_name, first_column, field_count) AS (
    SELECT unnest(['HIGHEST_' || m FOR m IN ['REVENUE', 'BUDGET', 'PROFIT', 'ROI', 'RATED']]
        || ['LOWEST_' || m FOR m IN ['REVENUE', 'BUDGET', 'PROFIT', 'ROI', 'RATED']]
        || ['MOST_VOTED', 'MOST_POPULAR']), 'title', 9
    UNION ALL VALUES ('FRANCHISE_VS_STANDALONE', 'type', 7), ('TOP_FRANCHISES', 'franchise', 7),
        ('TOP_DIRECTORS', 'director', 4)
), records(section_name, record_no, first_field) AS (
    SELECT section_name, 0, first_column FROM tables
    UNION ALL SELECT upper(category), place, title FROM ({reports.BEST_AND_WORST_SQL})
    UNION ALL SELECT 'FRANCHISE_VS_STANDALONE', (row_number() OVER (ORDER BY type DESC))::INT, type
        FROM ({reports.FRANCHISE_VS_STANDALONE_SQL})
    UNION ALL SELECT 'TOP_FRANCHISES', place, franchise FROM ({reports.TOP_FRANCHISES_SQL})
    UNION ALL SELECT 'TOP_DIRECTORS', place, director FROM ({reports.TOP_DIRECTORS_SQL})
)
SELECT section_name, record_no, first_field, field_count FROM records JOIN tables USING (section_name)
UNION ALL SELECT 'TOTAL_MOVIES', 1, count(*)::TEXT, 1 FROM film_catalog
"""
