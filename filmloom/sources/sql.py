"""DuckDB reference SQL used to test the CSV queries."""

from collections.abc import Iterable

from filmloom import schemas
from filmloom.functions import sql
from filmloom.sources.saved_files import MISSING_TOKENS

_PARSERS = {
    "bigint": sql.whole_number,
    "double": sql.number,
    "date": sql.date,
    "string": str,
}


def parsed_records_sql(archive: str) -> str:
    """Build SQL that parses each record of an archive table into `fields`. The header is record 0."""
    return rf"""
    WITH split AS (
        SELECT file_id, regexp_extract_all(file_text, '(?:[^"\r\n]|"[^"]*")+') AS lines FROM {archive}
    )
    SELECT file_id, (line_no - 1)::INT AS record_no,
        list_transform(regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
    """


def records(archive: str, columns: Iterable[str]) -> str:
    """Build SQL that returns an archive table's records as string columns, with the file's `header` and all `cells`."""
    return f"""
    WITH parsed AS ({parsed_records_sql(archive)})
    SELECT r.file_id, r.record_no, h.fields AS header,
        list_transform(r.fields, lambda f: CASE WHEN f NOT IN {MISSING_TOKENS} THEN f END) AS cells,
        {", ".join(f"cells[list_position(h.fields, '{name}')] AS {name}" for name in columns)}
    FROM parsed r JOIN parsed h ON r.file_id = h.file_id AND h.record_no = 0 AND r.record_no > 0
    """


LOADED_RAW_SQL = f"SELECT * EXCLUDE (header, cells) FROM ({records('raw_csv_files', schemas.RAW_COLUMNS)})"

LOADED_CATALOG_SQL = f"""
SELECT file_id, record_no, {", ".join(f"{_PARSERS[dtype](name)} AS {name}" for name, dtype in schemas.CATALOG_SCHEMA.items())}
FROM ({records("catalog_csv_files", schemas.CATALOG_SCHEMA)})
"""

SAVED_CATALOG_SQL = f"""
SELECT * REPLACE (
    {", ".join(f"nullif({name}, '') AS {name}" for name, dtype in schemas.CATALOG_SCHEMA.items() if dtype == "string")})
FROM ({sql.CATALOG_SQL})
"""
