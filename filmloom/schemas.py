"""Schemas of the API responses and stored tables, as mappings of column name to Spark type."""

from collections.abc import Mapping

DETAILS_SCHEMA = {
    "adult": "boolean",
    "backdrop_path": "string",
    "belongs_to_collection": "struct<id:bigint,name:string,poster_path:string,backdrop_path:string>",
    "budget": "bigint",
    "genres": "array<struct<id:bigint,name:string>>",
    "homepage": "string",
    "id": "bigint",
    "imdb_id": "string",
    "origin_country": "array<string>",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "double",
    "poster_path": "string",
    "production_companies": "array<struct<id:bigint,logo_path:string,name:string,origin_country:string>>",
    "production_countries": "array<struct<iso_3166_1:string,name:string>>",
    "release_date": "string",
    "revenue": "bigint",
    "runtime": "bigint",
    "spoken_languages": "array<struct<english_name:string,iso_639_1:string,name:string>>",
    "status": "string",
    "tagline": "string",
    "title": "string",
    "video": "boolean",
    "vote_average": "double",
    "vote_count": "bigint",
}

CREDITS_KEYS = ("id", "cast", "crew")

# Columns derived from a film's credits response for the raw table and the catalogue.
CREDIT_COLUMNS = ("cast_names", "cast_size", "director", "crew_size")

RAW_COLUMNS = (*DETAILS_SCHEMA, *CREDIT_COLUMNS)

CATALOG_SCHEMA = {
    "id": "bigint",
    "title": "string",
    "tagline": "string",
    "release_date": "date",
    "genres": "string",
    "belongs_to_collection": "string",
    "original_language": "string",
    "budget_musd": "double",
    "revenue_musd": "double",
    "production_companies": "string",
    "production_countries": "string",
    "vote_count": "bigint",
    "vote_average": "double",
    "popularity": "double",
    "runtime": "double",
    "overview": "string",
    "spoken_languages": "string",
    "poster_path": "string",
    "cast_names": "string",
    "cast_size": "bigint",
    "director": "string",
    "crew_size": "bigint",
    "backdrop_path": "string",
    "origin_country": "string",
}

API_CALLS_SCHEMA = {
    "request_id": "bigint",
    "film_id": "bigint",
    "endpoint": "string",
    "attempt": "int",
    "sent_at": "timestamp_ntz",
    "elapsed_ms": "int",
    "status_code": "int",
    "body": "string",
}

# Deduplication key for the API call log: these columns identify a single call.
API_CALL_KEY = ("request_id", "endpoint", "attempt")

_ARCHIVED_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "file_text": "string",
}

TABLE_SCHEMAS = {
    "fetch_requests": {
        "request_id": "bigint",
        "film_id": "bigint",
        "queued_at": "timestamp_ntz",
    },
    "api_responses": API_CALLS_SCHEMA,
    "raw_films": {
        "row_id": "bigint",
        "fetched_at": "timestamp_ntz",
        **dict.fromkeys(RAW_COLUMNS, "string"),
    },
    "film_catalog": CATALOG_SCHEMA,
    "film_credits": {
        "film_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "cast_members": "array<struct<id:bigint,name:string,role_name:string>>",
        "crew_members": "array<struct<id:bigint,name:string,job:string,department:string>>",
    },
    "raw_csv_files": _ARCHIVED_FILES_SCHEMA,
    "catalog_csv_files": _ARCHIVED_FILES_SCHEMA,
    "saved_searches": {
        "search_id": "bigint",
        "genre_patterns": "array<string>",
        "cast_pattern": "string",
        "director_pattern": "string",
        "min_rating": "double",
        "sort_by": "string",
        "sort_ascending": "boolean",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers and `from_json`."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
