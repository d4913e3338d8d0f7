"""Transformations for full credits documents. A film can have multiple versions from different fetches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    struct,
)

from filmloom import schemas
from filmloom.functions.columns import ColumnOrName
from filmloom.functions.documents import DIRECTOR_JOB, TOP_BILLED, credit_columns
from filmloom.operators.picking import last_per_key


def get_latest_credits(credits: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `film_id`, `fetched_at` and `columns` from each film's latest credits document.

    Projects before deduplicating so that only the selected values are shuffled, rather than the full arrays.
    """
    return last_per_key(
        credits.select("film_id", "fetched_at", *columns), ["film_id"], ["fetched_at"]
    )


def explode_credits(credits: DataFrame) -> DataFrame:
    """Explode each film's latest credits document into one row per cast or crew entry."""
    entries_sql = """concat(
        transform(coalesce(cast_members, array()), (member, i) -> struct(
            'cast' AS credit_kind, i + 1 AS place, member.id AS person_id, member.name AS name,
            member.role_name AS role_name, string(null) AS job, string(null) AS department)),
        transform(coalesce(crew_members, array()), (member, i) -> struct(
            'crew' AS credit_kind, i + 1 AS place, member.id AS person_id, member.name AS name,
            string(null) AS role_name, member.job AS job, member.department AS department)))"""
    exploded = get_latest_credits(credits, "cast_members", "crew_members").select(
        "film_id", inline(expr(entries_sql))
    )
    return exploded.withColumns(
        {
            "is_top_billed": (col("credit_kind") == "cast")
            & (col("place") <= TOP_BILLED),
            "is_director": col("job").eqNullSafe(DIRECTOR_JOB),
        }
    )


def build_person_directory(exploded_credits: DataFrame) -> DataFrame:
    """Aggregate `explode_credits` output by person ID, with the most frequent name and film counts by credit type."""
    credits_with_id = exploded_credits.filter(isnotnull("person_id"))
    name_counts = (
        credits_with_id.filter(isnotnull("name")).groupBy("person_id", "name").count()
    )
    names = name_counts.groupBy("person_id").agg(
        expr("min(struct(-count, name)).name AS name"), count("*").alias("name_count")
    )
    roles_per_film = credits_with_id.groupBy("person_id", "film_id").agg(
        bool_or(col("credit_kind") == "cast").alias("acted"),
        bool_or(col("credit_kind") == "crew").alias("crewed"),
        bool_or("is_director").alias("directed"),
    )
    film_counts = roles_per_film.groupBy("person_id").agg(
        count("*").alias("movie_count"),
        *(
            count_if(role).alias(f"{role}_count")
            for role in ("acted", "crewed", "directed")
        ),
    )
    return names.join(film_counts, "person_id", "right").fillna(0, "name_count")


def refresh_credits(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Update the catalog's four credit columns from each film's latest credits document, if it has one.

    Adds `credits_at`, the document's fetch time, and `changed`, which flags a change to any of the four columns.
    """
    summary = struct(*credit_columns(col("cast_members"), col("crew_members"))).alias(
        "fresh"
    )
    latest = get_latest_credits(credits, summary).withColumnsRenamed(
        {"film_id": "id", "fetched_at": "credits_at"}
    )
    existing = struct(*schemas.CREDIT_COLUMNS)
    merged = coalesce("fresh", existing)
    updates = {name: merged[name] for name in schemas.CREDIT_COLUMNS}
    return (
        catalog.join(latest, "id", "left")
        .withColumns({**updates, "changed": merged != existing})
        .drop("fresh")
    )
