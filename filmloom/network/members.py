"""Cast and crew memberships, keyed by person id to avoid name collisions and spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    explode,
)

from filmloom.ingest.credits import get_latest_credits

CAST, CREW = "cast_members", "crew_members"


def person_ids(*member_cols: str) -> Column:
    """Return the distinct non-null person ids in the given array columns of a credits document."""
    return array_distinct(
        array_compact(
            concat(*(coalesce(f"{name}.id", array()) for name in member_cols))
        )
    )


def get_film_teams(credits: DataFrame, *member_cols: str) -> DataFrame:
    """Return each film's `people` array from its latest credits document."""
    return get_latest_credits(credits, person_ids(*member_cols).alias("people")).drop(
        "fetched_at"
    )


def get_memberships(credits: DataFrame, *member_cols: str) -> DataFrame:
    """Return one row per `(film_id, person_id)` from each film's latest credits document."""
    return get_film_teams(credits, *member_cols).select(
        "film_id", explode("people").alias("person_id")
    )
