"""Film change history and vote trends derived from repeated fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
)

from filmloom.cleaning.conversion import convert_values
from filmloom.cleaning.rules import is_usable
from filmloom.operators.ordering import (
    add_preceding_aggregates,
    range_partition_and_sort,
)
from filmloom.operators.picking import last_per_key, top_rows
from filmloom.workspace import checkpoint

TRACKED_COLUMNS = ("title", "status", "revenue_musd", "vote_count", "vote_average")


def change_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of `TRACKED_COLUMNS`, with one row per film version and its validity period.

    Consecutive fetches with the same tracked values form one version; the current one has a null `valid_to`.
    Fetches are deduplicated by id and timestamp, keeping the last in input order. Timelines are range
    partitioned, so a film can have any number of fetches.
    """
    projected = raw.select(
        "row_id",
        "fetched_at",
        "id",
        "title",
        "status",
        "revenue",
        "vote_count",
        "vote_average",
    )
    converted = convert_values(projected).select(
        "id", "fetched_at", "row_id", struct(*TRACKED_COLUMNS).alias("tracked")
    )
    fetches = last_per_key(
        converted.filter(isnotnull("id")), ["id", "fetched_at"], ["row_id"]
    ).drop("row_id")
    # A version is emitted by the row that closes it, so append a sentinel row with a null timestamp for each film.
    timelines = fetches.unionByName(
        fetches.select("id").distinct(), allowMissingColumns=True
    )

    with_previous = add_preceding_aggregates(
        range_partition_and_sort(
            timelines, [asc_nulls_last("fetched_at")], keys=["id"]
        ),
        ["id"],
        fetches_before=(F.sum, lit(1)),
        previous=(F.max, struct("fetched_at", "tracked")),
    )
    changes = checkpoint(
        with_previous.filter("NOT tracked <=> previous.tracked").drop("previous")
    )
    versions = add_preceding_aggregates(
        changes,
        ["id"],
        version_no=(F.sum, lit(1)),
        ended=(F.max, struct("fetched_at", "fetches_before", "tracked")),
    )
    return versions.filter(isnotnull("ended")).selectExpr(
        "id",
        "int(version_no) AS version_no",
        "ended.tracked.*",
        "ended.fetched_at AS valid_from",
        "fetched_at AS valid_to",
        "fetches_before - coalesce(ended.fetches_before, 0) AS fetch_count",
    )


def trending_films(raw: DataFrame, limit: int = 20) -> DataFrame:
    """Rank released films by votes gained per day between their first and last fetch, at least a day apart."""
    converted = convert_values(
        raw.select("row_id", "fetched_at", "id", "title", "status", "vote_count")
    )
    snapshot = struct("fetched_at", "row_id", "title", "vote_count")
    valid_fetches = converted.filter(is_usable() & (col("vote_count") >= 0))
    vote_growth = (
        valid_fetches.groupBy("id")
        .agg(F.min(snapshot).alias("earliest"), F.max(snapshot).alias("latest"))
        .selectExpr(
            "id",
            "latest.title",
            "latest.vote_count - earliest.vote_count AS votes_gained",
            "bigint(latest.fetched_at - earliest.fetched_at) / 86400 AS days_observed",
        )
        .filter("votes_gained > 0 AND days_observed >= 1")
        .withColumn("votes_per_day", expr("votes_gained / days_observed"))
    )
    return top_rows(vote_growth, [desc("votes_per_day"), "id"], limit)
