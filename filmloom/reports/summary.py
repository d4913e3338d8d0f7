"""Catalogue-wide summary statistics and name index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
)

from filmloom.functions.text import split_names, strip
from filmloom.functions.values import total

NAME_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "cast_names",
    "director",
)


def summary_statistics(catalog: DataFrame) -> DataFrame:
    """Return one row summarising the catalogue's size, date range, financials, ratings, genres and franchise share.

    Genre names are not trimmed, so names that differ only in whitespace count as distinct genres.
    """
    genre_count = catalog.select(explode(split_names("genres")).alias("genre")).agg(
        count_distinct("genre")
    )
    date_range = concat_ws(
        " to ",
        _format_as_timestamp(F.min("release_date")),
        _format_as_timestamp(F.max("release_date")),
    )
    stats = catalog.agg(
        count("*").alias("total_movies"),
        date_range.alias("date_range"),
        total("revenue_musd").alias("total_revenue_musd"),
        total("budget_musd").alias("total_budget_musd"),
        avg("revenue_musd").alias("avg_revenue_musd"),
        avg("budget_musd").alias("avg_budget_musd"),
        avg("vote_average").alias("avg_rating"),
        avg("popularity").alias("avg_popularity"),
        count("belongs_to_collection").alias("franchise_movies"),
    )
    return stats.select(
        *stats.columns[:-1],
        genre_count.scalar().alias("unique_genres"),
        "franchise_movies",
        expr("total_movies - franchise_movies AS standalone_movies"),
    )


def build_name_index(catalog: DataFrame) -> DataFrame:
    """Explode each delimited name column into one row per film and trimmed name, with its 1-based list position."""
    unpivoted = catalog.unpivot("id", list(NAME_COLUMNS), "list_name", "cell")
    exploded = unpivoted.select(
        "id", "list_name", posexplode(split_names("cell")).alias("index", "piece")
    )
    return exploded.select(
        "id", "list_name", expr("index + 1 AS place"), strip("piece").alias("name")
    )


def _format_as_timestamp(date_col: Column) -> Column:
    return coalesce(concat(date_col.cast("string"), lit(" 00:00:00")), lit("NaT"))
