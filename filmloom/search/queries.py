"""Search queries over a data directory. The default arguments are examples that match the sample tables."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.search import criteria, full_cast, related, saved, similar
from filmloom.search.criteria import Search
from filmloom.sources.tables import read_catalog, read_table

EXAMPLE_SEARCH = Search(
    genres=("dram.", "ROMANCE|crime"),
    cast="IÑO|ÜL",
    director="",
    min_rating=0,
    sort_by="revenue_musd",
    ascending=True,
)


def search_films(
    spark: SparkSession, data_dir: str, search: Search = EXAMPLE_SEARCH
) -> DataFrame:
    """Search the catalogue by any combination of genre, cast and director patterns and a minimum rating."""
    return criteria.search_films(read_catalog(spark, data_dir), search)


def search_genres_actor(
    spark: SparkSession, data_dir: str, actor: str = criteria.EXAMPLE_GENRE_ACTOR
) -> DataFrame:
    """Find an actor's science fiction action films, highest rated first."""
    return criteria.search_by_actor_and_genres(read_catalog(spark, data_dir), actor)


def search_actor_director(
    spark: SparkSession,
    data_dir: str,
    actor: str = criteria.EXAMPLE_PAIRED_ACTOR,
    director: str = criteria.EXAMPLE_PAIRED_DIRECTOR,
) -> DataFrame:
    """Find the films that an actor made with a director, shortest first."""
    return criteria.search_by_actor_and_director(
        read_catalog(spark, data_dir), actor, director
    )


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in one job. Searches with an invalid pattern are logged and skipped."""
    return saved.run_saved_searches(
        read_catalog(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )


def search_full_cast(
    spark: SparkSession, data_dir: str, name: str = criteria.EXAMPLE_GENRE_ACTOR
) -> DataFrame:
    """Find all of an actor's films in the full credits, including roles billed sixth or lower."""
    return full_cast.search_full_cast(
        read_catalog(spark, data_dir), read_table(spark, data_dir, "film_credits"), name
    )


def similar_films_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films made by largely the same people, such as sequels without a franchise label."""
    return similar.find_similar_by_people(read_catalog(spark, data_dir))


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five related films for each film, based on overviews, genres, cast and directors."""
    return related.find_related_films(read_catalog(spark, data_dir))
