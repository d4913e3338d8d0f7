"""Collaboration graph queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.network import estimates, groups, influence, separation
from filmloom.sources.tables import read_catalog, read_table


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of people linked directly or indirectly by shared films."""
    return groups.collaboration_groups(read_table(spark, data_dir, "film_credits"))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of cast and crew who frequently work together."""
    return groups.collaboration_communities(read_table(spark, data_dir, "film_credits"))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's shortest-path distance, in shared films, from the most prolific actor."""
    return separation.degrees_of_separation(read_table(spark, data_dir, "film_credits"))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score top-billed actors by PageRank centrality in the co-star graph."""
    return influence.actor_influence(read_catalog(spark, data_dir))


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors and crew members per year, per decade and overall."""
    return estimates.estimate_distinct_people(
        read_catalog(spark, data_dir), read_table(spark, data_dir, "film_credits")
    )


def approx_busiest_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which actors account for at least 0.1% of all top billings."""
    return estimates.estimate_frequent_actors(read_catalog(spark, data_dir))
