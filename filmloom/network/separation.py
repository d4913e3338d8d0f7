"""Degrees of separation between each actor and the most prolific actor."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from filmloom.network.members import CAST, get_memberships
from filmloom.operators.joins import KeySalter
from filmloom.workspace import ScratchSpace, materialize, create_scratch_folder

_LEVEL_SCHEMA = "person_id bigint, distance int, via_film_id bigint"


def degrees_of_separation(credits: DataFrame) -> DataFrame:
    """Compute each actor's `distance` from the actor with the most films, or null if unreachable.

    `via_film_id` is the lowest id among films shared with an actor one level closer. Uses breadth-first
    search with no depth limit. Roles in visited films are pruned, so each level processes fewer rows
    than the last.
    """
    spark = credits.sparkSession
    roles = materialize(get_memberships(credits, CAST))
    salter = KeySalter(roles, ["person_id"])
    actors = roles.groupBy("person_id").count()

    folder = create_scratch_folder(spark)
    paths: list[str] = []
    next_frontier = (
        actors.orderBy(desc("count"), "person_id")
        .limit(1)
        .withColumn("via_film_id", lit(None))
    )
    with ScratchSpace() as scratch:
        for distance in count():
            paths.append(f"{folder}/{distance}")
            next_frontier.selectExpr(
                "person_id", f"{distance} AS distance", "bigint(via_film_id)"
            ).write.parquet(paths[-1])
            frontier = spark.read.schema(_LEVEL_SCHEMA).parquet(paths[-1])
            if frontier.isEmpty():
                break
            unvisited_roles = (
                roles.filter("NOT visited").drop("visited") if distance else roles
            )
            frontier_roles = salter.join(
                salter.spread(unvisited_roles, "film_id"), frontier, "semi"
            )
            visited = frontier_roles.selectExpr("film_id", "true AS visited").distinct()
            previous_roles, roles = roles, scratch.store(
                unvisited_roles.join(visited, "film_id", "left").fillna(False)
            )
            scratch.release(previous_roles)
            # Films from earlier levels are pruned, so any already visited actor here is in the current frontier.
            co_stars = (
                roles.filter("visited")
                .groupBy("person_id")
                .agg(F.min("film_id").alias("via_film_id"))
            )
            next_frontier = co_stars.join(frontier, "person_id", "anti")
    return actors.select("person_id").join(
        spark.read.schema(_LEVEL_SCHEMA).parquet(*paths), "person_id", "left"
    )
