"""Connected components and community detection on the collaboration graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from filmloom.network.members import CAST, CREW, get_memberships, get_film_teams
from filmloom.operators.components import connected_components
from filmloom.operators.joins import KeySalter, salted_lookup_join
from filmloom.workspace import ScratchSpace, materialize


def collaboration_groups(credits: DataFrame) -> DataFrame:
    """Assign each person to a connected component of collaborators, identified by its lowest person id."""
    # A star of edges per film gives the same connectivity as an edge between every pair of its people.
    teams = get_film_teams(credits, CAST, CREW).withColumn(
        "source", array_min("people")
    )
    edges = materialize(teams.select("source", explode("people").alias("target")))
    # Each film has exactly one self-loop, so counting self-loops counts each film once.
    film_counts = (
        edges.filter("source = target").groupBy(col("source").alias("node")).count()
    )
    people = materialize(connected_components(edges).join(film_counts, "node", "left"))
    groups = people.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("count").alias("group_films"),
    )
    members = people.select(col("node").alias("person_id"), "component")
    return salted_lookup_join(
        members, groups, ["component"], spread_by="person_id"
    ).drop("component")


def collaboration_communities(credits: DataFrame) -> DataFrame:
    """Assign each person to a community of frequent collaborators using label propagation.

    Each film starts with its own label. In each iteration, people take the most common label of their films,
    then films take the label with the most votes from their people. People with one film don't vote, since they
    would only repeat its label. High-degree people are down-weighted so one person can't merge communities.

    A community is identified by its lowest person id. `loyalty` is the fraction of a person's films in it.
    """
    with ScratchSpace() as scratch:
        memberships = scratch.store(get_memberships(credits, CAST, CREW))
        # Use integer weights so that the sums, and therefore the result, don't depend on row order.
        multi_film_people = memberships.groupBy("person_id").count().filter("count > 1")
        weights = multi_film_people.select(
            "person_id", expr("ceil(1e6 * (count - 1) / pow(count, 1.5)) AS vote")
        )
        edges = scratch.store(
            salted_lookup_join(memberships, weights, ["person_id"], spread_by="film_id")
        )
        film_labels = propagate_labels(
            edges, edges.selectExpr("film_id", "film_id AS circle").distinct(), scratch
        )
        labelled = memberships.join(film_labels, "film_id", "left").withColumn(
            "circle", coalesce("circle", "film_id")
        )
        person_labels = materialize(_majority_label(labelled, "person_id", lit(1)))
    communities = person_labels.groupBy("circle").agg(
        F.min("person_id").alias("community_id"), count("*").alias("community_size")
    )
    return salted_lookup_join(
        person_labels, communities, ["circle"], spread_by="person_id"
    ).selectExpr(
        "person_id",
        "community_id",
        "community_size",
        "all_votes AS film_count",
        "votes / all_votes AS loyalty",
    )


def propagate_labels(
    edges: DataFrame, film_labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Propagate the films' `circle` labels along the `(film_id, person_id, vote)` edges until none changes.

    Convergence is guaranteed: neither phase of an iteration lowers the total weight of intra-community edges,
    and a film changes label only if that raises the total, so no state can repeat.
    """
    salter = KeySalter(edges, ["person_id"])
    previous_labels = film_labels
    while True:
        person_labels = _majority_label(
            edges.join(film_labels, "film_id"), "person_id", lit(1)
        ).select("person_id", "circle")
        votes = salter.join(salter.spread(edges, "film_id"), person_labels).selectExpr(
            "film_id", "circle", "2 * vote"
        )
        # The other weights are doubled, so adding 1 for the current label only breaks ties.
        votes = (
            film_labels.selectExpr("film_id", "circle", "1L AS vote")
            .union(votes)
            .repartition("film_id")
        )
        new_labels = scratch.store(_majority_label(votes, "film_id", col("vote")))
        scratch.release(previous_labels)
        previous_labels = new_labels
        film_labels = new_labels.select("film_id", "circle")
        if new_labels.filter("votes % 2 = 0").isEmpty():
            return film_labels


def _majority_label(votes: DataFrame, key: str, weight: Column) -> DataFrame:
    """Return the `circle` with the most `votes` for each key. Ties are broken by hash to avoid id-order bias."""
    vote_totals = votes.groupBy(key, "circle").agg(F.sum(weight).alias("votes"))
    top_label = F.max(struct("votes", xxhash64("circle"), "circle"))
    return vote_totals.groupBy(key).agg(
        top_label["circle"].alias("circle"),
        top_label["votes"].alias("votes"),
        F.sum("votes").alias("all_votes"),
    )
