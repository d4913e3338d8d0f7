"""PageRank of top-billed actors, with edges weighted by the number of shared films."""

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
)

from filmloom.functions.columns import explode_with_size
from filmloom.functions.text import distinct_names
from filmloom.operators.joins import KeySalter, salted_lookup_join
from filmloom.workspace import ScratchSpace, materialize

log = logging.getLogger(__name__)

_STEPS_BETWEEN_CHECKS = 6


def actor_influence(
    catalog: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank `score` and exact `costar_count` of every actor with a co-star. Scores average 1.

    Iteration stops once the relative error of every score is guaranteed to be within `tolerance`.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance above 0"
        )
    film_cast = catalog.select(
        col("id").alias("film"), explode_with_size(distinct_names("cast_names"), "name")
    )
    film_cast = film_cast.filter("size > 1").selectExpr(
        "film", "name", "size - 1 AS costars"
    )
    # Replace names with numeric surrogate keys, which are much cheaper to shuffle and sort on every iteration.
    actors = materialize(
        film_cast.groupBy("name")
        .agg(
            count("*").alias("films"),
            F.sum("costars").alias("weight"),
            F.max("costars").alias("most_costars"),
            max_by("film", "costars").alias("largest_film"),
        )
        .withColumn("actor", monotonically_increasing_id())
    )
    billings = materialize(
        salted_lookup_join(film_cast, actors, ["name"], spread_by="film").select(
            "film", "actor", "largest_film"
        )
    )
    return (
        actors.join(_page_rank(billings, actors, damping, tolerance), "actor")
        .join(_count_additional_costars(billings), "actor", "left")
        .selectExpr(
            "name AS actor",
            "score",
            "most_costars + coalesce(further_costars, 0) AS costar_count",
        )
    )


def _page_rank(
    billings: DataFrame, actors: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    salter = KeySalter(billings, ["actor"])
    salted_billings = salter.spread(billings.select("film", "actor"), "film")
    # Initialise from film counts, which roughly track the final scores.
    initial_score = (
        1
        - damping
        + damping * col("films") / (actors.agg(avg("films")).first()[0] or 1)
    )
    state = actors.select(
        "actor",
        "weight",
        initial_score.alias("current"),
        initial_score.alias("previous"),
    )
    with ScratchSpace() as scratch:
        while True:
            previous_state = state
            for _ in range(_STEPS_BETWEEN_CHECKS):
                state = _page_rank_step(salter.join(salted_billings, state), damping)
            state = scratch.store(state)
            scratch.release(previous_state)
            error = _error_bound(state, damping)
            log.info("PageRank scores are within %.3g of their true values", error)
            if error <= tolerance / (1 + tolerance):
                return materialize(state.select("actor", "score"))


def _page_rank_step(billings_with_state: DataFrame, damping: float) -> DataFrame:
    """Run one iteration, summing contributions per film and subtracting each actor's own to avoid a self-join.

    In the result, `score` is the standard PageRank update of `previous`, and `current` extrapolates it with
    momentum. The graph is undirected, so this momentum is known to converge and saves two thirds of the iterations.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    contrib = expr("current / weight")
    received = billings_with_state.withColumn(
        "received", F.sum(contrib).over(Window.partitionBy("film")) - contrib
    )
    updated = received.groupBy("actor").agg(
        expr(f"{1 - damping}D + {damping}D * sum(received) AS score"),
        *(expr(f"max({name}) AS {name}") for name in ("weight", "current", "previous")),
    )
    return updated.selectExpr(
        "actor",
        "weight",
        "score",
        f"previous + {momentum}D * (score - previous) AS current",
        "current AS previous",
    )


def _error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of all scores, based on the last update's residual.

    Uses the tighter of two bounds: the absolute residual and the residual normalised by the actor's total
    edge weight. The latter stays tight when one actor's score is very large.
    """
    residual = "abs(score - previous)"
    weighted_bound = f"if(min(previous) > 0, max({residual} / weight) / min(previous / weight), null)"
    return (
        state.selectExpr(f"least(max({residual}), {weighted_bound})").first()[0] or 0.0
    ) / (1 - damping)


def _count_additional_costars(billings: DataFrame) -> DataFrame:
    """Count each actor's distinct co-stars outside their largest cast, which is counted separately by its size."""
    casts = billings.selectExpr("film", "actor AS costar")
    return (
        billings.filter("film != largest_film")
        .join(casts, "film")
        .filter("actor != costar")
        .selectExpr("actor", "largest_film AS film", "costar")
        .distinct()
        .join(casts, ["film", "costar"], "anti")
        .groupBy("actor")
        .agg(count("*").alias("further_costars"))
    )
