"""Pairwise correlations between numeric film measures."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    isnotnull,
    lit,
    posexplode,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.ordering import (
    add_preceding_aggregates,
    range_partition_and_sort,
)

MEASURES = (
    "budget_musd",
    "popularity",
    "revenue_musd",
    "runtime",
    "vote_average",
    "vote_count",
)


def measure_correlations(
    catalog: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures, over films where both are non-null.

    Both coefficients are exact, and are null if either measure is constant across those films.
    """
    measures = sorted(measures)
    indexes = range(len(measures))
    films = catalog.select(
        "id", array(*(col(name).cast("double") for name in measures)).alias("figures")
    )
    not_null_mask = transform("figures", isnotnull).alias("known")
    values = films.select(
        "id", not_null_mask, posexplode("figures").alias("measure", "value")
    ).dropna(subset="value")
    ranked = salted_lookup_join(
        values,
        _compute_mean_ranks(values, indexes),
        ["measure", "value"],
        spread_by="id",
    )

    # Column `m{a}_{b}` is the film's rank in measure a among films where b is non-null; `m{a}_{a}` is the raw value.
    per_film = ranked.groupBy("id").agg(
        *(
            expr(
                f"max(if(measure = {a}, {'value' if a == b else f'ranks[{b}]'}, null)) AS m{a}_{b}"
            )
            for a, b in product(indexes, repeat=2)
        )
    )
    pairs = list(combinations(indexes, 2))
    stack_args = ", ".join(
        f"{i}, m{a}_{a}, m{b}_{b}, m{a}_{b}, m{b}_{a}" for i, (a, b) in enumerate(pairs)
    )
    coefficients = (
        per_film.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair, a, b, rank_a, rank_b)"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            count("*").alias("movie_count"),
            _pearson_correlation("a", "b").alias("pearson"),
            _pearson_correlation("rank_a", "rank_b").alias("spearman"),
        )
    )
    pair_names = posexplode(lit([[measures[a], measures[b]] for a, b in pairs])).alias(
        "pair", "names"
    )
    return (
        catalog.sparkSession.range(1, numPartitions=1)
        .select(pair_names)
        .join(
            broadcast(coefficients), "pair", "left"
        )  # Safe to broadcast: one row per pair of measures.
        .selectExpr(
            "names[0] AS measure_a",
            "names[1] AS measure_b",
            "movie_count",
            "pearson",
            "spearman",
        )
        .fillna(0, "movie_count")
    )


def _compute_mean_ranks(values: DataFrame, indexes: range) -> DataFrame:
    """Compute each distinct value's mean rank among films where each other measure is non-null, using one sort."""
    counts = values.groupBy("measure", "value").agg(
        *(expr(f"count_if(known[{i}]) AS tied{i}") for i in indexes)
    )
    preceding_counts = add_preceding_aggregates(
        range_partition_and_sort(counts, ["value"], keys=["measure"]),
        ["measure"],
        **{f"below{i}": (F.sum, col(f"tied{i}")) for i in indexes},
    )
    ranks = array(
        *(expr(f"coalesce(below{i}, 0) + (tied{i} + 1) / 2") for i in indexes)
    )
    return preceding_counts.select("measure", "value", ranks.alias("ranks"))


def _pearson_correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
