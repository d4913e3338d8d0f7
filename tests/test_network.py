"""Tests comparing the network jobs with exact solutions on small graphs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import permutations

import numpy as np
import pytest

from filmloom.network import estimates, groups, influence, separation
from filmloom.workspace import ScratchSpace
from tests.support import make_catalog_df, table, collect_sorted_values


def make_credits_df(spark, casts, crews=None):
    def make_members(person_ids):
        return [{"id": person_id} for person_id in person_ids]

    records = (
        {
            "film_id": n,
            "fetched_at": datetime(2025, 3, 1),
            "cast_members": make_members(cast),
            "crew_members": make_members(crew),
        }
        for n, (cast, crew) in enumerate(zip(casts, crews or [[]] * len(casts)), 1)
    )
    return table(spark, "film_credits", records)


def test_separation_traverses_full_chain_and_prunes_roles_each_iteration(
    spark, monkeypatch
):
    original_store = ScratchSpace.store
    row_counts = []

    def store_and_count(self, roles_df):
        stored_df = original_store(self, roles_df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", store_and_count)
    casts = [[0, None], [0], *([n, n + 1] for n in range(9)), [8, 9, 9], [50, 51]]
    expected = [
        (0, 0, None),
        *((n, n, n + 2) for n in range(1, 10)),
        (50, None, None),
        (51, None, None),
    ]
    assert (
        collect_sorted_values(
            separation.degrees_of_separation(make_credits_df(spark, casts))
        )
        == expected
    )
    assert row_counts == [24, 20, 18, 16, 14, 12, 10, 8, 6, 2]


def test_actor_influence_matches_exact_pagerank(spark, as_if_large):
    rng = random.Random(6)
    casts = [
        ["Star"] * (n % 3 == 0) + [f"A{rng.randrange(150)}" for _ in range(n % 5)]
        for n in range(200)
    ]
    casts += [[f"Chain {n}", f"Chain {n + 1}"] for n in range(12)] + [
        ["Hub", f"Spoke {n}"] for n in range(40)
    ]
    casts += [[f"A{n}" for n in range(100, 190)], ["Alone", " Alone", ""]]
    pair_counts = Counter(
        pair
        for cast in casts
        for pair in permutations({name.strip() for name in cast} - {""}, 2)
    )
    actors = sorted({actor for actor, _ in pair_counts})
    weights = np.array(
        [[pair_counts[source, target] for target in actors] for source in actors]
    )
    scores = np.linalg.solve(
        np.eye(len(actors)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(actors), 0.15),
    )

    catalog = make_catalog_df(
        spark, [{"cast_names": "|".join(cast) or None} for cast in casts]
    )
    assert collect_sorted_values(influence.actor_influence(catalog)) == [
        (actor, pytest.approx(score, rel=0.01), np.count_nonzero(edge_weights))
        for actor, score, edge_weights in zip(actors, scores, weights)
    ]


def test_recovers_planted_communities_despite_hub_and_cross_community_edges(
    spark, as_if_large
):
    rng = random.Random(7)
    planted_communities = [range(start, start + 14) for start in range(100, 700, 100)]
    casts = [
        rng.sample(community, 7) for community in planted_communities for _ in range(15)
    ]
    crews = [
        [1] * (n % 3 == 0)
        + [rng.choice(rng.choice(planted_communities))] * (n % 4 == 0)
        for n in range(len(casts))
    ]
    actual_pdf = groups.collaboration_communities(
        make_credits_df(spark, [*casts, [900, 901, None]], [*crews, []])
    ).toPandas()

    non_hub_pdf = actual_pdf[actual_pdf.person_id != 1]
    communities = non_hub_pdf.groupby("community_id").person_id.agg(list)
    assert sorted(map(sorted, communities)) == [
        *map(list, planted_communities),
        [900, 901],
    ]
    assert (
        actual_pdf.community_id
        == actual_pdf.groupby("community_id").person_id.transform("min")
    ).all()
    assert (
        actual_pdf.community_size
        == actual_pdf.groupby("community_id").person_id.transform("size")
    ).all()
    assert (
        non_hub_pdf.loyalty.mean() > 0.9
        and actual_pdf.loyalty[actual_pdf.person_id == 1].item() < 0.3
    )


def test_label_propagation_is_stable_after_convergence(spark):
    rng = random.Random(3)
    pairs = {
        (film_id, film_id // 2 + rng.randrange(12))
        for film_id in range(120)
        for _ in range(4)
    }
    edges_df = spark.createDataFrame(
        [(*pair, 1 + pair[1] % 3) for pair in pairs], ["film_id", "person_id", "vote"]
    )
    with ScratchSpace() as scratch:
        edges_df = scratch.store(edges_df.coalesce(2))
        converged_df = groups.propagate_labels(
            edges_df,
            edges_df.selectExpr("film_id", "film_id AS circle").distinct(),
            scratch,
        )
        assert 1 < converged_df.select("circle").distinct().count() < 60
        assert collect_sorted_values(
            groups.propagate_labels(edges_df, converged_df, scratch)
        ) == collect_sorted_values(converged_df)


def test_distinct_people_estimates_are_within_five_percent(spark):
    rng = random.Random(8)
    years = [rng.choice([1994, 1995, 2001]) for _ in range(300)] + [1950, None]
    casts = [[None, *rng.sample(range(90_000), 200)] for _ in range(300)] + [[], [1]]
    crews = [rng.sample(range(80_000, 95_000), 30) for _ in range(300)] + [[4, 4], [2]]
    people_by_period = defaultdict(lambda: (set(), set()))
    for year, cast, crew in zip(years, casts, crews):
        for period in (str(year), f"{year // 10}0s", "all") if year else ():
            people_by_period[period][0].update(
                person_id for person_id in cast if person_id is not None
            )
            people_by_period[period][1].update(crew)

    catalog = make_catalog_df(
        spark, [{"release_date": year and date(year, 1, 1)} for year in years]
    )
    assert collect_sorted_values(
        estimates.estimate_distinct_people(
            catalog, make_credits_df(spark, casts, crews)
        )
    ) == [
        (
            period,
            *(pytest.approx(len(ids), rel=0.05) for ids in (cast, crew, cast | crew)),
        )
        for period, (cast, crew) in sorted(people_by_period.items())
    ]


def test_finds_frequent_actors_when_cardinality_exceeds_sketch_capacity(spark):
    casts = [
        [
            f"Regular {int(1 / (n / 40_000 + 1e-3))}",
            *(f"Extra {n} {k}" for k in range(4)),
        ]
        for n in range(40_000)
    ]
    counts = Counter(name for cast in casts for name in cast)
    total = counts.total()
    catalog = make_catalog_df(
        spark, [{"cast_names": "|".join([*cast, f" {cast[0]}", ""])} for cast in casts]
    )
    rows_by_actor = {
        row.actor: row
        for row in estimates.estimate_frequent_actors(catalog.repartition(3)).collect()
    }

    assert {
        name for name, count in counts.items() if count >= 0.001 * total
    } <= rows_by_actor.keys()
    for name, row in rows_by_actor.items():
        assert row.total_billings == total and counts[name] >= 0.0005 * total
        assert abs(row.estimated_movies - counts[name]) <= 0.0005 * total
