"""Tests for search parameters, and for similarity search against brute-force pairwise baselines."""

import math
import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from filmloom.search import related, saved
from filmloom.search.criteria import Search, search_films
from filmloom.search.full_cast import search_full_cast
from filmloom.search.related import find_related_films
from filmloom.search.similar import find_similar_by_people
from filmloom.sources.tables import read_catalog
from filmloom.workspace import ScratchSpace
from tests.support import make_catalog_df, table, collect_sorted_values


@pytest.fixture
def catalog(spark):
    return make_catalog_df(
        spark,
        [
            {
                "genres": "Science Fiction|Action",
                "cast_names": "Ana Muñoz",
                "vote_average": 6.0,
            },
            {"genres": "Drama"},
            {"genres": "Action", "vote_average": 8.0},
        ],
    )


@pytest.mark.parametrize(
    ("search", "ids"),
    [
        (Search(), [3, 1, 2]),
        (Search(ascending=True), [1, 3, 2]),
        (Search(sort_by="no such column"), [1, 2, 3]),
        (Search(min_rating=0), [3, 1]),
        (Search(genres=["fiction", "ACTION"], cast="MUÑOZ"), [1]),
        (Search(genres="^action$"), [3]),
    ],
)
def test_search_returns_results_in_rank_order(catalog, search, ids):
    assert [
        (film.place, film.id) for film in search_films(catalog, search).collect()
    ] == list(enumerate(ids, 1))


def test_saved_searches_log_invalid_patterns_and_run_across_multiple_scans(
    spark, catalog, caplog
):
    patterns = {1: "action", 2: "(action", 3: "drama", 4: "*", 5: "fiction"}
    searches_df = table(
        spark,
        "saved_searches",
        [{"search_id": n, "genre_patterns": [p]} for n, p in patterns.items()],
    )
    result_df = saved.run_saved_searches(catalog, searches_df, per_scan=2)
    assert collect_sorted_values(result_df, "search_id", "place", "id") == [
        (1, 1, 3),
        (1, 2, 1),
        (3, 1, 2),
        (5, 1, 1),
    ]
    assert [record.args[0] for record in caplog.records] == [
        2,
        4,
    ] and "'(action'" in caplog.text


def test_valid_saved_searches_are_not_collected_to_driver(spark, catalog, monkeypatch):
    patterns = ["action", "drama"] * 30 + ["["]
    searches_df = table(
        spark,
        "saved_searches",
        [{"search_id": n, "genre_patterns": [p]} for n, p in enumerate(patterns)],
    )
    original_collect = type(searches_df).collect
    collected_ids = []

    def spy_collect(df):
        rows = original_collect(df)
        collected_ids.extend(
            row.search_id for row in rows if "genre_patterns" in df.columns
        )
        return rows

    monkeypatch.setattr(type(searches_df), "collect", spy_collect)
    actual = collect_sorted_values(
        saved.run_saved_searches(catalog, searches_df, per_scan=25),
        "search_id",
        "place",
        "id",
    )
    assert actual == [
        (n, rank, film_id)
        for n in range(60)
        for rank, film_id in enumerate([2] if n % 2 else [3, 1], 1)
    ]
    assert collected_ids == [60]


def test_full_cast_search_matches_literal_text(spark, catalog):
    members = [
        {"name": "JxVx Holt"},
        None,
        {"name": "j.v. holt (jr)", "role_name": "Cook"},
    ]
    credits_df = table(spark, "film_credits", [{"film_id": 2, "cast_members": members}])
    result_df = search_full_cast(catalog, credits_df, "J.V. Holt (")
    assert collect_sorted_values(
        result_df, "id", "billing", "role_name", "in_stored_cast"
    ) == [(2, 3, "Cook", False)]


@pytest.mark.parametrize(("threshold", "min_people"), [(0.5, 4), (0.3, 1), (0.8, 2)])
def test_similar_films_match_brute_force_jaccard(
    spark, as_if_large, threshold, min_people
):
    rng = random.Random(2)
    casts = [
        {"Star", *rng.sample("abcdefghijklmnop", rng.randint(0, 11)), f"Extra {n % 90}"}
        for n in range(130)
    ]
    expected = [
        (id_a, id_b, len(cast_a & cast_b))
        for (id_a, cast_a), (id_b, cast_b) in combinations(enumerate(casts, 1), 2)
        if min(len(cast_a), len(cast_b)) >= min_people
        and len(cast_a & cast_b) / len(cast_a | cast_b) >= threshold
    ]
    films_df = make_catalog_df(
        spark, [{"cast_names": "|".join(sorted(cast))} for cast in casts]
    )
    assert (
        collect_sorted_values(
            find_similar_by_people(films_df, threshold, min_people),
            "id_a",
            "id_b",
            "shared_count",
        )
        == expected
    )


def test_related_films_are_scored_on_all_features_with_high_recall(spark, as_if_large):
    rng = random.Random(4)
    pools = [
        ("director", "XYZUVW", 3),
        ("cast_names", "abcdefghijklmnopqrst", 7),
        ("genres", "DCWHT", 4),
    ]
    pools.append(("overview", "hijklmnopqrstuvwxyz", 9))
    films = [
        {
            c: "|".join(rng.sample(pool, rng.randint(0, max_size)))
            for c, pool, max_size in pools
        }
        for _ in range(80)
    ]
    films.append({})
    features = {
        n: {(c, name) for c in film for name in film[c].split("|") if name}
        for n, film in enumerate(films, 1)
    }
    doc_freq = Counter(
        feature for feature_set in features.values() for feature in feature_set
    )
    weights = {
        f: math.ceil(math.log(82 / n) * (50 if f[0] == "overview" else 100))
        for f, n in doc_freq.items()
    }

    def compute_similarity(film_id, other_id):
        left = features[film_id]
        right = features[other_id]
        shared_weight, *total_weights = (
            sum(map(weights.get, feature_set))
            for feature_set in (left & right, left, right)
        )
        return shared_weight and shared_weight / math.sqrt(math.prod(total_weights))

    actual = collect_sorted_values(
        find_related_films(make_catalog_df(spark, films)),
        "id",
        "place",
        "related_id",
        "score",
    )
    assert [row[:2] for row in actual] == [
        (film_id, rank) for film_id in features for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [compute_similarity(film_id, other_id) for film_id, _, other_id, _ in actual]
    )
    top5_cutoffs = {
        film_id: sorted(
            compute_similarity(film_id, other_id)
            for other_id in features
            if other_id != film_id
        )[-5]
        for film_id in features
    }
    assert sum(
        score >= top5_cutoffs[film_id] - 1e-9 for film_id, *_, score in actual
    ) >= 0.95 * len(actual)


@pytest.mark.parametrize("orderings", [32, 1])
def test_related_films_match_brute_force_ranking(spark, as_if_large, orderings):
    rng = random.Random(5)
    vocabulary = [f"word{n}" for n in range(300)]
    token_sets = [
        set(rng.sample(vocabulary, rng.choice([0, 2, 8, 12, 12, 70])))
        for _ in range(400)
    ]
    token_sets += (
        [{"twin"}] * 20
        + [{"tie", f"own{n}"} for n in range(20)]
        + [{"couple"}] * 2
        + [{"alone"}]
    )
    features = dict(enumerate(token_sets, 1))
    popularity = {film_id: rng.choice([None, 1.0, 2.0, 3.0]) for film_id in features}
    doc_freq = Counter(token for tokens in token_sets for token in tokens)
    weights = {
        token: math.ceil(50 * math.log((len(token_sets) + 1) / n))
        for token, n in doc_freq.items()
    }
    total_weights = {
        film_id: sum(map(weights.get, tokens)) for film_id, tokens in features.items()
    }

    def sort_key(film_id, other_id):
        shared_weight = sum(map(weights.get, features[film_id] & features[other_id]))
        return (
            shared_weight
            and -shared_weight
            / math.sqrt(total_weights[film_id] * total_weights[other_id]),
            -(popularity[other_id] or 0),
            other_id,
        )

    top_matches = {
        film_id: sorted(
            sort_key(film_id, other_id) for other_id in features if other_id != film_id
        )[:5]
        for film_id in features
    }
    expected = [
        (film_id, rank, other_id)
        for film_id in features
        for rank, (*_, other_id) in enumerate(top_matches[film_id], 1)
    ]
    films_df = make_catalog_df(
        spark,
        [
            {"overview": " ".join(features[n]), "popularity": popularity[n]}
            for n in features
        ],
    )
    assert (
        collect_sorted_values(
            find_related_films(films_df, orderings=orderings),
            "id",
            "place",
            "related_id",
        )
        == expected
    )


def generate_skewed_token_sets(count: int) -> list[set[int]]:
    """Generate sets of token IDs with Zipf weights, so a few tokens are very common and most are rare."""
    rng = random.Random(6)
    weights = [1 / n for n in range(1, 601)]
    return [
        set(rng.choices(range(600), weights, k=rng.choice([0, 2, 15, 25, 25, 90])))
        for _ in range(count)
    ]


def tokens_to_overview(tokens: set[int]) -> str:
    return " ".join(f"word{n}" for n in tokens)


def test_related_films_scratch_usage_stays_below_twice_input_size(
    spark, monkeypatch, tmp_path
):
    overviews = [
        tokens_to_overview(tokens) for tokens in generate_skewed_token_sets(2000)
    ]
    original_store = ScratchSpace.store
    scratch_sizes = []
    monkeypatch.setattr("filmloom.workspace.shared_folder", lambda _: str(tmp_path))

    def store_and_measure(scratch, df):
        stored_df = original_store(scratch, df)
        scratch_sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        )
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", store_and_measure)
    assert find_related_films(
        make_catalog_df(spark, [{"overview": text} for text in overviews])
    ).count() == 5 * len(overviews)
    assert 0 < max(scratch_sizes) < 2 * sum(map(len, overviews))


@pytest.mark.parametrize(("films_per_block", "length"), [(1500, 5), (600, 2)])
def test_related_films_are_exact_regardless_of_block_size(
    spark, monkeypatch, films_per_block, length
):
    token_sets = generate_skewed_token_sets(2900) + [{1, 7, 300}] * 100
    popularity = [float(n % 7) for n in range(len(token_sets))]
    doc_term_matrix = np.array(
        [[token in tokens for token in range(600)] for tokens in token_sets], float
    )
    shared_weights = (
        doc_term_matrix
        * np.ceil(50 * np.log((len(token_sets) + 1) / doc_term_matrix.sum(axis=0)))
        @ doc_term_matrix.T
    )
    scores = shared_weights / np.sqrt(
        np.maximum(np.outer(shared_weights.diagonal(), shared_weights.diagonal()), 1)
    )
    np.fill_diagonal(scores, -1)
    expected = [
        (film_idx - 1000, rank, other_idx - 1000, row[other_idx])
        for film_idx, row in enumerate(scores)
        for rank, other_idx in enumerate(
            np.lexsort((np.negative(popularity), -row))[:length], 1
        )
    ]
    films = [
        {
            "id": n - 1000,
            "overview": tokens_to_overview(tokens),
            "popularity": popularity[n],
        }
        for n, tokens in enumerate(token_sets)
    ]
    monkeypatch.setattr(related, "_FILMS_PER_BLOCK", films_per_block)
    assert (
        collect_sorted_values(
            find_related_films(make_catalog_df(spark, films), length),
            "id",
            "place",
            "related_id",
            "score",
        )
        == expected
    )


def test_related_films_handle_small_catalog_with_duplicate_and_null_ids(spark):
    films_df = make_catalog_df(
        spark,
        [{"id": film_id, "genres": "Drama"} for film_id in (1, 1, 2, None)]
        + [{"id": 3}],
    )
    assert collect_sorted_values(find_related_films(films_df)) == [
        (1, 1, 2, 1.0, "genre"),
        (1, 2, 3, 0.0, ""),
        (2, 1, 1, 1.0, "genre"),
        (2, 2, 3, 0.0, ""),
        (3, 1, 1, 0.0, ""),
        (3, 2, 2, 0.0, ""),
    ]
    assert find_related_films(films_df, length=0).count() == 0
    assert find_related_films(films_df.filter("id IS NULL")).count() == 0
    assert collect_sorted_values(
        find_related_films(make_catalog_df(spark, [{}, {}]))
    ) == [(1, 1, 2, 0.0, ""), (2, 1, 1, 0.0, "")]


def test_related_films_rank_near_duplicates_highest(spark):
    common_fields = {"director": "Abe|Bo|Cy", "genres": "Drama|War|Crime|Music"}
    base_overview = " ".join(f"story{n}" for n in range(40))
    near_duplicates = [
        common_fields | {"overview": f"{base_overview} rare{n}a rare{n}b rare{n}c"}
        for n in range(3)
    ]
    distractors = [
        {"overview": f"rare{n % 3}{'abc'[n // 3]} other{n}"} for n in range(9)
    ]
    filler_films = [
        {"genres": "Drama", "overview": f"story{n % 40} filler{n} word{n % 7}"}
        for n in range(600)
    ]
    top_matches_df = find_related_films(
        make_catalog_df(spark, near_duplicates + distractors + filler_films)
    ).filter("id <= 3 AND place <= 2")
    expected = [
        (film_id, other_id, "director and genre and keyword")
        for film_id, other_id in permutations([1, 2, 3], 2)
    ]
    assert (
        collect_sorted_values(top_matches_df, "id", "related_id", "shared") == expected
    )


def test_related_films_recover_franchises_without_using_franchise_labels(
    spark, data_root
):
    catalog_df = read_catalog(spark, str(data_root / "sf0.01"))
    franchise_by_id = {
        film_id: name
        for film_id, name in catalog_df.select("id", "belongs_to_collection").collect()
        if name
    }
    franchise_sizes = Counter(franchise_by_id.values())
    eligible_ids = {
        film_id
        for film_id, name in franchise_by_id.items()
        if franchise_sizes[name] > 1
    }
    pairs = collect_sorted_values(find_related_films(catalog_df), "id", "related_id")
    matched_ids = {
        film_id
        for film_id, other_id in pairs
        if film_id in eligible_ids
        and franchise_by_id.get(other_id) == franchise_by_id[film_id]
    }
    assert len(pairs) == 5 * catalog_df.count()
    assert len(matched_ids) > 0.85 * len(eligible_ids)
