import random
import re
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm import near_duplicates, queries
from filmloom.llm.odd_sketches import (
    JaccardSimilarity,
    estimate_jaccard,
    compute_minhashes,
    build_odd_sketches,
)
from filmloom.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    replace_random_words,
    make_df,
    generate_text,
    measure_shuffle_bytes,
    words,
)
from tests.support import collect_sorted_values


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(rows: list[tuple], similarity: JaccardSimilarity) -> Counter:
    shingle_sets = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        intersection_size = len(left & right)
        if 100 * intersection_size >= similarity.percent * (
            len(left) + len(right) - intersection_size
        ):
            min_label, max_label = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return Counter(
        (doc_id, len(shingle_set), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


def build_corpus() -> list[tuple]:
    rng = random.Random(5)
    base = generate_text(rng, 200)
    long_text = generate_text(rng, 200_000)
    chain = [generate_text(rng, 150)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 3))
    # Each text's similarity to the base is near the threshold, and each has one close match other than the base.
    borderline_texts = [
        replace_random_words(rng, base, rng.randint(3, 8)) for _ in range(25)
    ]
    texts = (
        [base] * 20
        + [replace_random_words(rng, base, 1) for _ in range(30)]
        + chain
        + borderline_texts
    )
    texts += [replace_random_words(rng, text, 3) for text in borderline_texts] + [
        generate_text(rng, 30) for _ in range(20)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "É",
        "é",
        base.upper(),
        long_text,
        replace_random_words(rng, long_text, 100),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        rows[0],
        (None, base),
        (None, base),
        (999, chain[3]),
        (999, long_text),
    ]


def test_clusters_match_brute_force(spark, tmp_path):
    rows = build_corpus()
    result = queries.near_duplicates(
        spark, data_dir(tmp_path, documents=make_df(spark, rows, clashing=True))
    )
    assert Counter(map(tuple, result.collect())) == brute_force_clusters(
        rows, JaccardSimilarity(3, 85)
    )


def test_splitting_buckets_into_blocks_preserves_clusters(spark, as_if_large):
    rows = build_corpus()
    with mock.patch.object(near_duplicates, "_BLOCK_DOCUMENTS", 4):
        result = near_duplicates.find_near_duplicate_groups(make_df(spark, rows))
    assert Counter(map(tuple, result.collect())) == brute_force_clusters(
        rows, JaccardSimilarity()
    )


def test_odd_sketches_estimate_high_similarities_accurately():
    rng = random.Random(6)
    texts = [
        base := generate_text(rng, 1000),
        *(
            replace_random_words(rng, base, num_replacements)
            for num_replacements in range(1, 25)
        ),
    ]
    sketches = build_odd_sketches(
        compute_minhashes(JaccardSimilarity().shingle_sets(pa.array(texts)))
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    exact_jaccard = np.array(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ]
    )
    errors = np.abs(estimate_jaccard(sketches[:1], sketches)[0] - exact_jaccard)
    assert (
        errors[0] == 0
        and errors[exact_jaccard > 0.95].max() < 0.025
        and errors.max() < 0.06
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 99])
def test_lsh_false_negative_rate_is_bounded_at_threshold(percent):
    similarity = JaccardSimilarity(percent=percent)
    assert (
        1 - (percent / 100) ** similarity.band_rows
    ) ** similarity.band_count <= 1e-6
    minhashes = compute_minhashes(similarity.shingle_sets(pa.array(["a"])))
    assert similarity.bands(minhashes).shape == (1, similarity.band_count)


def test_deduplication_keeps_one_full_row_per_cluster_without_shuffling_unique_text(
    spark, as_if_large
):
    rng = random.Random(21)
    unique_rows = [(n, generate_text(rng, 2000)) for n in range(10, 30)]
    expected = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (3, None),
        (4, ""),
        (5, ""),
        *unique_rows,
    ]
    documents = materialize(
        make_df(spark, [*expected, (1, "a b"), (2, "A  B"), (3, None)], clashing=True)
    )
    result = near_duplicates.remove_near_duplicates(documents)
    assert result.columns == documents.columns
    assert collect_sorted_values(result, "doc_id", "text", "kept", "`a.b`") == [
        (*row, "mine", "mine") for row in expected
    ]
    assert measure_shuffle_bytes(result) < len(unique_rows[0][1])
