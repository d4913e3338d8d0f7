import random
from collections import Counter

import pytest

from filmloom.llm import queries
from filmloom.llm.mixing import apply_mix, plan_mix
from filmloom.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    make_df,
    measure_shuffle_bytes,
    words,
)
from tests.support import treated_as_large, collect_sorted_values

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, lang string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Cap each target at twice its source size, redistributing the excess until no target exceeds its cap."""
    capped: dict = {}
    while True:
        target_per_weight = (total - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if weights[source] * target_per_weight > 2 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                source: weights[source] * target_per_weight for source in sizes
            } | capped
        capped |= over_cap


def test_sources_approximate_capped_targets_regardless_of_partitioning(spark, tmp_path):
    rng = random.Random(11)
    sources = ["", "B", "a", "a1", "é", "\uffee", "😀", None]
    rows = [
        (
            n,
            "w " * rng.randint(0, 60),
            *rng.choices(sources, [30, 1, 9, 2, 5, 4, 9, 3]),
            rng.choice("xxy"),
        )
        for n in range(900)
    ]
    rows += [(-n, text, "a", None) for n, text in enumerate(EDGE_CASE_TEXTS, 1)] + [
        (None, "v w", "é", "x")
    ] * 150
    sizes = {
        source: sum(len(words(row[1])) for row in rows if row[2] == source)
        for source in sources
    }
    targets = compute_capped_targets(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )

    input_dir = data_dir(
        tmp_path, documents=make_df(spark, rows, DOCUMENTS_SCHEMA, clashing=True)
    )
    result = queries.source_mix(spark, input_dir).collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 30
    with treated_as_large(spark):
        assert Counter(queries.source_mix(spark, input_dir).collect()) == Counter(
            result
        )


def test_rates_are_exponentially_tilted_to_preserve_language_distribution(spark):
    cell_sizes = {("a", "x"): 300, ("a", "y"): 100, ("b", "x"): 200, ("b", "y"): 400}
    rows = [
        (n, "w " * size, *cell) for n, (cell, size) in enumerate(cell_sizes.items())
    ]
    weights = make_df(
        spark, [("a", 3.0), ("a", 1.0), ("b", 2.0), ("unused", 9.0)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(
        make_df(spark, rows, DOCUMENTS_SCHEMA), weights, max_copies=4, stratum="lang"
    )
    ax, ay, bx, by = (rate for _, rate in collect_sorted_values(plan, "doc_id", "rate"))
    assert (300 * ax + 100 * ay, 200 * bx + 400 * by) == pytest.approx((600, 400))
    assert 300 * ax + 200 * bx == pytest.approx(500, abs=1)
    assert ax / ay == pytest.approx(bx / by) and ax < ay


def test_meets_source_targets_and_replicates_rows_when_stratification_is_infeasible(
    spark,
):
    rows = [
        (1, "w " * 300_000, "a", "x"),
        *[(2, "w " * 150_000, "a", "z")] * 2,
        (3, "w " * 600_000, "b", "y"),
    ]
    documents = make_df(
        spark, [*rows, (4, None, "silent", "x")], DOCUMENTS_SCHEMA, clashing=True
    )
    plan = plan_mix(
        documents,
        make_df(spark, [("a", 1.0), ("b", None), ("silent", 5.0)], WEIGHTS_SCHEMA),
        stratum="lang",
    )
    assert collect_sorted_values(plan, "doc_id", "copies") == [
        (1, 2),
        (2, 2),
        (2, 2),
        (3, 0),
        (4, 0),
    ]
    expected_copies = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (2, 4)]
    assert collect_sorted_values(
        apply_mix(documents, plan), "doc_id", "copy", "_key"
    ) == [(*copy, "mine") for copy in expected_copies]


def test_apply_mix_shuffles_text_once(spark, as_if_large):
    documents = materialize(
        make_df(
            spark, [(n, "word " * 2000, "a", "x") for n in range(40)], DOCUMENTS_SCHEMA
        )
    )
    mixed = apply_mix(
        documents,
        plan_mix(documents, make_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA), scale=2),
    )
    assert 1 < measure_shuffle_bytes(mixed) / (40 * 10_000) < 1.1
