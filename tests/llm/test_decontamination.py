"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

from filmloom.llm import decontamination, queries
from filmloom.llm.decontamination import flag_contamination
from filmloom.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    make_df,
    generate_text,
    measure_shuffle_bytes,
)
from tests.support import collect_sorted_values

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to school and {1} walks {5} {6} to school. "
    "If {2} leaves first, how much farther does {3} have to walk to get there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ada", "Tom", "Ada", 3, 5, "miles")
SHORT_QUESTION = "what colour is a ripe banana"
NUMERIC_TEXT = " ".join(map(str, range(20)))


def test_matches_reparameterised_items_only_with_consistent_slot_values(
    spark, as_if_large
):
    rng = random.Random(12)
    filler = generate_text(rng, 40)
    two_variants = QUESTION_TEMPLATE.format(
        "Al", "Bo", "Al", "Bo", 1, 2, "km"
    ) + QUESTION_TEMPLATE.format("Cy", "Di", "Cy", "Di", 8, 9, "m")
    no_match = (False, None, None)
    cases = [
        (f"{filler} {ORIGINAL_QUESTION} {filler}", (True, 1, False)),
        (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), (True, 1, False)),
        (
            QUESTION_TEMPLATE.format(
                "Émile", "Bo", "Émile", "Bo", "1,200.5", "seven", "km"
            ),
            (True, 1, True),
        ),
        (two_variants, (True, 1, True)),
        (QUESTION_TEMPLATE.format("Al", "Bo", "Cy", "Di", 1, 2, "km"), no_match),
        (QUESTION_TEMPLATE.format("Al", "Al", "Al", "Al", 1, 1, "km"), no_match),
        (f"{filler} {ORIGINAL_QUESTION[:44]} {filler}", no_match),
        (f"{generate_text(rng, 200_000)} {ORIGINAL_QUESTION}", (True, 1, False)),
        (f"{filler} {SHORT_QUESTION}? {filler}", (True, None, False)),
        (SHORT_QUESTION, (True, None, False)),
        (NUMERIC_TEXT, (True, 3, False)),
        (" ".join(map(str, range(50, 90))), no_match),
        ("1," * 100_000, no_match),
        ("yes it is", no_match),
        *((text, no_match) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(n or None, text) for n, (text, _) in enumerate(cases)]
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (3, NUMERIC_TEXT),
        (4, "yes it is"),
    ]
    benchmark = make_df(
        spark, [*items, (5, None), (6, "")], ITEMS_SCHEMA, clashing=True
    )
    result = flag_contamination(
        make_df(spark, [rows[0], *rows], clashing=True), benchmark
    )
    actual = collect_sorted_values(
        result,
        "doc_id",
        "contaminated",
        "item_id",
        "reparameterised",
        "_verdict",
        "n_items",
        "coverage",
    )
    assert [row[:5] for row in actual[1:]] == [
        (n or None, *expected, "mine") for n, (_, expected) in enumerate(cases)
    ]
    assert actual[0] == actual[1] and actual[0][5:] == (2, 1.0)


def test_matches_slot_heavy_items_with_different_values(spark, as_if_large):
    items = [
        (1, "Tom gave Ada $5 and Bob $7. How much did Tom spend?"),
        (2, "Convert 3 hours 20 minutes to minutes."),
        (3, f"add {NUMERIC_TEXT}"),
        (4, "1 2 3 4 5 6 7 8 9 10 11 12 are the marks of a class"),
        (5, "21 22 23 24 25 26 27 are all odd or even"),
        (
            6,
            "Tom 5 km, Ada 7 km and Bob 9 km, Eve 3 km are the results that we have so far",
        ),
    ]
    other_numbers = " ".join(map(str, range(50, 70)))
    cases = [
        ("Joe gave Eve $2 and Max $3. How much did Joe spend?", 1, 14),
        ("Joe gave Joe $2 and Joe $2. How much did Eve spend?", None, None),
        ("now try this: Convert 5 days 10 hours to hours.", 2, 7),
        (f"add {other_numbers}", 3, 21),
        (other_numbers, None, None),
        (f"add 1 2 3 4 5 6 7 but not {other_numbers}", 3, 19),
        (f"{other_numbers} then add 1 2 3 4 5 6 7", None, None),
        (f"{other_numbers} are", 4, 13),
        ("Joe 1 m, Max 2 m and Cy 4 m, Di 6 m", 6, 13),
    ]
    documents = make_df(spark, [(n, text) for n, (text, *_) in enumerate(cases)])
    actual = collect_sorted_values(
        flag_contamination(documents, make_df(spark, items, ITEMS_SCHEMA)),
        "doc_id",
        "item_id",
        "matched_tokens",
    )
    assert actual == [(n, *expected) for n, (_, *expected) in enumerate(cases)]


def test_boilerplate_counts_towards_match_but_generates_no_candidate_pairs(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(13)
    boilerplate = "which of the following best describes the main idea of"
    items = [f"{boilerplate} {generate_text(rng, 12)}" for _ in range(50)]
    texts = [
        " ".join(item.split()[:length]) for item, length in zip(items, (13, 12, 22))
    ]
    texts += [f"{boilerplate} {generate_text(rng, 12, 'de')}" for _ in range(50)]
    original_covered = decontamination._covered
    hit_counts = []

    def record_hit_count(hits, min_consistency):
        hit_counts.append(hits.count())
        return original_covered(hits, min_consistency)

    monkeypatch.setattr(decontamination, "_covered", record_hit_count)
    benchmark = make_df(
        spark,
        [(n or None, item) for n, item in enumerate([*items, items[2]])],
        ITEMS_SCHEMA,
    )
    result = flag_contamination(
        make_df(spark, [(n or None, text) for n, text in enumerate(texts)]), benchmark
    )
    actual = collect_sorted_values(
        result.filter("contaminated"), "doc_id", "item_id", "matched_tokens", "n_items"
    )
    assert actual == [(None, None, 13, 1), (2, 2, 22, 2)]
    assert hit_counts[0] < 100


def test_flags_exactly_the_sample_documents_containing_benchmark_text(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    items = [
        row.text.upper()
        for row in spark.read.parquet(f"{input_dir}/benchmark.parquet").collect()
    ]
    documents = spark.read.parquet(f"{input_dir}/documents.parquet").collect()
    expected = sorted(
        (row.doc_id, any(item in row.text.upper() for item in items))
        for row in documents
    )
    assert (
        collect_sorted_values(
            queries.benchmark_leaks(spark, input_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(flagged for _, flagged in expected)


def test_empty_benchmark_flags_no_documents(spark, tmp_path):
    input_dir = data_dir(
        tmp_path,
        documents=make_df(spark, [(1, ORIGINAL_QUESTION)]),
        benchmark=make_df(spark, [], ITEMS_SCHEMA),
    )
    assert collect_sorted_values(
        queries.benchmark_leaks(spark, input_dir), "doc_id", "contaminated"
    ) == [(1, False)]


def test_uncontaminated_text_is_not_shuffled(spark, as_if_large):
    documents = materialize(
        make_df(
            spark,
            [(0, ORIGINAL_QUESTION), *((n, "word " * 2000) for n in range(1, 40))],
        )
    )
    assert (
        0
        < measure_shuffle_bytes(
            flag_contamination(
                documents, make_df(spark, [(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
            )
        )
        < 10_000
    )
