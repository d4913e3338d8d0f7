import random
import zlib

import numpy as np
import pytest

from filmloom.llm import queries
from filmloom.llm.byte_gru import PADDING, ByteGru
from filmloom.llm.language import identify_languages, train_language_model
from tests.llm.corpus import SYLLABLES, data_dir, make_df, generate_text
from tests.support import collect_sorted_values

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def make_labelled_rows(count: int) -> list[tuple]:
    rng = random.Random(3)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (n, generate_text(rng, rng.randint(10, 150), lang), lang)
        for n, lang in enumerate(languages)
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weight.astype(float) for weight in ByteGru.random(3, 4, rng).weights)
    )
    windows = rng.integers(97, 101, (6, 5))
    classes = rng.integers(0, 3, 5)
    windows[4:, 0] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[:, classes, np.arange(5)][windows != PADDING]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, classes)):
        perturbation = 1e-6 * rng.standard_normal(weight.shape)
        weight += perturbation
        loss_plus = compute_loss()
        weight -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weight += perturbation


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = ByteGru.random(3, 4, np.random.default_rng(0))
    probs = network.label(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)
    padded_probs = network.label(np.array([[1, 2, 3, PADDING, PADDING]]).T)
    assert (
        np.allclose(padded_probs[:3, :, 0], probs[:, :, 0], atol=1e-6)
        and not padded_probs[3:].any()
    )
    assert len({tuple(probs[1, :, window]) for window in range(3)}) == 3


def test_classifies_mislabelled_held_out_documents_correctly(spark, tmp_path):
    rows = make_labelled_rows(400)
    mislabelled_rows = [
        (n, text, "xx" if is_held_out(n) else lang) for n, text, lang in rows
    ]
    result = queries.predicted_languages(
        spark,
        data_dir(tmp_path, documents=make_df(spark, mislabelled_rows, LABELLED_SCHEMA)),
    ).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == rows[row.doc_id][2] for row in result if row.held_out]
        )
        >= 0.98
    )


def test_handles_edge_case_rows_and_long_text_with_prefix_in_another_language(spark):
    rng = random.Random(4)
    long_text = (
        generate_text(rng, 5_000, "fr") + " " + generate_text(rng, 150_000, "de")
    )
    edge_case_rows = [
        (-1, None, "en"),
        (-2, "", None),
        (-3, "12 + 3 😀", "zz"),
        (-4, long_text, None),
    ]
    edge_case_rows += [(None, generate_text(rng, 40, "fr"), None)] * 2
    model = train_language_model(
        make_df(
            spark,
            make_labelled_rows(100) + edge_case_rows,
            LABELLED_SCHEMA,
            clashing=True,
        ),
        steps=80,
    )
    assert model.languages == ("de", "en", "fr")
    result = identify_languages(
        make_df(spark, edge_case_rows, LABELLED_SCHEMA, clashing=True), model
    )
    assert collect_sorted_values(
        result.selectExpr("doc_id", "lang_pred", "score > 0.5 AS sure", "guess")
    ) == [
        *[(None, "fr", True, "mine")] * 2,
        (-4, "de", True, "mine"),
        *[(n, "und", False, "mine") for n in (-3, -2, -1)],
    ]
    assert (
        identify_languages(make_df(spark, [], LABELLED_SCHEMA), model).collect() == []
    )


def test_training_is_invariant_to_ids_row_order_and_duplicates(spark):
    rows = make_labelled_rows(60)
    reordered_rows = [
        (7 * n + 1, text, lang) for n, text, lang in reversed(rows + rows[:9])
    ]
    first_model, second_model = (
        train_language_model(make_df(spark, training_rows, LABELLED_SCHEMA), steps=5)
        for training_rows in (rows, reordered_rows)
    )
    assert all(
        map(np.array_equal, first_model.network.weights, second_model.network.weights)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text", None)], [(1, "123", "en"), (2, "some text", None)]]
)
def test_language_is_undetermined_without_usable_labels(spark, rows):
    documents = make_df(spark, rows, LABELLED_SCHEMA)
    result = identify_languages(documents, train_language_model(documents))
    assert collect_sorted_values(result, "lang_pred", "score") == [("und", 0.0)] * len(
        rows
    )
