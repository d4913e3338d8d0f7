import random
from collections import Counter

import numpy as np
import pytest

from filmloom.llm import queries
from filmloom.llm.isolation_forest import IsolationForest
from filmloom.llm.quality import calibrate_threshold, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, data_dir, make_df, generate_text, words
from tests.support import collect_sorted_values

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * num_repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 0), (8, None), (9, 1), (9, 1)], [(9, 0), (9, 1), (10, 0)]]
)
def test_computes_edge_case_metrics_and_applies_only_base_rules_without_both_classes(
    spark, tmp_path, labels
):
    rng = random.Random(10)
    fragments = ["a", "a", "é#", "<b>", " ", " ", " ", "\n", "\n", "\r\n", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, length) for length in (9, 10, 50, 200_000)),
        "a " * 6,
        "a b c d e\n \n" * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(60)]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[9])]
    input_dir = data_dir(
        tmp_path,
        documents=make_df(spark, rows, clashing=True),
        labels=make_df(spark, labels, LABELS_SCHEMA, True),
    )
    result = queries.quality_verdicts(spark, input_dir).collect()
    assert Counter(row[:7] for row in result) == Counter(
        (n, *compute_expected_metrics(text)) for n, text in rows
    )
    assert all(row.kept != row.base_failed for row in result)


def test_predictions_match_held_out_labels(spark, data_root):
    documents, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = score_quality(documents, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rate_by_label = dict(held_out.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


def test_isolation_forest_scores_outliers_highest():
    points = np.random.default_rng(0).standard_normal((2000, 3))
    forest = IsolationForest.fit(points)
    centre_score, edge_score, outlier_score = forest.scores(
        np.array([[0.0, 0, 0], [2, 0, 0], [5, 5, -5]])
    )
    assert (
        centre_score < 0.45
        and centre_score < edge_score < outlier_score
        and outlier_score > np.quantile(forest.scores(points), 0.999)
    )
    assert IsolationForest.fit(np.ones((50, 2))).scores(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_calibration_selects_highest_threshold_with_fewest_errors(spark):
    scored = [
        (0.3, True),
        (0.3, True),
        (0.4, False),
        (0.5, True),
        (0.7, False),
        (0.7, False),
        (0.8, True),
    ]
    assert calibrate_threshold(
        make_df(spark, scored, "anomaly double, good boolean")
    ) == pytest.approx(0.6)


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_sorted_values(
            score_quality(make_df(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA))
        )
        == []
    )
