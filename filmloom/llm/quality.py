"""Quality filtering: heuristic rules, followed by an isolation forest trained on text statistics."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, when, xxhash64

from filmloom.llm.batches import (
    WORD,
    RaggedArray,
    iter_chunks,
    hash_ngrams,
    splitmix64,
    split_words,
    unpacked,
)
from filmloom.llm.isolation_forest import IsolationForest
from filmloom.operators.parallelism import repartition_small_table
from filmloom.workspace import ScratchSpace, materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Maps each statistic to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)

_SCORE_DIGITS = 4


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the `STATISTICS` of the full `text`, and `base_failed` for every row.

    `word_chars` counts the code points in words, `n_lines` the lines that contain a word, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts the words in 5-grams that occur more than once in the text, and
    `n_doubled_words` the words that equal the previous word. `base_failed` flags texts with fewer than 10 words, or
    with more than 20% of their words in repeated 5-grams.
    """
    texts = repartition_small_table(
        documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    )
    statistics = texts.mapInArrow(
        _count, ", ".join(f"{name} bigint" for name in ("doc_id", *STATISTICS))
    )
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    return statistics.withColumn(
        "base_failed", (word_count < MIN_WORDS) | is_repetitive
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    num_trees: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the output of `compute_rule_statistics` with an `anomaly` score and a `kept` flag for every row.

    `labels` assigns a `quality` of 1 (good) or 0 (bad) to some `doc_id`s. The forest is trained on at most
    `sample_rows` good documents. A document is kept if it passes the base rules and its score is no higher than the
    threshold that minimizes classification errors on all labelled documents. Ties go to the highest threshold.

    A null text is treated as empty and fails the base rules; texts may have any length. Labels with a null id or
    quality are ignored, and conflicting labels resolve to bad. Unless both classes are present, only the base rules
    apply. Duplicate rows and rows with a null id are scored like any other. Other columns are ignored, and empty input
    produces empty output.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(col("quality") > 0).alias("good"))
    )
    with ScratchSpace() as scratch:
        statistics = scratch.store(compute_rule_statistics(documents))
        training_rows = statistics.filter("NOT base_failed").join(
            doc_labels.filter("good"), "doc_id"
        )
        forest = IsolationForest.fit(
            _sample_features(scratch.store(training_rows), sample_rows, seed),
            num_trees,
            seed=seed,
        )

        @arrow_udf("double")
        def score_anomaly(*features: pa.Array) -> pa.Array:
            return pa.array(
                forest.scores(np.column_stack(features)).round(_SCORE_DIGITS)
            )

        scored = materialize(
            statistics.withColumn("anomaly", score_anomaly(*_feature_columns()))
        )
    threshold = calibrate_threshold(
        scored.filter("NOT base_failed").join(doc_labels, "doc_id")
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= threshold)
    )


def calibrate_threshold(labelled: DataFrame) -> float:
    """Return the `anomaly` threshold that best separates `good` rows from the rest, as the midpoint of two scores.

    Scores are rounded, so the size of the collected histogram is bounded regardless of the row count.
    """
    net_gain = F.sum(when(col("good"), 1).otherwise(-1))
    histogram = sorted(
        labelled.groupBy(F.round("anomaly", _SCORE_DIGITS)).agg(net_gain).collect()
    )
    cumulative_gains = np.cumsum([0, *(gain for _, gain in histogram)])
    best_split = int(np.flatnonzero(cumulative_gains == cumulative_gains.max())[-1])
    if best_split in (0, len(histogram)):
        return 1.0
    return (histogram[best_split - 1][0] + histogram[best_split][0]) / 2


def _feature_columns() -> list[Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return (col(numerator) / greatest(denominator, lit(1))).alias(
            f"{numerator}_share"
        )

    return [
        ratio("word_chars", "n_words"),
        *(ratio(name, "word_chars") for name in _CHARACTER_CLASSES),
        ratio("n_dup_lines", "n_lines"),
        ratio("n_repeat_words", "n_words"),
        ratio("n_doubled_words", "n_words"),
    ]


def _sample_features(statistics: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    doc_hash = xxhash64(lit(seed), "doc_id")
    sampled = statistics.filter(
        doc_hash / 2.0**64 + 0.5 <= max_rows / max(statistics.count(), 1)
    ).distinct()
    return np.column_stack(
        sampled.orderBy(doc_hash, *STATISTICS)
        .limit(max_rows)
        .select(*_feature_columns())
        .toArrow()
        .columns
    )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lookup_tables = {
        name: bytes(chr(code) in chars for code in range(256))
        for name, chars in _CHARACTER_CLASSES.items()
    }
    for chunk in iter_chunks(batches, "text"):
        texts = chunk["text"].fill_null("")
        text_bytes, (words, vocabulary) = unpacked(texts), split_words(texts)
        class_masks = (
            text_bytes.values.tobytes().translate(table)
            for table in lookup_tables.values()
        )
        counts = [
            words.lengths,
            words.sums(pc.utf8_length(vocabulary).to_numpy()[words.values]),
            *(text_bytes.sums(np.frombuffer(mask, np.uint8)) for mask in class_masks),
            *_count_lines(texts),
            *_count_repeated_words(words),
        ]
        yield pa.record_batch(
            [chunk["doc_id"], *map(pa.array, counts)], ["doc_id", *STATISTICS]
        )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the lines that contain a word and how many of those duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = pc.match_substring_regex(encoded.dictionary, WORD).to_numpy(
        zero_copy_only=False
    )[codes]
    rows = lines.value_parent_indices().to_numpy()[has_word]
    keys = np.sort(rows << 32 | codes[has_word])
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[1:][keys[1:] == keys[:-1]], minlength=len(texts)
    )


def _count_repeated_words(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the words in repeated n-grams and the words that equal the previous word."""
    rows = words.row_numbers()
    word_keys = rows << 32 | words.values
    starts = np.flatnonzero(rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :])
    ngram_hashes = hash_ngrams(splitmix64(word_keys.view(np.uint64)), REPEAT_WINDOW)[
        starts
    ]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(rows), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return words.sums(is_repeated), words.sums(np.diff(word_keys, prepend=-1) == 0)
