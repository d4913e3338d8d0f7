"""Document language identification using a byte-level recurrent neural network."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from filmloom.functions.columns import unique_column_name
from filmloom.llm.batches import RaggedArray, lengths_to_offsets, iter_chunks, unpacked
from filmloom.llm.byte_gru import PADDING, ByteGru
from filmloom.operators.parallelism import repartition_small_table

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
LETTER = r"\p{L}"

_TRAINING_WINDOW = 48
_TRAINING_WINDOWS_PER_STEP = 96
_WINDOW, _WINDOWS_AT_ONCE = 128, 1024
_PROBABILITIES_PER_BATCH = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each class. `network` is None if `languages` is empty."""

    languages: tuple[str, ...] = ()
    network: ByteGru | None = None

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        window_counts = -(-texts.lengths // _WINDOW)
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            texts.bounds[rows]
            + (np.arange(len(rows)) - lengths_to_offsets(window_counts)[rows]) * _WINDOW
        )
        totals = np.zeros((len(window_counts), len(self.languages)))
        batch_size = min(
            _WINDOWS_AT_ONCE,
            _PROBABILITIES_PER_BATCH // (_WINDOW * len(self.languages)),
        )
        for batch_start in range(0, len(rows), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = _extract_windows(texts, rows[batch], starts[batch], _WINDOW)
            np.add.at(totals, rows[batch], self.network.label(windows).sum(axis=0).T)
        return totals / np.maximum(texts.lengths, 1)[:, None]


def train_language_model(
    documents: DataFrame,
    sample_rows: int = 20_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
    excerpt_bytes: int = 512,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of at most `sample_rows` rows, roughly balanced across languages.

    Each sampled row contributes at most `excerpt_bytes`, so these two parameters bound training memory. The excerpt
    offset is derived from the text's hash, making the model independent of row order and of other columns. Rows with
    a null language or no letters are dropped, and texts are deduplicated. If no usable rows remain, an empty model is
    returned. `hidden_size` is the hidden state size per direction; increase it and `steps` for more than a dozen
    languages. Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = documents.select(
        col("text").cast("string"), col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    if not counts:
        return LanguageModel()
    fractions = create_map(
        *(
            lit(item)
            for lang, count in counts
            for item in (lang, sample_rows / len(counts) / count)
        )
    )
    text_hash = xxhash64(lit(seed), "text")
    offset = pmod(
        text_hash, greatest(octet_length("text") - excerpt_bytes + 1, lit(1))
    ).cast("int")
    excerpt = substring(col("text").cast("binary"), offset + 1, excerpt_bytes)
    sample = (
        labelled.filter(
            col("text").rlike(LETTER)
            & (text_hash / 2.0**64 + 0.5 <= fractions[col("lang")])
        )
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy(xxhash64("excerpt"), "lang")
        .limit(sample_rows)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.random(len(languages), hidden_size, rng)
    network.fit(
        _sample_minibatches(unpacked(sample["excerpt"].combine_chunks()), labels, rng),
        steps,
        rate=0.05,
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score` for each full `text`; no shuffle is needed.

    Texts of any length are processed in consecutive windows, and per-byte probabilities are averaged over the
    document. Texts that are null, empty or contain no letters get `und` with score 0, as do all texts if the model is
    empty. Ties are broken by language sort order. All rows and columns are preserved, except that existing
    `lang_pred` and `score` columns are overwritten. Empty input produces empty output.
    """

    @arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _predict_batches([pa.record_batch({"text": texts})], model)

    prediction_col = unique_column_name(documents, "guess")
    text = col("text").cast("string")
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again when filtering on its result.
    predict = predict.asNondeterministic()
    predictions = repartition_small_table(documents).withColumn(
        prediction_col, predict(when(text.rlike(LETTER), text))
    )
    return predictions.withColumns(
        {
            "lang_pred": col(prediction_col)["lang"],
            "score": col(prediction_col)["score"],
        }
    ).drop(prediction_col)


def _predict_batches(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.Array]:
    languages = pa.array([UNDETERMINED, *model.languages])
    for chunk in iter_chunks(batches, "text"):
        scores = np.zeros((len(chunk), len(languages)))
        if model.languages:
            scores[:, 1:] = model.probabilities(unpacked(chunk["text"]))
        top_scores = pa.array(scores.max(axis=1).round(5).clip(0, 1))
        yield pa.StructArray.from_arrays(
            [languages.take(scores.argmax(axis=1)), top_scores], ["lang", "score"]
        )


def _sample_minibatches(
    excerpts: RaggedArray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield minibatches of random windows and labels indefinitely, sampling each language with equal probability."""
    cumulative_weights = np.cumsum(1 / np.bincount(labels)[labels])
    max_offsets = np.maximum(excerpts.lengths - _TRAINING_WINDOW, 0)
    while True:
        rows = np.searchsorted(
            cumulative_weights,
            rng.uniform(0, cumulative_weights[-1], _TRAINING_WINDOWS_PER_STEP),
        )
        starts = excerpts.bounds[rows] + rng.integers(max_offsets[rows] + 1)
        yield _extract_windows(excerpts, rows, starts, _TRAINING_WINDOW), labels[rows]


def _extract_windows(
    texts: RaggedArray, rows: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    indices = starts + np.arange(width)[:, None]
    return np.where(
        indices < texts.bounds[rows + 1],
        texts.values.take(indices, mode="clip"),
        np.intp(PADDING),
    )
