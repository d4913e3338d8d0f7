"""Five-stage pipeline that builds a training mix from raw documents, with Parquet output between stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from filmloom.llm.batches import WORD
from filmloom.llm.decontamination import flag_contamination
from filmloom.llm.language import LETTER, identify_languages, train_language_model
from filmloom.llm.mixing import apply_mix
from filmloom.llm.near_duplicates import remove_near_duplicates
from filmloom.llm.queries import standard_mix
from filmloom.llm.suffix_automaton import remove_repeated_passages
from filmloom.sources.tables import read_with_stored_schema
from filmloom.workspace import ScratchSpace, materialize

# Every stage selects only these columns, accepts text of any length and returns empty output for empty input.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents scoring below `MIN_LANGUAGE_SCORE`.

    Documents whose text is null, empty or has no letters are always dropped; without labels, this is the only filter.
    A null `lang` is filled with the prediction. Other nulls and duplicate rows are preserved.
    """
    docs = docs.select(*COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER))
    identified_df = identify_languages(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the lowest id per cluster.

    Rows with the same id are deterministically reduced to one. A row with a null id, null text or no words
    forms its own cluster.
    """
    return remove_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, update `n_chars`, and drop documents left with no words.

    Rows with null or empty text or a null id pass through unchanged. Duplicate rows are treated identically.
    """
    deduplicated_df = remove_repeated_passages(docs.select(*COLUMNS))
    has_removed_spans = size("removed_spans") > 0
    updated_df = deduplicated_df.withColumn(
        "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
    )
    return updated_df.filter(~has_removed_spans | col("text").rlike(WORD)).select(
        *COLUMNS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Rows with null or empty text are kept. Duplicate rows are treated identically.
    """
    flagged_df = flag_contamination(
        docs.select(*COLUMNS), read_with_stored_schema(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the standard mix, numbering each `copy`.

    A null source or language is its own category, null or empty text has zero words, and duplicate rows all count.
    """
    docs = docs.select(*COLUMNS)
    return apply_mix(docs, standard_mix(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, deleting each intermediate table once the next is written."""
    docs = read_with_stored_schema(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in filter_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
