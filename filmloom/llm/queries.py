"""Queries that run the corpus operators on the tables in a data directory and return one summary row per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
)

from filmloom.llm.batches import WORD
from filmloom.llm.chats import get_maximal_parts, render_parts
from filmloom.llm.decontamination import flag_contamination
from filmloom.llm.language import identify_languages, train_language_model
from filmloom.llm.mixing import plan_mix, assign_cyclic_weights
from filmloom.llm.near_duplicates import find_near_duplicate_groups
from filmloom.llm.odd_sketches import JaccardSimilarity
from filmloom.llm.passages import total_length
from filmloom.llm.quality import score_quality
from filmloom.llm.suffix_array import remove_repeated_bytes
from filmloom.llm.suffix_automaton import remove_repeated_passages
from filmloom.llm.warc import read_archives, write_archives
from filmloom.sources.tables import read_with_stored_schema
from filmloom.workspace import create_scratch_folder


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `<output_dir>/archives`, and return the records read back from them."""
    archive_dir = f"{output_dir or create_scratch_folder(spark)}/archives"
    write_archives(read_with_stored_schema(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The 25% flagged as `held_out` are excluded from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    documents = read_with_stored_schema(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(documents.filter(fold != 2))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity on three-word shingles, and flag each group's minimum id as `kept`."""
    return find_near_duplicate_groups(
        read_with_stored_schema(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=3, percent=85),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word duplicates of earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_with_stored_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokenized = deduplicated.select(
        "doc_id",
        total_length("removed_spans").alias("n_removed"),
        regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0).alias("kept"),
    )
    digest = sha2(array_join("kept", " "), 256).alias("kept_sha256")
    return tokenized.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        digest,
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one, along with their training spans."""
    return render_parts(
        get_maximal_parts(read_with_stored_schema(spark, data_dir, "conversations"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main rule statistics, and whether it passes the rules and calibrated isolation forest."""
    scored = score_quality(
        read_with_stored_schema(spark, data_dir, "documents"),
        read_with_stored_schema(spark, data_dir, "labels"),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the words, with cyclic source weights 5, 2, 1 and at most two copies, stratified by language."""
    stratum = "lang" if "lang" in documents.columns else None
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, (5, 2, 1)),
        scale=1.5,
        max_copies=2,
        stratum=stratum,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    plan = standard_mix(read_with_stored_schema(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different slot values."""
    documents = read_with_stored_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return flag_contamination(
        documents, read_with_stored_schema(spark, data_dir, "benchmark")
    ).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicates of earlier 100-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_with_stored_schema(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
