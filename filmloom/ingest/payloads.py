"""Validate, parse and profile the response payloads in a call log, across all attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    map_entries,
    transform_values,
    when,
)

from filmloom import schemas
from filmloom.functions.documents import is_json_object, parse_details, top_level_values
from filmloom.ingest.policy import DETAILS, ENDPOINTS
from filmloom.operators.parallelism import repartition_small_table
from filmloom.workspace import checkpoint


def validate_detail_bodies(calls: DataFrame) -> DataFrame:
    """Deduplicate HTTP 200 details responses by request and attempt, and flag JSON object bodies as `is_valid`."""
    ok_responses = calls.filter(
        (col("endpoint") == DETAILS) & (col("status_code") == 200)
    )
    bodies = ok_responses.select("request_id", "attempt", "body").dropDuplicates(
        ["request_id", "attempt"]
    )
    return bodies.withColumn("is_valid", is_json_object("body"))


def parse_detail_bodies(bodies: DataFrame) -> DataFrame:
    """Parse each validated body into the 26 details fields. All fields are null for an invalid body."""
    parsed = bodies.withColumn(
        "details", parse_details(when(col("is_valid"), col("body")))
    )
    return parsed.select("request_id", "attempt", "is_valid", "details.*")


def get_invalid_bodies(bodies: DataFrame) -> DataFrame:
    """Return the bodies that failed validation, unchanged, for quarantine."""
    return bodies.filter("NOT is_valid").drop("is_valid")


def detect_schema_drift(calls: DataFrame) -> DataFrame:
    """Profile each endpoint's top-level keys: whether expected, occurrence counts, and first and last seen times."""
    values = col("values")
    documents = (
        repartition_small_table(calls)
        .filter(col("endpoint").isin(*ENDPOINTS) & (col("status_code") == 200))
        .withColumn(
            "values", top_level_values(when(is_json_object("body"), col("body")))
        )
        # Reduce payloads to keys and null flags to keep the deduplication shuffle small.
        .withColumn(
            "entries",
            map_entries(transform_values(values, lambda _, value: isnull(value))),
        )
        .select(*schemas.API_CALL_KEY, "sent_at", "entries")
        .dropDuplicates(list(schemas.API_CALL_KEY))
    )
    # Append a null-key sentinel entry to each document so that the same aggregation also counts documents.
    entries = array_append(
        "entries", expr("named_struct('key', string(null), 'value', false)")
    )
    key_stats = (
        documents.select(
            "endpoint", "sent_at", inline(entries).alias("key_name", "is_null")
        )
        .groupBy("endpoint", "key_name")
        .agg(
            count("*").alias("present_count"),
            count_if("is_null").alias("null_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
    key_stats = checkpoint(key_stats)
    document_counts = key_stats.filter("key_name IS NULL").selectExpr(
        "endpoint", "present_count AS documents"
    )
    key = col("key_name")
    is_expected = when(
        col("endpoint") == DETAILS, key.isin(*schemas.DETAILS_SCHEMA)
    ).otherwise(key.isin(*schemas.CREDITS_KEYS))
    return (
        key_stats.filter(isnotnull(key))
        .join(
            broadcast(document_counts), "endpoint"
        )  # Safe to broadcast: at most two rows.
        .select(
            "endpoint",
            "key_name",
            is_expected.alias("is_expected"),
            "present_count",
            "null_count",
            expr("documents - present_count AS absent_count"),
            "first_seen",
            "last_seen",
        )
    )
