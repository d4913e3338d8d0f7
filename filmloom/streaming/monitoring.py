"""Monitoring for a long-running extraction, based on its API call stream. Duplicate log entries are counted once."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
)

from filmloom import schemas
from filmloom.ingest.policy import FOUND, NOT_FOUND, verdict
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.picking import first_per_key
from filmloom.sources.versioned import VersionedTable
from filmloom.streaming.live_table import LiveTable


def deduplicate_calls(stream_df: DataFrame) -> DataFrame:
    """Emit each API call once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` would shuffle every duplicate of a call to one task. An aggregation combines
    duplicates map-side, and a call is new if its first and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("first_batch", current_timestamp())
    calls_df = first_per_key(
        timestamped_df,
        schemas.API_CALL_KEY,
        ["first_batch"],
        latest_batch=F.max("first_batch"),
    )
    return calls_df.filter("first_batch = latest_batch").drop(
        "first_batch", "latest_batch"
    )


class FetchHealth(LiveTable):
    """Hourly metrics per endpoint: calls, valid responses, errors, throttling, retries and latency."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Classify responses before deduplicating to avoid shuffling the response bodies.
        return deduplicate_calls(
            stream_df.select(
                *schemas.API_CALL_KEY,
                "sent_at",
                "elapsed_ms",
                "status_code",
                verdict().alias("verdict"),
            )
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        additive_metrics = {
            "calls": lit(1),
            "found": col("verdict").eqNullSafe(FOUND),
            "not_found": col("verdict").eqNullSafe(NOT_FOUND),
            "errors": isnull("verdict"),
            "throttled": col("status_code").eqNullSafe(429),
            "retries": col("attempt") > 1,
            "timed": isnotnull("elapsed_ms"),
            "total_ms": col("elapsed_ms"),
        }
        metrics_df = batch_df.select(
            F.window("sent_at", "1 hour")["start"].alias("hour_start"),
            "endpoint",
            *(
                metric.cast("bigint").alias(name)
                for name, metric in additive_metrics.items()
            ),
            col("elapsed_ms").alias("longest_ms"),
        )
        hourly_groups = self.with_earlier_rows(metrics_df, version).groupBy(
            "hour_start", "endpoint"
        )
        sum_exprs = (F.sum(name).alias(name) for name in additive_metrics)
        self.table.replace(
            hourly_groups.agg(*sum_exprs, F.max("longest_ms").alias("longest_ms")),
            version,
        )

    def read(self) -> DataFrame:
        latency_exprs = {
            "mean_elapsed_ms": try_divide("total_ms", "timed"),
            "max_elapsed_ms": col("longest_ms"),
        }
        return (
            self.table.read()
            .withColumns(latency_exprs)
            .drop("timed", "total_ms", "longest_ms")
        )


class FailureBursts(LiveTable):
    """Failed calls sessionized per endpoint into bursts, with at most `max_gap` between consecutive failures.

    Spark's session windows would process each endpoint in one task and require a watermark. Instead, failures are
    pre-aggregated into one interval per time bucket (`slot`) of length `max_gap`, as these always share a burst.
    Only those intervals are merged with nearby bursts, and request counts are recomputed for the affected bursts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(seconds=60),
    ):
        super().__init__(spark, folder)
        self.max_gap = max_gap
        self.failures = VersionedTable(spark, f"{folder}/failures")
        self.merged = VersionedTable(spark, f"{folder}/merged")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        failed_df = stream_df.filter(
            "status_code IS NULL OR status_code NOT IN (200, 404)"
        )
        return deduplicate_calls(
            failed_df.select(*schemas.API_CALL_KEY, "sent_at")
        ).withColumn("slot", self._slot("sent_at"))

    def store(self, batch_df: DataFrame, version: int) -> None:
        intervals_df = (
            self.failures.upsert(batch_df, version)
            .groupBy("endpoint", "slot")
            .agg(
                F.min("sent_at").alias("started_at"),
                F.max("sent_at").alias("ended_at"),
                count("*").alias("failures"),
            )
            .selectExpr(
                "endpoint",
                "started_at",
                "ended_at",
                "failures",
                "bigint(null) AS requests_hit",
            )
        )
        combined_df = self.with_earlier_rows(intervals_df, version)
        may_merge = (
            col("ended_at") + lit(self.max_gap)
            >= intervals_df.agg(F.min("started_at")).scalar()
        ).eqNullSafe(True)
        bursts_df = self.merged.replace(
            self._merge(combined_df.filter(may_merge)).unionByName(
                combined_df.filter(~may_merge)
            ),
            version,
        )
        self.table.replace(
            self._with_requests_hit(bursts_df, self.failures.read(before=version + 1)),
            version,
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most `max_gap` apart. Only unchanged bursts keep `requests_hit`."""
        # Each endpoint's window partition has at most two rows per time bucket, regardless of call volume.
        window = Window.partitionBy("endpoint").orderBy("started_at", "ended_at")
        merge_cutoff = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self.max_gap)
        return (
            intervals_df.withColumn("follows_a_gap", col("started_at") > merge_cutoff)
            .withColumn("burst", count_if("follows_a_gap").over(window))
            .groupBy("endpoint", "burst")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("failures").alias("failures"),
                when(count("*") == 1, F.max("requests_hit")).alias("requests_hit"),
            )
            .drop("burst")
        )

    def _with_requests_hit(
        self, bursts_df: DataFrame, failures_df: DataFrame
    ) -> DataFrame:
        affected_df = bursts_df.filter("requests_hit IS NULL").drop("requests_hit")
        buckets_df = affected_df.withColumn(
            "slot", explode(sequence(self._slot("started_at"), self._slot("ended_at")))
        )
        min_bucket, max_bucket = buckets_df.agg(F.min("slot"), F.max("slot")).first()
        # The range predicate is pushed down to Parquet to skip failures outside the affected period.
        in_range_df = failures_df.filter(col("slot").between(min_bucket, max_bucket))
        recounted_df = (
            salted_lookup_join(
                in_range_df, buckets_df, ["endpoint", "slot"], spread_by="request_id"
            )
            .groupBy(*affected_df.columns)
            .agg(count_distinct("request_id").alias("requests_hit"))
        )
        return bursts_df.filter("requests_hit IS NOT NULL").unionByName(recounted_df)

    def _slot(self, timestamp_column: str) -> Column:
        """Return a timestamp's time bucket index, independent of the session time zone."""
        seconds = expr(
            f"CAST({timestamp_column} - TIMESTAMP_NTZ '0001-01-01' AS decimal(20, 6))"
        )
        return floor(seconds / Decimal(str(self.max_gap.total_seconds()))).cast(
            "bigint"
        )
