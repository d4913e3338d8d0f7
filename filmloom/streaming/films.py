"""Live tables with one row per film, request or alert. Each micro-batch writes only the changed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from filmloom import schemas
from filmloom.cleaning import rules
from filmloom.cleaning.conversion import convert_values
from filmloom.cleaning.nested import flatten_nested
from filmloom.functions.documents import credit_columns, parse_credits, parse_details
from filmloom.ingest.policy import (
    CREDITS,
    DEFAULT_POLICY,
    DETAILS,
    ENDPOINTS,
    FOUND,
    RetryPolicy,
    verdict,
)
from filmloom.operators.picking import last_per_key
from filmloom.search.saved import SEARCHES_PER_SCAN, match_saved_searches
from filmloom.sources.versioned import VersionedTable
from filmloom.streaming.live_table import LiveTable
from filmloom.workspace import ScratchSpace, cached


class ExtractedFilms(LiveTable):
    """The raw film table, built from a stream of details and credits responses that arrive in any order.

    The first terminal response per request and endpoint is parsed and stored once, and `read` joins the endpoints.
    A late 404 from an earlier attempt replaces a successful details response, which retracts the film.
    """

    keys = ("request_id", "endpoint")

    def __init__(
        self, spark: SparkSession, folder: str, policy: RetryPolicy = DEFAULT_POLICY
    ):
        super().__init__(spark, folder)
        self.policy = policy

    def changes(self, stream_df: DataFrame) -> DataFrame:
        def get_success_body(endpoint: str) -> Column:
            return when(
                (col("endpoint") == endpoint) & (col("verdict") == FOUND), col("body")
            )

        credit_exprs = credit_columns(col("lists.cast"), col("lists.crew"))
        return (
            stream_df.filter(
                self.policy.allows(col("attempt")) & col("endpoint").isin(*ENDPOINTS)
            )
            .withColumn("verdict", verdict())
            .withColumns(
                {
                    "film": parse_details(get_success_body(DETAILS)),
                    "lists": parse_credits(get_success_body(CREDITS)),
                }
            )
            .select(*self.keys, "attempt", "sent_at", "verdict", "film", *credit_exprs)
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(
            self.new_firsts(
                batch_df.filter("verdict IS NOT NULL"), ["attempt"], version
            ),
            version,
        )

    def read(self) -> DataFrame:
        responses_df = self.table.read()
        details_df = responses_df.filter(
            (col("endpoint") == DETAILS) & (col("verdict") == FOUND)
        )
        credits_df = responses_df.filter(col("endpoint") == CREDITS).drop("film")
        joined_df = details_df.selectExpr(
            "request_id", "film", "sent_at AS found_at"
        ).join(credits_df, "request_id")
        completed_at = greatest("found_at", "sent_at").alias("completed_at")
        return joined_df.select(
            "request_id", "film.*", *schemas.CREDIT_COLUMNS, completed_at
        )


class CleanCatalog(LiveTable):
    """A catalog equivalent to batch cleaning all raw rows received so far, plus each film's `row_id`.

    The first row per id is stored even if it fails validation, so that later rows are still dropped as duplicates.
    """

    keys = ("id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_filled: int = rules.MIN_NON_NULL_COLUMNS,
    ):
        super().__init__(spark, folder)
        self.min_filled = min_filled
        self.counts = VersionedTable(spark, f"{folder}/counts")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return rules.add_audit_counts(stream_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.counts.upsert(
            batch_df.agg(*(F.sum(name).alias(name) for name in rules.COUNT_COLUMNS)),
            version,
        )
        deduped_df = self.new_firsts(
            batch_df.filter("id IS NOT NULL").drop(*rules.COUNT_COLUMNS),
            ["row_id"],
            version,
        )
        self.table.upsert(
            rules.validate_rows(deduped_df, min_filled=self.min_filled), version
        )

    def read(self) -> DataFrame:
        return rules.select_valid_rows(self.table.read(), keep=["row_id"])

    def audit(self) -> DataFrame:
        """Compute audit metrics for all raw rows received so far; see `rules.build_audit_metrics`."""
        validation_df = self.table.read().select("_fault")
        counts_df = self.counts.read(before=self.table.latest_version() + 1).withColumn(
            "_fault", lit("only_counted")
        )
        return validation_df.unionByName(counts_df, allowMissingColumns=True).agg(
            *rules.build_audit_metrics()
        )


class LatestFigures(LiveTable):
    """The latest metrics per film, seeded from a catalog. A stale row arriving late only increments `update_count`."""

    keys = ("id",)
    figures = ("title", "revenue_musd", "vote_count", "vote_average", "popularity")

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        if self.table.latest_version() is None:
            default_exprs = [
                "CAST(null AS timestamp_ntz) AS as_of",
                "0L AS update_count",
            ]
            self.table.replace(
                self.catalog.selectExpr("id", *self.figures, *default_exprs), version=0
            )
        return super().start(stream_df, **trigger)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = convert_values(stream_df).filter(rules.is_usable())
        updates_df = valid_df.select(
            "id", *self.figures, col("fetched_at").alias("as_of"), "row_id"
        )
        return last_per_key(
            updates_df, self.keys, ["as_of", "row_id"], update_count=count("*")
        ).drop("row_id")


class SearchAlerts(LiveTable):
    """One alert per saved search and matching film not in the catalog, based on the earliest match.

    One stream serves any number of searches. Each micro-batch is parsed once; a task holds about `per_scan` searches.
    """

    keys = ("search_id", "id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        saved_searches: DataFrame,
        catalog: DataFrame,
        per_scan: int = SEARCHES_PER_SCAN,
    ):
        super().__init__(spark, folder)
        self.saved_searches = saved_searches
        self.catalog = catalog
        self.per_scan = per_scan

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = convert_values(stream_df).filter(rules.is_usable())
        search_columns = ["genres", "cast_names", "director", "vote_average"]
        return flatten_nested(
            valid_df.selectExpr(
                "id",
                "title",
                "fetched_at AS first_matched_at",
                "row_id",
                *search_columns,
            )
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        order_by = ["first_matched_at", "row_id"]
        columns = [*self.keys, "title", *order_by]
        with ScratchSpace() as scratch, cached(batch_df) as films_df:
            matches_df = match_saved_searches(
                films_df, self.saved_searches, scratch, self.per_scan
            )
            earliest_df = self.new_firsts(
                scratch.store(matches_df.select(*columns)), order_by, version
            )
            self.table.upsert(
                earliest_df.join(self.catalog.select("id"), "id", "anti").select(
                    *columns
                ),
                version,
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("row_id")
