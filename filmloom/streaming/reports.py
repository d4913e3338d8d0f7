"""Small reports over a stream of raw films, updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from filmloom.cleaning.conversion import convert_values
from filmloom.cleaning.rules import is_usable
from filmloom.operators.picking import first_per_key, last_per_key, top_per_key
from filmloom.sources.versioned import VersionedTable
from filmloom.streaming.live_table import LiveTable


class YearlyBoxOffice(LiveTable):
    """Budget and revenue aggregates per release year, based on the latest row for each film.

    A refetch can change a film's amounts, move it to another year or retract it. Each micro-batch subtracts its
    films' previous values from the totals and adds the new ones, using decimals to avoid floating-point drift.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.films = VersionedTable(spark, f"{folder}/films", keys=["id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_eligible = is_usable() & isnotnull("budget_musd") & isnotnull("revenue_musd")
        year = when(is_eligible, F.year("release_date")).alias("year")
        films_df = convert_values(stream_df).select(
            "id", year, "budget_musd", "revenue_musd", "fetched_at", "row_id"
        )
        latest_df = last_per_key(
            films_df.filter(isnotnull("id")), ["id"], ["fetched_at", "row_id"]
        )
        return latest_df.drop("fetched_at", "row_id")

    def store(self, batch_df: DataFrame, version: int) -> None:
        updates_df = self.films.upsert(batch_df, version)
        deltas_df = _to_signed_deltas(updates_df, sign=1)
        if self.films.latest_version(before=version) is not None:
            previous_df = self.films.read(before=version).join(
                updates_df.select("id"), "id", "semi"
            )
            deltas_df = deltas_df.union(_to_signed_deltas(previous_df, sign=-1))
        yearly_groups = self.with_earlier_rows(deltas_df, version).groupBy("year")
        totals_df = yearly_groups.agg(
            *(F.sum(name).alias(name) for name in deltas_df.columns[1:])
        )
        self.table.replace(totals_df.filter("movie_count > 0"), version)

    def read(self) -> DataFrame:
        metrics = []
        for name in ("budget", "revenue"):
            total = expr(f"double({name}_fixed) + {name}_oversized")
            metrics += [
                (total / col("movie_count")).alias(f"avg_{name}"),
                total.alias(f"total_{name}"),
            ]
        return self.table.read().select("year", "movie_count", *metrics)


class DailyMostPopular(LiveTable):
    """The top `length` released films per fetch date, ranked by their peak popularity on that date.

    A peak never decreases, so a film that drops out of a daily ranking can only re-enter through a new row.
    The rankings are therefore the only state required.
    """

    def __init__(self, spark: SparkSession, folder: str, length: int = 10):
        super().__init__(spark, folder)
        self.length = length

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = convert_values(stream_df).filter(
            is_usable() & isnotnull("popularity")
        )
        return valid_df.selectExpr(
            "date(fetched_at) AS fetch_day",
            "id",
            "title",
            "popularity AS peak_popularity",
            "row_id",
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        candidates_df = self.with_earlier_rows(batch_df, version).withColumn(
            "negated", -col("peak_popularity")
        )
        peaks_df = first_per_key(
            candidates_df, ["fetch_day", "id"], ["negated", "row_id"]
        ).drop("negated")
        self.table.replace(
            top_per_key(
                peaks_df, ["fetch_day"], [desc("peak_popularity"), "id"], self.length
            ),
            version,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "fetch_day", "place", "id", "title", "peak_popularity"
        )


def _to_signed_deltas(films_df: DataFrame, sign: int) -> DataFrame:
    """Convert films to signed deltas for the yearly totals, with amounts as decimals.

    Outliers that overflow the decimal type go in a separate column, so they don't reduce the precision of the rest.
    """
    delta_exprs = {"movie_count": lit(sign)}
    for name in ("budget", "revenue"):
        amount = col(f"{name}_musd") * sign
        decimal_amount = amount.try_cast("decimal(28,12)")
        delta_exprs[f"{name}_fixed"] = zeroifnull(decimal_amount)
        delta_exprs[f"{name}_oversized"] = when(
            isnull(decimal_amount), amount
        ).otherwise(0.0)
    return (
        films_df.filter(isnotnull("year"))
        .withColumns(delta_exprs)
        .select("year", *delta_exprs)
    )
