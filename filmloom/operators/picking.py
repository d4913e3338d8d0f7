"""Deduplication and top-N selection, globally or per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from filmloom.functions.columns import ColumnOrName, quoted
from filmloom.operators.ordering import add_row_numbers


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts first by the `order` columns.

    Implemented as an aggregation, so it supports streaming and shuffles at most one row per key per input
    task, regardless of skew. `aggregates` are computed over all rows of the key; each is added as a column,
    replacing any existing column with the same name.
    """
    return _select_row_per_key(min_by, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by the `order` columns; see `first_per_key`."""
    return _select_row_per_key(max_by, df, keys, order, aggregates)


def top_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top `limit` rows, with a 1-based `place` as the first column. Each task emits only its local top N."""
    _check_length(limit)
    row_number = F.row_number().over(
        Window.orderBy(*order)
    )  # Runs after the limit, so the global window is small.
    other_columns = (quoted(name) for name in df.columns if name != "place")
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(row_number.alias("place"), *other_columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, with their 1-based rank in `place`.

    Below the window group limit threshold, Spark keeps only `limit` rows per key per task before the shuffle.
    Otherwise, rows are numbered with a distributed sort so that a skewed key cannot overload a single task.
    """
    _check_length(limit)
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = add_row_numbers(df, order, keys)
    return ranked.filter(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = ", ".join(
        quoted(name)
        for name in df.columns
        if name not in keys and name not in aggregates
    )
    deduplicated = df.groupBy(*keys).agg(
        agg_func(expr(f"struct({value_columns})"), struct(*order)).alias("_picked"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.select(*keys, "_picked.*", *aggregates)


def _check_length(length: int) -> None:
    if length < 0:
        raise ValueError(f"The length of a ranking can't be negative: {length}")
