"""Profiling of string columns before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from filmloom.functions.columns import quoted
from filmloom.functions.text import is_blank


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null, blank and exact distinct counts, maximum length and mode of each string column.

    All columns are profiled in one scan. Values are compared exactly, and ties for the mode go to the lowest value.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted = df.unpivot(
        [], [quoted(name) for name in string_columns], "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("cells")
    )
    # Add a zero count for each column so that it appears in the result even when the input is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(string_columns)), lit(None), lit(0)
    )

    value, count = col("value"), col("cells")
    most_frequent = F.min(
        when(isnotnull(value), struct((-count).alias("negated"), value))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(when(isnull(value), count)).alias("null_count"),
            F.sum(when(is_blank(value), count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated"], lit(0)).alias("top_count"),
        )
    )
