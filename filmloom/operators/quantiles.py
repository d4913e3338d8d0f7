"""Exact quantiles without a sort. Spark's built-in `percentile` collects a group's distinct values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    log,
    percentile,
    percentile_approx,
    when,
)

from filmloom.operators.joins import salted_lookup_join
from filmloom.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    accuracy: int = 100_000,
) -> DataFrame:
    """Return one row per key that has a non-null value, with a column for each entry in `quantiles`.

    A quantile is the value at position `p * (n - 1)` of the sorted non-null values, interpolated linearly.

    The first pass bounds each quantile using a sketch with a rank error of at most `n / accuracy`. The second
    clamps values outside those intervals to an interval bound. This preserves the quantiles while reducing the
    cardinality enough to fit in one task: a few hundred thousand distinct values out of ten billion.
    """
    values = df.select(*keys, col(value_column).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    probs = sorted(set(quantiles.values()))
    # Small groups need a wider margin to include the adjacent value, so precompute margins for all group sizes.
    margins = [
        2 * 4**level / accuracy for level in range((accuracy.bit_length() + 3) // 2)
    ]
    bound_probs = [
        min(max(p + sign * margin, 0.0), 1.0)
        for margin in margins
        for p in probs
        for sign in (-1, 1)
    ]
    level = ceil(log(4.0, 1 + accuracy / count("*"))).cast("int")
    bounds = F.slice(
        percentile_approx("_value", bound_probs, accuracy),
        2 * len(probs) * level + 1,
        2 * len(probs),
    )
    bounds_by_key = materialize(values.groupBy(*keys).agg(bounds.alias("_edges")))

    lows, highs = (
        [col("_edges")[2 * i + offset] for i in range(len(probs))] for offset in (0, 1)
    )
    clamped = (
        when(col("_value") >= low, least("_value", high))
        for low, high in zip(lows, highs)
    )
    percentiles = percentile(greatest(lows[0], *clamped), probs)
    return (
        salted_lookup_join(values, bounds_by_key, keys, spread_by="_value")
        .groupBy(*keys)
        .agg(
            *(percentiles[probs.index(p)].alias(name) for name, p in quantiles.items())
        )
    )
