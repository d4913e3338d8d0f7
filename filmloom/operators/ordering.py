"""Row numbers and running aggregates over groups of any size.

A standard window sorts an entire group in one task. These operators range-partition on both the group keys
and the sort order, so a large group spans many partitions. Each partition is processed independently, and
only one summary row per group and partition is combined to carry results across partition boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.window import WindowSpec

from filmloom.functions.columns import ColumnOrName, quoted
from filmloom.workspace import checkpoint

PARTITION_ID_COLUMN = "_slice"
POSITION_COLUMN = "_position"

# An aggregate function that can merge its own partial results (`F.sum`, `F.min` or `F.max`), and its input column.
RunningAggregate = tuple[Callable[[ColumnOrName], Column], Column]


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Sort by `keys` and `order_by`, and add `PARTITION_ID_COLUMN` and `POSITION_COLUMN`.

    Positions are consecutive within a partition. `order_by` must break all ties within a key. Partition
    bounds are sampled, so the result is checkpointed to keep the partitioning stable across later actions.
    """
    sorted_df = df.orderBy(*keys, *order_by)
    return checkpoint(
        sorted_df.withColumns(
            {
                PARTITION_ID_COLUMN: spark_partition_id(),
                POSITION_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Prepend a 1-based row number column `place`, per group if `keys` are given. Keys must be non-null.

    If `size_as` is set, also add a column with that name containing the group's row count.
    """
    partitioned = range_partition_and_sort(df, order_by, keys)
    stats = partitioned.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        F.min(POSITION_COLUMN).alias("first"), count("*").alias("rows")
    )
    preceding_count = coalesce(
        F.sum("rows").over(_preceding_rows_window(keys, PARTITION_ID_COLUMN)), lit(0)
    )
    size_cols = (
        {size_as: F.sum("rows").over(Window.partitionBy(*keys))} if size_as else {}
    )
    offsets = stats.withColumns(
        {"_shift": preceding_count - col("first") + 1, **size_cols}
    ).drop("first", "rows")
    if not keys:
        offsets = broadcast(
            offsets
        )  # Safe to broadcast: one row per shuffle partition.
    row_number = (col(POSITION_COLUMN) + col("_shift")).alias("place")
    other_cols = (quoted(name) for name in df.columns if name != "place")
    return partitioned.join(offsets, [*keys, PARTITION_ID_COLUMN]).select(
        row_number, *other_cols, *size_cols
    )


def add_preceding_aggregates(
    partitioned: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over all preceding rows in each row's group; they are null for a group's first row.

    `partitioned` must contain `PARTITION_ID_COLUMN` and `POSITION_COLUMN`. Sum 1 to count preceding rows, or
    take the max or min of a struct starting with the sort columns to get the previous or first row.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    inputs = partitioned.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    partials = inputs.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    prefix_aggs = partials.withColumns(
        aggregate_over(_preceding_rows_window(keys, PARTITION_ID_COLUMN))
    ).dropna(how="all", subset=list(aggregates))
    # Prefix aggregates from earlier partitions have a null position, so they sort before the partition's own rows.
    return (
        inputs.unionByName(prefix_aggs, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                _preceding_rows_window([*keys, PARTITION_ID_COLUMN], POSITION_COLUMN)
            )
        )
        .filter(isnotnull(POSITION_COLUMN))
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
