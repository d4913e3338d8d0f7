"""Tests comparing the skew-resistant operators with standard windows and joins on data dominated by one hot key."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    spark_partition_id,
    struct,
)

from filmloom.operators.components import connected_components
from filmloom.operators.joins import (
    KeySalter,
    salted_lookup_join,
    salted_many_to_many_join,
)
from filmloom.operators.ordering import (
    PARTITION_ID_COLUMN,
    add_preceding_aggregates,
    add_row_numbers,
    range_partition_and_sort,
)
from filmloom.operators.picking import (
    first_per_key,
    last_per_key,
    top_per_key,
    top_rows,
)
from filmloom.operators.quantiles import exact_quantiles
from tests.support import collect_sorted_values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 > 0, 5, id % 100) AS key",
        "nullif(greatest(pmod(hash(id), 40), 15), 20) AS value",
    )


def test_hot_key_is_spread_across_partitions(rows):
    partition_sizes = [
        size
        for _, size in range_partition_and_sort(rows, ["value", "id"], ["key"])
        .groupBy(PARTITION_ID_COLUMN)
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 5 and max(partition_sizes) < 900


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_add_row_numbers_matches_window(rows, keys):
    order_by = [desc_nulls_last("value"), "id"]
    window = Window.partitionBy(*keys)
    expected_df = rows.select(
        "id", F.row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    actual_df = add_row_numbers(rows, order_by, keys, size_as="size")
    assert collect_sorted_values(actual_df, "id", "place", "size") == sorted(
        expected_df.collect()
    )


def test_add_preceding_aggregates_matches_window(rows):
    aggregates = {
        "total": (F.sum, col("value")),
        "last": (F.max, struct("id", "value")),
        "low": (F.min, col("value")),
    }
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    actual_df = add_preceding_aggregates(
        range_partition_and_sort(rows, ["id"], ["key"]), ["key"], **aggregates
    )
    assert collect_sorted_values(actual_df, "id", *aggregates) == collect_sorted_values(
        expected_df, "id", *aggregates
    )


@pytest.mark.parametrize("accuracy", [3, 40, 100_000])
def test_exact_quantiles_match_numpy_regardless_of_sketch_accuracy(rows, accuracy):
    probabilities = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    groups = rows.toPandas().dropna().groupby("key")["value"]
    actual = exact_quantiles(rows, ["key"], "value", probabilities, accuracy).collect()
    assert len(actual) == groups.ngroups
    for key, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups.get_group(key), list(probabilities.values()))
        )


@pytest.mark.parametrize("length", [0, 3, 1500])
def test_top_per_key_matches_window_for_small_and_large_limits(rows, length):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected_df = rows.withColumn("place", row_number).where(col("place") <= length)
    actual_df = top_per_key(rows, ["key"], ["value", "id"], length)
    assert collect_sorted_values(actual_df, "id", "place") == collect_sorted_values(
        expected_df, "id", "place"
    )


def test_top_rows_rejects_negative_limit(rows):
    with pytest.raises(ValueError, match="negative"):
        top_rows(rows, ["id"], -1)


def test_first_and_last_per_key_preserve_full_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2, "b"), (1, 1, None), (None, 3, "c")], "key int, at int, `a.b` string"
    )
    assert set(first_per_key(df, ["key"], ["at"], n=count("*")).collect()) == {
        (1, 1, None, 2),
        (None, 3, "c", 1),
    }
    assert set(last_per_key(df, ["key"], ["at"]).collect()) == {
        (1, 2, "b"),
        (None, 3, "c"),
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(14, 30).selectExpr("int(id) AS value", "-id AS extra")
    actual_df = salted_lookup_join(rows, lookup_df, ["value"], spread_by="id", how=how)
    assert collect_sorted_values(actual_df) == collect_sorted_values(
        rows.join(lookup_df, "value", how)
    )


def test_salted_many_to_many_join_matches_unsalted_join(rows):
    left_df = rows.where("id < 90").select("key", "id")
    right_df = rows.where("id < 60").selectExpr("key", "id AS other")
    assert collect_sorted_values(
        salted_many_to_many_join(left_df, right_df, ["key"], spread_by="id")
    ) == collect_sorted_values(left_df.join(right_df, "key"))


def test_salting_balances_partition_sizes(rows):
    partition_sizes_df = (
        KeySalter(rows, ["key"])
        .partition(rows, by="id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 1200


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(-(2**63), n) for n in range(1000, 1400)]
        + [(2**63 - 1, 2**63 - 1)]
    )
    edges += [
        (rng.randrange(2000, 2900), rng.randrange(2000, 2900)) for _ in range(500)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for source, target in edges:
        merged = expected[source] | expected[target]
        expected.update(dict.fromkeys(merged, merged))

    labelled_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint").repartition(7)
    )
    components = labelled_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, set(expected.values()))
    )
