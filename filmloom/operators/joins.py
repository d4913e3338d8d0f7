"""Salted joins that mitigate skew by distributing hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Row counts above which a key is salted, for joins with one match per row and many matches per row respectively.
HOT_IN_LOOKUP = 20_000
HOT_IN_PAIRING = 500

# Only the most frequent keys are salted. Any key beyond this limit holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLE_ROWS_PER_HOT_KEY = 50
_SALT_COLUMN = "_salt"


class KeySalter:
    """Detect a DataFrame's hot keys by sampling and salt them to avoid join skew.

    Each hot key is split into salt buckets of about `hot_rows` rows, and matching right-side rows are
    replicated for every salt. Sampling only affects how work is distributed, never the join result.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], hot_rows: int | None = None):
        hot_rows = hot_rows or HOT_IN_LOOKUP
        fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_rows)
        self._key_hash = xxhash64(*keys)
        self._tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_keys = (
            df.select(self._key_hash.alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .agg(ceil(count("*") / (fraction * hot_rows)).alias("salts"))
            .filter("salts > 1")
            .orderBy(desc("salts"))
            .take(_MAX_HOT_KEYS)
        )
        # Round salt counts up to powers of two so that each row is checked against only a few key sets.
        self._keys_by_salts: dict[int, list[int]] = {}
        for key, num_salts in hot_keys:
            rounded_salts = 1 << (min(num_salts, 4 * self._tasks) - 1).bit_length()
            self._keys_by_salts.setdefault(rounded_salts, []).append(key)
        self.join_keys = [*keys, _SALT_COLUMN] if hot_keys else list(keys)

    def spread(self, df: DataFrame, by: str) -> DataFrame:
        """Salt the rows by hashing the `by` column, which should vary within a key."""
        if not self._keys_by_salts:
            return df
        return df.withColumn(_SALT_COLUMN, pmod(F.hash(by), self._salts()))

    def partition(self, df: DataFrame, by: str) -> DataFrame:
        """Salt and repartition on the join keys, with an explicit partition count to prevent AQE coalescing."""
        return self.spread(df, by).repartition(self._tasks, *self.join_keys)

    def repeat(self, right: DataFrame) -> DataFrame:
        """Replicate the right-side rows of each hot key once per salt value."""
        if not self._keys_by_salts:
            return right
        return right.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._salts() - 1))
        )

    def join(
        self, salted_left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join an already salted DataFrame to `right`. Join keys must have the same types on both sides.

        `how` is `inner`, `left`, `semi` or `anti`.
        """
        return salted_left.join(self.repeat(right), self.join_keys, how).drop(
            _SALT_COLUMN
        )

    def _salts(self) -> Column:
        cases = (
            when(self._key_hash.isin(keys), num_salts)
            for num_salts, keys in self._keys_by_salts.items()
        )
        return coalesce(*cases, lit(1))


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of any size with one or a few rows per key."""
    salter = KeySalter(df, keys)
    return salter.join(salter.spread(df, spread_by), lookup, how)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a salted many-to-many inner join, where fan-out can make even a small input expensive."""
    salter = KeySalter(left, keys, HOT_IN_PAIRING)
    return salter.join(salter.partition(left, spread_by), right)
