"""A blocked Bloom filter made of built-in functions, for keeping rows without a partner out of a shuffle."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from filmloom.functions.columns import quoted, unique_column_name
from filmloom.workspace import materialize

_WORDS_PER_BLOCK = 8
_BYTES_PER_BLOCK = 8 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """The values of one column as a table of 512-bit blocks.

    A value's hash picks one block, and one bit in each of the block's eight words, so a test reads a single row.
    The table has `bits_per_key` bits for every row of `keys`, but at most `max_bytes`, which makes it safe to
    broadcast. A filter held to that size passes more false hits; it never loses a true one.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 * 2**20
    ):
        (name,) = keys.columns
        wanted = math.ceil(keys.count() * bits_per_key / (8 * _BYTES_PER_BLOCK))
        self.block_count = max(1, min(wanted, max_bytes // _BYTES_PER_BLOCK))
        hashed = col("hashed")
        words = (bit_or(_bit_mask(hashed, word)) for word in range(_WORDS_PER_BLOCK))
        self._blocks = materialize(
            keys.select(xxhash64(quoted(name)).alias("hashed"))
            .groupBy(self._block(hashed).alias("block"))
            .agg(array(*words).alias("words"))
        )

    def mark(self, rows: DataFrame, key: str, mark_as: str) -> DataFrame:
        """Add a column that is false only where `key`, of the same type as the filter's values, is not among them."""
        hashed, block, words = (
            unique_column_name(rows, name) for name in ("_hashed", "_block", "_words")
        )
        blocks = broadcast(self._blocks.toDF(block, words))
        bits_set = (
            col(words)[word].bitwiseAND(_bit_mask(col(hashed), word)) != 0
            for word in range(_WORDS_PER_BLOCK)
        )
        return (
            rows.withColumn(hashed, xxhash64(key))
            .join(blocks, self._block(col(hashed)) == col(block), "left")
            .withColumn(mark_as, reduce(and_, bits_set, isnotnull(words)))
            .drop(hashed, block, words)
        )

    def screen(self, rows: DataFrame, key: str) -> DataFrame:
        """Keep the rows whose `key` may be among the filter's values."""
        return self.split(rows, key)[0]

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose `key` may be among the filter's values, and those whose `key` certainly is not."""
        possible = unique_column_name(rows, "_possible")
        marked = self.mark(rows, key, possible)
        return marked.filter(possible).drop(possible), marked.filter(
            ~col(possible)
        ).drop(possible)

    def _block(self, hashed: Column) -> Column:
        return pmod(xxhash64(hashed), lit(self.block_count))


def _bit_mask(hashed: Column, word: int) -> Column:
    place = shiftrightunsigned(hashed, 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), place)
