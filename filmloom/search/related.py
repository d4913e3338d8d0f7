"""Top-k similarity search for related films."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    getbit,
    inline,
    lit,
    ln,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from filmloom.functions.text import distinct_names, words
from filmloom.operators.parallelism import repartition_small_table
from filmloom.search.trait_index import (
    KIND_BITS,
    WEIGHT_BITS,
    BlockIndex,
    BlockMatcher,
    Lists,
    index_films,
    pack,
    unpack,
)
from filmloom.workspace import ScratchSpace, materialize


class FeatureType(NamedTuple):
    """A feature type's extraction expression and its weight in the similarity score."""

    name: str
    traits: Callable[[], Column]
    importance: float


FEATURE_TYPES = (
    FeatureType("director", lambda: distinct_names("director"), importance=1.0),
    FeatureType("actor", lambda: distinct_names("cast_names"), importance=1.0),
    FeatureType("genre", lambda: distinct_names("genres"), importance=1.0),
    FeatureType("keyword", lambda: array_distinct(words("overview")), importance=0.5),
)

# These limit memory per task and disk usage per pass. They do not affect the results.
_FILMS_PER_BLOCK = 90_000
_TEXT_BYTES_PER_BLOCK = 32 * 2**20
_BLOCKS_PER_PASS = 4


def find_related_films(
    catalog: DataFrame, length: int = 5, orderings: int = 32
) -> DataFrame:
    """Return each film's top `length` neighbours by `place`, with a `score` from 0 to 1 and `shared` feature types.

    A film's features are its directors, actors, genres and overview words, weighted by inverse document frequency
    (IDF) across the catalogue. The score is the total weight of two films' shared features divided by the geometric
    mean of their individual total weights. Ties go to the more popular film.

    The results match an all-pairs comparison. Films are partitioned into blocks of bounded size, and each block is
    compared with every block twice, a few per pass. The first phase builds initial lists from likely candidates, using
    neighbours in several weighted MinHash `orderings` if needed. The last score in each list is the threshold for the
    second phase, which prunes a pair only if it cannot reach that score. Candidate pairs are never shuffled, so disk
    usage is linear in the catalogue size. Running time is quadratic.
    """
    if length < 0:
        raise ValueError(f"The length of a ranking can't be negative: {length}")
    num_blocks = _block_count(catalog)
    with ScratchSpace() as scratch:
        unweighted = scratch.store(_build_block_indexes(catalog, num_blocks))
        blocks = scratch.store(_add_global_weights(unweighted, catalog, num_blocks))
        scratch.release(unweighted)
        lists = blocks.limit(0)
        search_phases = (
            (
                partial(BlockMatcher.meet_likely, orderings=orderings),
                BlockMatcher.meet_others,
            )
            if length
            else ()
        )
        for search_fn, offsets in product(
            search_phases, batched(range(num_blocks), _BLOCKS_PER_PASS)
        ):
            previous_lists, lists = lists, scratch.store(
                _update_neighbours(
                    lists, blocks, num_blocks, offsets, length, search_fn
                )
            )
            scratch.release(previous_lists)
        scratch.release(blocks)
        id_columns = {
            name: col(name).cast(catalog.select("id").schema[0].dataType)
            for name in ("id", "related_id")
        }
        return materialize(_explode_neighbours(lists).withColumns(id_columns))


def _block_count(catalog: DataFrame) -> int:
    """Choose a block count so each block fits in one task, with extra blocks for small catalogues to use idle cores."""
    text = concat_ws("", "director", "cast_names", "genres", "overview")
    num_films, text_bytes = catalog.agg(
        count("*"), zeroifnull(F.sum(octet_length(text)))
    ).first()
    target_parallelism = min(
        catalog.sparkSession.sparkContext.defaultParallelism,
        math.sqrt(num_films / 1000),
    )
    return math.ceil(
        max(
            1,
            target_parallelism,
            num_films / _FILMS_PER_BLOCK,
            text_bytes / _TEXT_BYTES_PER_BLOCK,
        )
    )


def _build_block_indexes(catalog: DataFrame, num_blocks: int) -> DataFrame:
    """Build one row per `block` with its `packed` index, distinct features (`traits`) and their counts (`uses`)."""

    def encode_features(type_index: int, feature_type: FeatureType) -> Column:
        return transform(
            feature_type.traits(),
            lambda name: shiftleft(
                shiftleft(xxhash64(name), KIND_BITS) + type_index, WEIGHT_BITS
            ),
        )

    def build_index(key, films):
        block, feature_counts = index_films(films)
        vocabulary = {"traits": [block.traits], "uses": [feature_counts]}
        return pa.table({"block": pa.array(key), "packed": [pack(block)], **vocabulary})

    films = repartition_small_table(catalog).select(
        pmod(xxhash64("id"), num_blocks).cast("int").alias("block"),
        col("id").cast("bigint"),
        coalesce("popularity", lit(-math.inf)).alias("popularity"),
        concat(
            *(
                encode_features(type_index, feature_type)
                for type_index, feature_type in enumerate(FEATURE_TYPES)
            )
        ).alias("traits"),
    )
    schema = "block int, packed binary, traits array<bigint>, uses array<bigint>"
    return _group_by_block(films, num_blocks).applyInArrow(build_index, schema)


def _add_global_weights(
    blocks: DataFrame, catalog: DataFrame, num_blocks: int
) -> DataFrame:
    """Add catalogue-wide IDF weights to each block. Even a very common feature has only one row per block."""

    def apply_weights(index_row, block_features):
        block = unpack(BlockIndex, index_row["packed"][0])._replace(
            traits=np.sort(block_features["trait"].to_numpy())
        )
        return pa.table({"block": index_row["block"], "packed": [pack(block)]})

    feature_counts = blocks.select(
        "block", inline(arrays_zip("traits", "uses")).alias("trait", "uses")
    )
    idf = ln(
        (catalog.agg(count("*")).scalar() + 1)
        / F.sum("uses").over(Window.partitionBy("trait"))
    )
    type_index = (
        shiftright("trait", WEIGHT_BITS).bitwiseAND(2**KIND_BITS - 1).cast("int")
    )
    importance = get(
        lit([feature_type.importance for feature_type in FEATURE_TYPES]), type_index
    )
    weighted_features = feature_counts.select(
        "block", (col("trait") + ceil(100 * importance * idf)).alias("trait")
    )
    indexes = blocks.select(col("block").alias("block"), "packed")
    return (
        _group_by_block(indexes, num_blocks)
        .cogroup(_group_by_block(weighted_features, num_blocks))
        .applyInArrow(apply_weights, "block int, packed binary")
    )


def _update_neighbours(
    lists: DataFrame,
    blocks: DataFrame,
    num_blocks: int,
    offsets: Sequence[int],
    length: int,
    search_fn: Callable,
) -> DataFrame:
    """Update each block's neighbour lists by running `search_fn` on the blocks that precede it by `offsets`."""

    def update_block(rows):
        def get_payloads(role):
            return [
                packed
                for row_role, packed in zip(rows["role"].to_pylist(), rows["packed"])
                if row_role == role
            ]

        query_block = unpack(BlockIndex, *get_payloads("own"))
        neighbours = (
            unpack(Lists, *get_payloads("lists"))
            if get_payloads("lists")
            else Lists.empty(query_block.ids, length)
        )
        for candidate_payload in get_payloads("other"):
            search_fn(
                BlockMatcher(
                    query_block,
                    unpack(BlockIndex, candidate_payload),
                    neighbours,
                    length,
                )
            )
        return pa.table({"block": rows["block"][:1], "packed": [pack(neighbours)]})

    candidate_blocks = blocks.withColumn(
        "block",
        explode(array(*((col("block") + offset) % num_blocks for offset in offsets))),
    )
    rows = (
        lists.withColumn("role", lit("lists"))
        .unionByName(blocks.withColumn("role", lit("own")))
        .unionByName(candidate_blocks.withColumn("role", lit("other")))
    )
    return _group_by_block(rows, num_blocks).applyInArrow(update_block, lists.schema)


def _explode_neighbours(lists: DataFrame) -> DataFrame:
    """Explode the packed neighbour lists into one row per neighbour, skipping empty slots."""

    def explode_batches(batches):
        for neighbours in (
            unpack(Lists, packed) for batch in batches for packed in batch["packed"]
        ):
            if len(filled_slots := np.flatnonzero(neighbours.score >= 0)):
                film_indices, ranks = np.divmod(
                    filled_slots, len(neighbours.score) // len(neighbours.ids)
                )
                columns = {
                    name: getattr(neighbours, name)[filled_slots]
                    for name in ("related_id", "score", "kinds")
                }
                yield pa.record_batch(
                    {
                        "id": neighbours.ids[film_indices],
                        "place": ranks.astype(np.int32) + 1,
                        **columns,
                    }
                )

    exploded = lists.mapInArrow(
        explode_batches,
        "id bigint, place int, related_id bigint, score double, kinds tinyint",
    )
    shared_types = (
        when(getbit("kinds", lit(type_index)) == 1, feature_type.name)
        for type_index, feature_type in enumerate(FEATURE_TYPES)
    )
    return exploded.withColumn("shared", concat_ws(" and ", *shared_types)).drop(
        "kinds"
    )


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group by block with one partition per block, since hash partitioning so few keys would cause skew."""
    return df.repartitionById(num_blocks, "block").groupBy("block")
