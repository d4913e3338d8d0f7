"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

An LSH bucket is never expanded into all of its pairs. Its documents are compared in *tiles* of bounded size, which
emit only edges that merge different components. The first pass compares each document with the minimum-id document in
each of its buckets, which connects a group of duplicates in linear time. For buckets that still span several
components, a shared-shingle count, also linear, prunes documents that cannot reach the threshold, such as those that
only share a passage. The remaining documents outside the largest component are compared with all the others, so every
pair that shares a band is resolved.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom.functions.columns import unique_column_name
from filmloom.llm.batches import iter_chunks, iter_groups, unpacked
from filmloom.llm.bloom import BlockedBloomFilter
from filmloom.llm.odd_sketches import (
    JaccardSimilarity,
    estimate_jaccard,
    compute_minhashes,
    build_odd_sketches,
)
from filmloom.operators.components import connected_components
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.parallelism import repartition_small_table
from filmloom.operators.picking import first_per_key
from filmloom.workspace import ScratchSpace, materialize

_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)
_TEXTS_PER_BATCH = 1024

# A tile is a pair of blocks. Each block is capped at roughly this many documents or shingles, whichever comes first.
_BLOCK_DOCUMENTS = 128
_BLOCK_SHINGLES = 2**18
# Total weight of a full block. Weights are integers so that their sums don't depend on row order.
_BLOCK_SIZE = 1024


def find_near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the minimum id in the row's connected component of similar texts, and `kept` is true if that is
    the row's own id. Every edge is verified on the full shingle sets. The false negative rate for a pair exactly at
    the threshold is about one in a million.

    Texts may have any length. Null texts, texts without words and rows with a null id never match. Rows with a null id
    get a null component and are kept. Rows with the same id are treated as one document with several texts, so
    duplicate rows get the same result. Other columns are ignored, and empty input produces empty output.
    """
    texts = repartition_small_table(
        documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    )
    with ScratchSpace() as scratch:
        signatures = scratch.store(
            texts.mapInArrow(
                partial(_compute_signatures, similarity=similarity),
                from_arrow_schema(_SIGNATURE_SCHEMA),
            )
        )
        valid_signatures = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        signature_aggs = (
            first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
        )
        unique_signatures = scratch.store(
            valid_signatures.groupBy("set_digest").agg(
                F.min("doc_id").alias("doc_id"), *signature_aggs
            )
        )
        canonical_ids = unique_signatures.select(
            "set_digest", col("doc_id").alias("target")
        )
        exact_edges = valid_signatures.select(
            "set_digest", col("doc_id").alias("source")
        )
        exact_edges = salted_lookup_join(
            exact_edges, canonical_ids, ["set_digest"], spread_by="source"
        ).where("source != target")

        fuzzy_edges = _ComponentLinker(
            texts, unique_signatures, similarity, scratch
        ).links()
        labels = connected_components(
            scratch.store(fuzzy_edges.unionByName(exact_edges.drop("set_digest")))
        )
        min_ids = scratch.store(
            labels.groupBy("component").agg(F.min("node").alias("lowest"))
        )
        members = salted_lookup_join(
            labels, min_ids, ["component"], spread_by="node"
        ).withColumnRenamed("node", "doc_id")
        component_id = coalesce("lowest", "doc_id")
        return materialize(
            signatures.join(members, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                equal_null(component_id, "doc_id").alias("kept"),
            )
        )


def remove_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row, with all its columns, for the minimum id in each group from `find_near_duplicate_groups`.

    Ties between rows with that id are broken deterministically. Rows with a null id are always kept, and a text that
    is null or has no words forms its own group. Only potential duplicates are shuffled. Empty input produces empty
    output.
    """
    id_counts = (
        find_near_duplicate_groups(documents, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.where("NOT kept OR count > 1"))
    id_col = unique_column_name(documents, "_own_id")
    tiebreak_col = unique_column_name(documents, "_draw")
    keyed = documents.withColumn(id_col, col("doc_id").cast("bigint"))
    candidates, unique_rows = BlockedBloomFilter(duplicate_ids.select("doc_id")).split(
        keyed.where(isnotnull(id_col)), id_col
    )
    deduplicated = first_per_key(
        candidates.withColumn(tiebreak_col, xxhash64(to_json(struct("*")))),
        [id_col],
        [tiebreak_col],
    )
    canonical_rows = deduplicated.drop(tiebreak_col).join(
        duplicate_ids.where("NOT kept").select(col("doc_id").alias(id_col)),
        id_col,
        "anti",
    )
    return (
        unique_rows.unionByName(canonical_rows)
        .unionByName(keyed.where(isnull(id_col)))
        .drop(id_col)
    )


@dataclass(frozen=True)
class _ComponentLinker:
    """Finds spanning edges for each component of similar documents. `signatures` has one row per distinct shingle set."""

    texts: DataFrame
    signatures: DataFrame
    similarity: JaccardSimilarity
    scratch: ScratchSpace

    def links(self) -> DataFrame:
        weight = ceil(
            _BLOCK_SIZE
            * greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / _BLOCK_DOCUMENTS))
        )
        doc_buckets = self.signatures.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        bucket_stats = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), count("*").alias("size")
        )
        shared_buckets = self.scratch.store(bucket_stats.where("size > 1").drop("size"))
        members = self.scratch.store(
            salted_lookup_join(
                doc_buckets, shared_buckets, ["bucket"], spread_by="doc_id"
            )
        )
        members = members.withColumn("weight", weight)

        pivot_edges = self._compare(
            members.selectExpr(
                "pivot AS group",
                "doc_id",
                "doc_id AS component",
                "weight",
                "doc_id = pivot AS active",
            )
        )
        labels = connected_components(pivot_edges).withColumnRenamed("node", "doc_id")
        labelled = members.join(labels, "doc_id", "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
        unresolved = self._undecided(self._within_reach(self._undecided(labelled)))
        return pivot_edges.union(
            self._compare(
                unresolved.select("group", "doc_id", "component", "weight", "active")
            )
        )

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span several components. Buckets with the same members share a `group`."""
        members = self.scratch.store(
            members.select("bucket", "doc_id", "component", "n_shingles", "weight")
        )
        bucket_stats = (
            members.groupBy("bucket", "component")
            .agg(
                count("*").alias("size"),
                F.min("n_shingles").alias("shortest"),
                bit_xor(xxhash64("doc_id")).alias("group"),
            )
            .groupBy("bucket")
            .agg(
                count("*").alias("components"),
                F.max(struct("size", "component"))["component"].alias("largest"),
                F.min("shortest").alias("shortest"),
                bit_xor("group").alias("group"),
            )
        )
        unresolved = salted_lookup_join(
            members,
            self.scratch.store(bucket_stats.where("components > 1")),
            ["bucket"],
            spread_by="doc_id",
        )
        return self.scratch.store(
            unresolved.withColumn("active", col("component") != col("largest"))
        )

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Keep members whose Jaccard upper bound, based on shingles shared with other components, meets the threshold."""
        texts = self._with_texts(members.select("doc_id", "component").distinct())
        explode_shingles = partial(_explode_shingles, similarity=self.similarity)
        shingles = self.scratch.store(
            texts.mapInArrow(
                explode_shingles, "doc_id bigint, component bigint, shingle bigint"
            )
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_shared")
        )
        shared_shingles = self.scratch.store(shingle_flags.where("is_shared"))
        shared_counts = (
            salted_lookup_join(
                shingles, shared_shingles, ["shingle"], spread_by="doc_id", how="semi"
            )
            .groupBy("doc_id")
            .count()
        )
        shared_counts = self.scratch.store(shared_counts)
        self.scratch.release(shingles, shared_shingles)
        min_union_size = col("n_shingles") + greatest(
            col("shortest") - col("count"), lit(0)
        )
        return members.join(shared_counts, "doc_id").where(
            100 * col("count") >= self.similarity.percent * min_union_size
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        texts = BlockedBloomFilter(df.select("doc_id")).screen(self.texts, "doc_id")
        return df.join(texts.distinct(), "doc_id")

    def _compare(self, members: DataFrame) -> DataFrame:
        """Compare the `active` members of each `group` with all its members, joining texts only for sketch matches."""
        sketches = self.signatures.select("doc_id", "sketch")
        tiles = _build_tiles(self.scratch.store(members.distinct()), self.scratch).join(
            sketches, "doc_id"
        )
        filter_candidates = partial(_filter_candidates, similarity=self.similarity)
        candidates = self.scratch.store(
            _partition_by_tile(tiles).mapInArrow(filter_candidates, tiles.schema)
        )
        verify_candidates = partial(_verify_candidate_links, similarity=self.similarity)
        edges = _partition_by_tile(self._with_texts(candidates)).mapInArrow(
            verify_candidates, "source bigint, target bigint"
        )
        return self.scratch.store(edges)


def _build_tiles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Hash each group's active and inactive members into blocks, and pair each active block with every other block."""
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(col("active"), col("weight"))) / _BLOCK_SIZE).alias(
            "active_blocks"
        ),
        ceil(F.sum(when(~col("active"), col("weight"))) / _BLOCK_SIZE).alias(
            "other_blocks"
        ),
    )
    active_blocks = col("active_blocks")
    other_blocks = col("other_blocks")
    doc_hash = xxhash64("doc_id")
    block_id = when(col("active"), pmod(doc_hash, active_blocks)).otherwise(
        active_blocks + pmod(doc_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(col("active"), active_blocks + other_blocks).otherwise(active_blocks) - 1,
    )
    tile_id = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return (
        salted_lookup_join(
            members, scratch.store(block_counts.dropna()), ["group"], spread_by="doc_id"
        )
        .withColumn("block", block_id)
        .withColumn("partner", explode(partner_blocks))
        .where("partner != block")
        .select(tile_id.alias("tile"), "doc_id", "component", "active")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", desc("active"), "doc_id")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        for offset in range(0, len(chunk), _TEXTS_PER_BATCH):
            batch = chunk.slice(offset, _TEXTS_PER_BATCH)
            shingle_sets = similarity.shingle_sets(batch["text"])
            digests = [
                xxhash.xxh3_128_digest(shingle_sets.row(row))
                for row in range(len(batch))
            ]
            minhashes = compute_minhashes(shingle_sets)
            buckets = list(similarity.bands(minhashes))
            sketches = [row.tobytes() for row in build_odd_sketches(minhashes)]
            yield pa.record_batch(
                [batch["doc_id"], shingle_sets.lengths, digests, buckets, sketches],
                schema=_SIGNATURE_SCHEMA,
            )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = similarity.shingle_sets(chunk["text"])
        parent_rows = chunk.select(["doc_id", "component"]).take(
            shingle_sets.row_numbers()
        )
        yield parent_rows.append_column(
            "shingle", pa.array(shingle_sets.values.view(np.int64))
        )


def _find_candidates(tile: pa.Table, similarity: JaccardSimilarity) -> np.ndarray:
    """Return a mask (active members x all members) of cross-component sketch matches. Active rows must come first."""
    sketches = unpacked(tile["sketch"].combine_chunks(), np.uint64).values.reshape(
        len(tile), -1
    )
    components = tile["component"].to_numpy()
    num_active = np.count_nonzero(tile["active"].to_numpy())
    is_similar = (
        estimate_jaccard(sketches[:num_active], sketches) >= similarity.least_estimate
    )
    return is_similar & (components[:num_active, None] != components)


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        candidates = _find_candidates(tile, similarity)
        if candidates.any():
            has_candidate = candidates.any(axis=0)
            has_candidate[: len(candidates)] |= candidates.any(axis=1)
            yield from tile.filter(has_candidate).to_batches()


def _verify_candidate_links(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
        shingles, codes = np.unique(shingle_sets.values, return_inverse=True)
        shingle_sets, sizes = shingle_sets._replace(values=codes), shingle_sets.lengths
        doc_ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        edges = []
        for source, candidates in enumerate(_find_candidates(tile, similarity)):
            in_source = np.zeros(len(shingles), bool)
            in_source[shingle_sets.row(source)] = True
            for target in np.flatnonzero(
                candidates & (components != components[source])
            ):
                if components[target] != components[source]:
                    overlap = np.count_nonzero(in_source[shingle_sets.row(target)])
                    if overlap and 100 * overlap >= similarity.percent * (
                        sizes[source] + sizes[target] - overlap
                    ):
                        edges.append(
                            {"source": doc_ids[source], "target": doc_ids[target]}
                        )
                        components[components == components[target]] = components[
                            source
                        ]
        if edges:
            yield pa.RecordBatch.from_pylist(edges)
