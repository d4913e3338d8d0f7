"""Co-locate repeated passages in bounded shards so that a per-shard index can compare them.

A window's *anchor* is its minimizer: the minimum hash of its n-grams. Equal windows have equal anchors, and adjacent
windows usually share one, so a text has far fewer *runs* (consecutive windows with the same anchor) than windows. An
anchor's *owner* is the minimum-id document that has it. The owner's runs are *reference* excerpts, and other
documents' runs with that anchor are *probes*, routed to the same bucket (the `home` column). Runs whose anchor occurs
only once can't be duplicates and are not routed.

A probe window with no match in its bucket may still occur in a third document, so unmatched windows are routed again
with longer n-grams. In the last pass the n-gram is the whole window, so the owner is the first document with that
window. Hashes only determine which texts are co-located; the index determines what is repeated.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom.functions.columns import unique_column_name
from filmloom.llm.batches import (
    RaggedArray,
    iter_chunks,
    hash_ngrams,
    splitmix64,
    stretches,
    unpacked,
)
from filmloom.llm.bloom import BlockedBloomFilter
from filmloom.operators.joins import KeySalter, salted_lookup_join
from filmloom.operators.parallelism import repartition_small_table
from filmloom.workspace import ScratchSpace, materialize

# A passage is a contiguous span of one text. `variant` distinguishes different texts that share an id.
_PASSAGE_FIELDS = {"doc_id": pa.int64(), "variant": pa.int32(), "offset": pa.int32()}
_RUN_SCHEMA = pa.schema(
    _PASSAGE_FIELDS
    | {"anchor": pa.int64()}
    | dict.fromkeys(["start", "windows", "hits", "homes"], pa.int32())
)
_EXCERPT_SCHEMA = pa.schema(
    {"home": pa.int64(), "is_probe": pa.bool_()}
    | _PASSAGE_FIELDS
    | {"content": pa.binary()}
)
_FINDINGS_ARROW_SCHEMA = pa.schema(
    _PASSAGE_FIELDS | {"length": pa.int32(), "content": pa.binary()}
)
FINDINGS_SCHEMA = from_arrow_schema(_FINDINGS_ARROW_SCHEMA)

_WINDOWS_AT_ONCE = 2**15
# Anchors owned by a longer passage are distributed across multiple buckets.
_SYMBOLS_PER_HOME = 2**19
_BATCH_BYTES = 2**20


class Excerpt(NamedTuple):
    """Consecutive windows of one text in the same bucket (`home`); `offset` is the first symbol's position in the text."""

    home: int
    is_probe: bool
    doc_id: int
    variant: int
    offset: int
    content: bytes


class MatchResult(NamedTuple):
    """An excerpt and a mask of the windows found to be repeated within its shard."""

    excerpt: Excerpt
    repeated: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """Defines a window as `length` consecutive symbols of `dtype`; `symbols_of` converts an array of texts to symbols."""

    length: int
    dtype: type
    symbols_of: Callable[[pa.Array], RaggedArray]

    @property
    def symbol_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    def symbols(self, contents: pa.Array) -> RaggedArray:
        """Convert full texts or binary excerpts to symbols."""
        is_text = contents.type in (pa.string(), pa.large_string())
        return self.symbols_of(contents) if is_text else unpacked(contents, self.dtype)


def find_repeated_spans(
    documents: DataFrame,
    windows: WindowConfig,
    match_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `doc_id`, `variant` and the sorted, maximal `spans` (`start`, `stop`) of each text with repeated windows.

    `match_fn` takes a DataFrame of excerpts and returns its index's results as produced by `build_findings`. Rows with
    a null id are ignored.
    """
    if windows.length < 1:
        raise ValueError(f"A window needs at least one symbol, not {windows.length}")
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    passages = repartition_small_table(
        texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    ).select(
        "doc_id",
        F.hash("text").alias("variant"),
        lit(0).alias("offset"),
        col("text").alias("content"),
    )
    with ScratchSpace() as scratch:
        matches = []
        for gram in sorted({max(1, windows.length * 2 // 5), windows.length}):
            excerpts = _route_to_buckets(passages, windows, gram, scratch)
            findings = scratch.store(match_fn(excerpts))
            scratch.release(excerpts)
            matches.append(findings.where("content IS NULL"))
            passages = findings.where("content IS NOT NULL").drop("length")
        return materialize(_merge_spans(reduce(DataFrame.union, matches)))


def with_spans(documents: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """Add each row's spans from `find_repeated_spans` as the column `name`, replacing it if it already exists.

    Most texts have no repeated spans, and a Bloom filter lets them skip the shuffle.
    """
    temp_cols = [
        unique_column_name(documents, base_name)
        for base_name in ("_own_id", "_possible", "_doc_id", "_variant", "_spans")
    ]
    id_col, candidate_col, span_doc_id_col, variant_col, spans_col = temp_cols
    keyed = documents.withColumn(id_col, col("doc_id").cast("bigint"))
    flagged = BlockedBloomFilter(spans.select("doc_id")).mark(
        keyed, id_col, candidate_col
    )
    join_condition = (col(id_col) == col(span_doc_id_col)) & (
        F.hash(col("text").cast("string")) == col(variant_col)
    )
    joined = flagged.where(candidate_col).join(
        spans.toDF(span_doc_id_col, variant_col, spans_col), join_condition, "left"
    )
    all_rows = joined.unionByName(
        flagged.where(~col(candidate_col)), allowMissingColumns=True
    )
    return all_rows.withColumn(name, coalesce(spans_col, array())).drop(*temp_cols)


def total_length(spans_col: str) -> Column:
    """Return the total number of symbols covered by an array column of spans."""
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def partition_by_bucket(excerpts: DataFrame) -> DataFrame:
    """Partition and sort excerpts for `iter_shards`. Skewed buckets get salted probes and replicated references."""
    probes = excerpts.where("is_probe")
    references = excerpts.where("NOT is_probe")
    salter = KeySalter(probes, ["home"], hot_rows=1000)
    num_partitions = int(excerpts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salter.spread(probes, "doc_id")
        .union(salter.repeat(references))
        .repartition(num_partitions, *salter.join_keys)
        .sortWithinPartitions(*salter.join_keys, "is_probe")
        .select(*Excerpt._fields)
    )


def iter_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[Excerpt]:
    for chunk in iter_chunks(batches, "content"):
        yield from map(Excerpt, *(chunk[name].to_pylist() for name in Excerpt._fields))


def iter_shards(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[Excerpt]]:
    """Split the output of `partition_by_bucket` into shards of about `size` bytes.

    Every probe is in a shard with all of its bucket's references. The references are copied to another shard only
    after at least as many bytes of that bucket's probes.
    """
    shard: list[Excerpt] = []
    references: list[Excerpt] = []
    shard_bytes = reference_bytes = probe_bytes = 0
    for excerpt in iter_excerpts(batches):
        if (
            not shard
            or excerpt.home != shard[-1].home
            or excerpt.is_probe < shard[-1].is_probe
        ):
            references = []
            reference_bytes = 0
            probe_bytes = 0
            if shard_bytes >= size:
                yield shard
                shard, shard_bytes = [], 0
        elif probe_bytes >= max(size, reference_bytes):
            yield shard
            shard = list(references)
            shard_bytes = reference_bytes
            probe_bytes = 0
        shard.append(excerpt)
        shard_bytes += len(excerpt.content)
        if excerpt.is_probe:
            probe_bytes += len(excerpt.content)
        else:
            references.append(excerpt)
            reference_bytes += len(excerpt.content)
    if shard:
        yield shard


def build_findings(
    match_results: Iterable[MatchResult], windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield `FINDINGS_SCHEMA` batches: repeated spans with null content, and unmatched probe spans with their content."""
    symbol_bytes = windows.symbol_bytes
    rows, batch_bytes = [], 0
    for (_, is_probe, doc_id, variant, offset, content), is_repeated in match_results:
        for start, stop in stretches(is_repeated):
            rows.append(
                (
                    doc_id,
                    variant,
                    offset + start,
                    stop + windows.length - 1 - start,
                    None,
                )
            )
        for start, stop in stretches(~is_repeated) if is_probe else ():
            stop += windows.length - 1
            rows.append(
                (
                    doc_id,
                    variant,
                    offset + start,
                    stop - start,
                    content[start * symbol_bytes : stop * symbol_bytes],
                )
            )
        batch_bytes += len(content)
        if rows and batch_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_FINDINGS_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_FINDINGS_ARROW_SCHEMA)


def _route_to_buckets(
    passages: DataFrame, windows: WindowConfig, gram: int, scratch: ScratchSpace
) -> DataFrame:
    runs = scratch.store(
        passages.mapInArrow(
            partial(_iter_anchor_runs, windows=windows, gram=gram),
            from_arrow_schema(_RUN_SCHEMA),
        )
    )
    repeated_anchors = scratch.store(
        runs.groupBy("anchor")
        .agg(F.sum("hits").alias("hits"))
        .where("hits > 1")
        .select("anchor")
    )
    candidate_runs = scratch.store(
        BlockedBloomFilter(repeated_anchors).screen(runs, "anchor")
    )
    scratch.release(runs, repeated_anchors)
    owners = scratch.store(
        candidate_runs.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("owner"),
            min_by("homes", "doc_id").alias("homes"),
            F.sum("hits").alias("hits"),
        )
        .where("hits > 1")
        .drop("hits")
    )
    run = struct(
        "start", "windows", "owner", pmod("anchor", "homes").cast("int").alias("part")
    )
    routes = scratch.store(
        salted_lookup_join(
            candidate_runs.drop("hits", "homes"), owners, ["anchor"], spread_by="doc_id"
        )
        .groupBy(*_PASSAGE_FIELDS)
        .agg(collect_set(run).alias("runs"))
    )
    scratch.release(candidate_runs, owners)
    routed_passages = (
        BlockedBloomFilter(routes.select("doc_id"))
        .screen(passages, "doc_id")
        .join(routes, list(_PASSAGE_FIELDS))
    )
    excerpts = routed_passages.mapInArrow(
        partial(_extract_excerpts, windows=windows), from_arrow_schema(_EXCERPT_SCHEMA)
    )
    # Duplicate rows can yield passages with the same offset but different lengths, so the shorter gets runs past its end.
    excerpts = scratch.store(
        excerpts.where(F.length("content") >= windows.length * windows.symbol_bytes)
    )
    scratch.release(routes)
    return excerpts


def _iter_anchor_runs(
    batches: Iterable[pa.RecordBatch], windows: WindowConfig, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "content"):
        texts = windows.symbols(chunk["content"])
        batch_offsets = range(
            0, len(texts.values) - windows.length + 1, _WINDOWS_AT_ONCE
        )
        if run_batches := [
            _find_anchor_runs(texts, offset, windows.length, gram)
            for offset in batch_offsets
        ]:
            rows, *run_columns = map(np.concatenate, zip(*run_batches))
            passage_columns = chunk.select(list(_PASSAGE_FIELDS)).take(rows).columns
            yield pa.record_batch(
                [
                    *passage_columns,
                    *run_columns,
                    1 + texts.lengths[rows] // _SYMBOLS_PER_HOME,
                ],
                schema=_RUN_SCHEMA,
            )


def _find_anchor_runs(
    texts: RaggedArray, offset: int, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the row, anchor, start, window count and hits of each run in the batch at `offset` in the flattened texts.

    A run has more than one hit if its anchor reoccurs within it, in which case it may contain its own duplicates.
    """
    symbols = texts.values[offset : offset + _WINDOWS_AT_ONCE + length - 1]
    ngram_hashes = hash_ngrams(symbols.astype(np.uint64), gram)
    anchors, covered = ngram_hashes, 1
    while step := min(covered, length - gram + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    is_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    is_start[
        texts.bounds[(texts.bounds >= offset) & (texts.bounds < offset + len(anchors))]
        - offset
    ] = True
    starts = np.flatnonzero(is_start)
    anchor_repeats = np.flatnonzero(
        (ngram_hashes[length - gram :] == anchors) & ~is_start
    )
    hits = 1 + np.bincount(
        np.searchsorted(starts, anchor_repeats) - 1, minlength=len(starts)
    )
    rows = np.searchsorted(texts.bounds, offset + starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(anchors)),
        texts.bounds[rows + 1] - offset - length + 1,
    )
    columns = (
        rows,
        anchors[starts].view(np.int64),
        offset + starts - texts.bounds[rows],
        stops - starts,
        hits,
    )
    return tuple(column[stops > starts] for column in columns)


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Extract the routed runs from their passages, merging adjacent runs in the same bucket into one excerpt."""
    for chunk in iter_chunks(batches, "content"):
        texts = windows.symbols(chunk["content"])
        rows = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
        fields = [field.to_numpy() for field in chunk["runs"].flatten().flatten()]
        order = np.lexsort((fields[0], rows))
        starts, counts, owners, parts = (field[order] for field in fields)
        stops = starts + counts
        buckets = (splitmix64(owners.view(np.uint64)) + parts.astype(np.uint64)).view(
            np.int64
        )
        is_boundary = (
            (rows[1:] != rows[:-1])
            | (buckets[1:] != buckets[:-1])
            | (starts[1:] != stops[:-1])
        )
        first_runs, last_runs = np.flatnonzero(
            np.append(True, is_boundary)
        ), np.flatnonzero(np.append(is_boundary, True))
        ranges = zip(
            rows[first_runs].tolist(),
            starts[first_runs].tolist(),
            (stops[last_runs] + windows.length - 1).tolist(),
        )
        contents = [texts.row(row)[start:stop].tobytes() for row, start, stop in ranges]
        doc_ids, variants, offsets = (
            chunk[name].to_numpy()[rows[first_runs]] for name in _PASSAGE_FIELDS
        )
        columns = [
            buckets[first_runs],
            doc_ids != owners[first_runs],
            doc_ids,
            variants,
            offsets + starts[first_runs],
            contents,
        ]
        yield pa.record_batch(columns, schema=_EXCERPT_SCHEMA)


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's spans. With starts and stops sorted independently, a start past the previous stop marks a gap."""
    span = struct(
        col("offset").alias("start"), (col("offset") + col("length")).alias("stop")
    )
    endpoints = (
        matches.groupBy("doc_id", "variant")
        .agg(collect_set(span).alias("stretches"))
        .withColumns(
            {
                "starts": sort_array("stretches.start"),
                "stops": sort_array("stretches.stop"),
            }
        )
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("stops", i - 1), lit(True))
    )
    stops = F.filter(
        "stops", lambda stop, i: coalesce(stop < get("starts", i + 1), lit(True))
    )
    return endpoints.select(
        "doc_id",
        "variant",
        arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans"),
    )
