"""Exact substring deduplication using suffix arrays built column by column.

Uses the Bauer-Cox-Rosone (BCR) algorithm for string collections, with its longest common prefix (LCP) extension.
All strings are processed together from right to left. Each step inserts one suffix per string into the collection's
Burrows-Wheeler transform (BWT) and LCP array, both of which are only read and written sequentially. The cost is
quadratic in the string length, so texts are split into overlapping chunks of two windows, and each symbol encodes
a block of up to ten bytes, with one string per alignment of a chunk.
"""

import io
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    lit,
    substring,
    zip_with,
)

from filmloom.llm import passages
from filmloom.llm.batches import lengths_to_offsets, unpacked
from filmloom.llm.passages import Excerpt, MatchResult, WindowConfig
from filmloom.location import Location
from filmloom.workspace import create_scratch_folder

FileOpener = Callable[[], BinaryIO]

_END_MARKER = 0
# This byte never occurs in UTF-8, so it can pad a short chunk without matching any text.
_PADDING_BYTE = b"\xff"
_MAX_SYMBOL_BYTES = 10
_POSITION_MASK = 2**32 - 1


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 2**16
) -> DataFrame:
    """Remove from `text` every substring of `min_bytes` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a lower `doc_id`, or a lower offset in the same document. Matches may overlap
    but never cross documents, and are computed on the original input, not on the text left after removal. Candidate
    excerpts (see `passages`) are indexed in shards of about `shard_bytes`.

    Adds `removed_spans`, the maximal spans as zero-based byte offsets (`start`, `stop`), and `kept_bytes`, which is
    binary because a span may end inside a character. Existing columns with these names are replaced; all rows and
    other columns are preserved. Null text is treated as empty, text length is unlimited, and nothing is removed from
    rows with a null id. Rows with the same id are treated as one document, so duplicate rows get the same result.
    Empty input produces empty output.
    """
    windows = WindowConfig(min_bytes, np.uint8, unpacked)
    open_file = _temp_file_opener(documents.sparkSession)
    search = partial(
        _search_shards, windows=windows, shard_bytes=shard_bytes, open_file=open_file
    )
    spans = passages.find_repeated_spans(
        documents,
        windows,
        lambda excerpts: passages.partition_by_bucket(excerpts).mapInArrow(
            search, passages.FINDINGS_SCHEMA
        ),
    )
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    annotated_df = passages.with_spans(documents, spans, "removed_spans").withColumn(
        "kept_bytes", content
    )
    return annotated_df.withColumn(
        "kept_bytes", _remove_spans(col("kept_bytes"), col("removed_spans"))
    )


def build_suffix_index(
    strings: np.ndarray, limit: int, open_file: FileOpener
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of the rows of a matrix of non-zero, unsigned symbols of up to 32 bits.

    Returns the rank of the suffix starting at each cell, and the LCP array: the number of leading symbols each suffix
    shares with its predecessor, capped at `limit`. The lowest ranks belong to the empty suffixes, one per row.
    """
    num_strings, length = strings.shape
    columns = np.ascontiguousarray(strings.T)
    lcp_dtype = np.min_scalar_type(limit + 1)
    with open_file() as bwt_file, open_file() as lcp_file:
        rows = ranks = np.arange(num_strings)
        _write_array(bwt_file, columns[-1])
        _write_array(lcp_file, np.zeros(num_strings + 1, lcp_dtype))
        for column in reversed(range(length)):
            bwt, lcp = _read_array(bwt_file, strings.dtype), _read_array(
                lcp_file, lcp_dtype
            )
            order, ranks, prev_lcp, next_lcp = _extend_suffixes(bwt, lcp, ranks, limit)
            rows = rows[order]
            is_existing = np.ones(len(lcp) + num_strings, bool)
            is_existing[ranks] = False
            lcp = _merge(lcp, is_existing, ranks, prev_lcp)
            lcp[ranks + 1] = next_lcp
            _write_array(lcp_file, lcp)
            _write_array(
                bwt_file,
                _merge(
                    bwt,
                    is_existing[:-1],
                    ranks,
                    columns[column - 1][rows] if column else _END_MARKER,
                ),
            )
        return (
            _compute_suffix_ranks(
                _read_array(bwt_file, strings.dtype), num_strings, length
            ),
            _read_array(lcp_file, lcp_dtype)[:-1],
        )


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, ranks: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Extend the suffixes at `ranks` by one symbol to the left and compute their insertion points.

    Suffixes with the same first symbol are ordered by that symbol's positions in the BWT. The LCP of two such
    neighbours is one plus the minimum LCP between their positions. Returns the new order of the strings, their new
    ranks, and their LCP values with the previous and next suffixes.
    """
    keys = _keys(bwt)
    active_keys = keys[ranks]
    order = np.argsort(active_keys)
    keys.sort()
    positions = np.searchsorted(keys, active_keys[order])

    left_indices = np.concatenate([positions - 1, positions])
    left = keys.take(left_indices, mode="clip")
    right = keys.take(left_indices + 1, mode="clip")
    same_symbol = np.flatnonzero((left < right) & (left ^ right <= _POSITION_MASK))
    new_lcp = np.zeros(len(left_indices), lcp.dtype)
    new_lcp[same_symbol] = np.minimum(
        _range_minimum(
            lcp,
            _unpack_positions(left[same_symbol]) + 1,
            _unpack_positions(right[same_symbol]) + 1,
        )
        + 1,
        limit,
    )
    return order, positions + len(ranks), *np.split(new_lcp, 2)


def _keys(bwt: np.ndarray) -> np.ndarray:
    """Build 64-bit keys that sort by symbol, then by position in the BWT."""
    keys = np.left_shift(bwt, 32, dtype=np.uint64)
    keys |= np.arange(len(bwt), dtype=np.uint64)
    return keys


def _unpack_positions(keys: np.ndarray) -> np.ndarray:
    return (keys & _POSITION_MASK).view(np.int64)


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table, using two overlapping power-of-two ranges per query."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        step = 1 << level
        np.minimum(
            table[level, :-step], table[level, step:], out=table[level + 1, :-step]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _merge(
    existing: np.ndarray,
    is_existing: np.ndarray,
    ranks: np.ndarray,
    new_values: np.ndarray | int,
) -> np.ndarray:
    merged = np.empty(len(is_existing), existing.dtype)
    merged[is_existing] = existing
    merged[ranks] = new_values
    return merged


def _compute_suffix_ranks(bwt: np.ndarray, num_strings: int, length: int) -> np.ndarray:
    """Recover suffix ranks from the final BWT by following the LF mapping from the end of each string."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[_unpack_positions(np.sort(_keys(bwt)))] = np.arange(
        len(bwt), dtype=np.int32
    )
    ranks = np.empty((length + 1, num_strings), np.int32)
    ranks[length] = np.arange(num_strings)
    for column in reversed(range(length)):
        ranks[column] = lf_mapping[ranks[column + 1]]
    return ranks[:length].T


def _temp_file_opener(spark: SparkSession) -> FileOpener:
    """Return a factory for anonymous temporary files in the shared scratch folder, deleted when their task ends.

    Unmounted storage doesn't support rewriting a file, so it falls back to in-memory buffers of the same bounded size.
    """
    scratch_uri = urlparse(Location(spark, create_scratch_folder(spark)).uri)
    return (
        partial(tempfile.TemporaryFile, dir=unquote(scratch_uri.path))
        if scratch_uri.scheme == "file"
        else io.BytesIO
    )


def _write_array(file: BinaryIO, values: np.ndarray) -> None:
    file.seek(0)
    file.write(values)


def _read_array(file: BinaryIO, dtype: np.dtype) -> np.ndarray:
    values = np.empty(file.tell() // dtype.itemsize, dtype)
    file.seek(0)
    file.readinto(values)
    return values


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    windows: WindowConfig,
    shard_bytes: int,
    open_file: FileOpener,
) -> Iterator[pa.RecordBatch]:
    for shard in passages.iter_shards(batches, shard_bytes):
        yield from passages.build_findings(
            _find_repeated_windows(shard, windows.length, open_file), windows
        )


def _find_repeated_windows(
    shard: list[Excerpt], width: int, open_file: FileOpener
) -> Iterator[MatchResult]:
    """Flag every window of `width` bytes that has an earlier occurrence in the shard."""
    chunk_length = 2 * width - 1
    chunk_to_id: dict[bytes, int] = {}
    window_counts = np.array([len(excerpt.content) - width + 1 for excerpt in shard])
    chunk_ids = [
        chunk_to_id.setdefault(
            excerpt.content[start : start + chunk_length], len(chunk_to_id)
        )
        for excerpt, count in zip(shard, window_counts.tolist())
        for start in range(0, count, width)
    ]
    padded = b"".join(chunk.ljust(chunk_length, _PADDING_BYTE) for chunk in chunk_to_id)
    is_full_window = (
        np.arange(width)
        <= np.array([len(chunk) - width for chunk in chunk_to_id])[:, None]
    )
    window_ids = _assign_window_ids(
        np.frombuffer(padded, np.uint8).reshape(-1, chunk_length), width, open_file
    )
    window_ids = window_ids[chunk_ids][is_full_window[chunk_ids]]

    offsets = lengths_to_offsets(window_counts)
    _, doc_ranks = np.unique([excerpt.doc_id for excerpt in shard], return_inverse=True)
    excerpt_starts = (doc_ranks << 32) + [excerpt.offset for excerpt in shard]
    positions = np.repeat(excerpt_starts - offsets[:-1], window_counts) + np.arange(
        offsets[-1]
    )
    first_positions = np.full(window_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_positions, window_ids, positions)
    return map(
        MatchResult,
        shard,
        np.split(positions > first_positions[window_ids], offsets[1:-1]),
    )


def _assign_window_ids(
    chunks: np.ndarray, width: int, open_file: FileOpener
) -> np.ndarray:
    """Assign ids to the `width` windows of each chunk. Windows share an id if and only if they are equal."""
    block_size = max(
        size for size in range(1, _MAX_SYMBOL_BYTES + 1) if width % size == 0
    )
    alignments = np.stack(
        [
            chunks[:, shift : shift + 2 * width - block_size]
            for shift in range(block_size)
        ],
        axis=1,
    )
    blocks = pa.Array.from_buffers(
        pa.binary(block_size),
        alignments.size // block_size,
        [None, pa.py_buffer(alignments)],
    )
    symbols = blocks.dictionary_encode().indices.to_numpy().astype(
        np.uint32
    ) + np.uint32(1)
    ranks, lcp = build_suffix_index(
        symbols.reshape(len(chunks) * block_size, -1), width // block_size, open_file
    )
    window_ids = np.cumsum(lcp < width // block_size, dtype=np.int32)[
        ranks[:, : width // block_size]
    ]
    return (
        window_ids.reshape(len(chunks), block_size, -1)
        .transpose(0, 2, 1)
        .reshape(len(chunks), width)
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. String concatenation preserves raw bytes, even if they are invalid UTF-8."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(content))
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: substring(content, start + 1, stop - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")
