"""Working on Arrow batches inside tasks: bounded chunks, and texts as flat arrays of bytes or words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a maximal run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 2**20


class RaggedArray(NamedTuple):
    """One sequence per row, laid end to end: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Add up one term per value, row by row."""
        totals = np.zeros(len(self.bounds) - 1, dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(terms, self.bounds[:-1][filled], dtype=dtype)
        return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a chunk holds about a megabyte of `column`, or one longer value."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES, prepend=-1))
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of rows with the same integer `key`, from batches that are sorted by it."""
    pending: list[pa.RecordBatch] = []
    current = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(batch)]
        ):
            if pending and keys[start] != current:
                yield pa.Table.from_batches(pending)
                pending = []
            current = keys[start]
            pending.append(batch.slice(start, stop - start))
    if pending:
        yield pa.Table.from_batches(pending)


def unpacked(column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    """View strings as their UTF-8 bytes, or binary values as numbers of `dtype`. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return RaggedArray(
        values.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize
    )


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """The words of each text as places in a list of the distinct words, and that list. Null has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    is_word = pc.binary_length(coded.dictionary).to_numpy()[codes] > 0
    return (
        RaggedArray(
            codes[is_word], lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        ),
        coded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def hashed_words(texts: pa.Array) -> RaggedArray:
    """The words of each text as 64-bit hashes."""
    words, vocabulary = split_words(texts)
    return RaggedArray(hash_strings(vocabulary)[words.values], words.bounds)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one. The constants are those of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine the hashes of single symbols into one for every `width` in a row, doubling the width each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        factor = np.uint64(xxhash.xxh3_64_intdigest(str(covered)) | 3)
        combined = hashes[:-step] * factor
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes


def stretches(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of every maximal run of true values."""
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False)).tolist()
    return zip(edges[::2], edges[1::2])
