"""Word shingling, MinHash signatures, LSH bands and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham) flips one bit of a bitmap for each MinHash value. Values that two texts
share cancel in the XOR of their sketches, so its population count measures only their symmetric difference. The
sketch uses two bits per MinHash value, and its estimate gets more precise as similarity increases.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    hash_ngrams,
    hashed_words,
    splitmix64,
)

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024

_FALSE_NEGATIVE_RATE = 1e-6
_SHINGLES_PER_BATCH = 2**16
_SEEDS = splitmix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64))


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their sets of `shingle_words`-word shingles have a Jaccard index of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 30 <= self.percent <= 100:
            raise ValueError(
                f"Shingles need a word or more, and a similarity from 30 to 100 percent: {self}"
            )

    @property
    def band_rows(self) -> int:
        """Rows per LSH band: the most, up to 8, that give a pair at the threshold at least a 30% collision rate per band."""
        return max(rows for rows in range(1, 9) if (self.percent / 100) ** rows >= 0.3)

    @property
    def band_count(self) -> int:
        """Number of LSH bands needed for a false negative rate of one in a million at the threshold."""
        collision_probability = min((self.percent / 100) ** self.band_rows, 0.9)
        return math.ceil(
            math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-collision_probability)
        )

    @property
    def least_estimate(self) -> float:
        """Minimum sketch estimate for a candidate pair. Similar pairs fall below it about once in a million."""
        threshold = self.percent / 100
        return (
            threshold
            - 6 * math.sqrt(threshold * (1 - threshold) / NUM_PERMUTATIONS)
            - 0.01
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text with fewer than `shingle_words` words produces one shingle, and a text without words produces none.
        """
        words = hashed_words(pc.ascii_lower(texts))
        ngram_hashes = hash_ngrams(words.values, self.shingle_words)
        sets = []
        for start, length in zip(words.bounds.tolist(), words.lengths.tolist()):
            if length < self.shingle_words:
                sets.append(hash_ngrams(words.values[start : start + length], length))
            else:
                shingles = np.sort(
                    ngram_hashes[start : start + length - self.shingle_words + 1]
                )
                sets.append(
                    shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
                )
        return RaggedArray(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        )

    def bands(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature and band."""
        band_values = minhashes[:, : self.band_count * self.band_rows]
        return (
            band_values.reshape(len(minhashes), self.band_count, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )


def compute_minhashes(shingle_sets: RaggedArray) -> np.ndarray:
    """Return each set's minimum under each of `NUM_PERMUTATIONS` permutations, hashed with the permutation's seed."""
    min_values = np.full(
        (NUM_PERMUTATIONS, len(shingle_sets.lengths)),
        np.iinfo(np.uint32).max,
        np.uint32,
    )
    shingle_hashes = splitmix64(shingle_sets.values).astype(np.uint32) | np.uint32(1)
    factors = _SEEDS.astype(np.uint32) | np.uint32(1)
    for offset in range(0, len(shingle_hashes), _SHINGLES_PER_BATCH):
        batch = shingle_hashes[offset : offset + _SHINGLES_PER_BATCH]
        bounds = np.clip(shingle_sets.bounds - offset, 0, len(batch))
        rows = np.flatnonzero(np.diff(bounds))
        starts, permuted = bounds[rows], np.empty_like(batch)
        batch_min_values = [
            np.minimum.reduceat(np.multiply(batch, factor, out=permuted), starts)
            for factor in factors
        ]
        min_values[:, rows] = np.minimum(min_values[:, rows], batch_min_values)
    return splitmix64(np.ascontiguousarray(min_values.T) + _SEEDS)


def build_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Build a parity bitmap from each MinHash signature, packed into 64-bit words."""
    bit_indices = (minhashes % np.uint64(SKETCH_BITS)).view(
        np.int64
    ) + SKETCH_BITS * np.arange(len(minhashes))[:, None]
    parity = (
        np.bincount(bit_indices.ravel(), minlength=len(minhashes) * SKETCH_BITS) % 2
        == 1
    )
    return np.packbits(parity).view(np.uint64).reshape(len(minhashes), -1)


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the pairwise Jaccard index between the sketches in `left` and those in `right`."""
    hamming_distances = np.bitwise_count(left[:, None] ^ right).sum(
        axis=2, dtype=np.int32
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS)
    )
