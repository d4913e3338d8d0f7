"""Executor-side search for related films: index a block of films by feature (trait) and compare two blocks."""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A feature is packed into one integer. From high to low bits: hash, kind, weight in hundredths.
WEIGHT_BITS, KIND_BITS = 12, 2

# Tuning parameters for pruning bounds and batch sizes. They do not affect the results.
_SAMPLES_PER_KEY, _REACH = 3, 2
_MAX_RARE_FEATURE_PAIRS = 100
_SLOTS, _UNSHARED_SLOTS = 128, 24
_FILMS_PER_HUB = 256
_CROWD = 8
_PAIR_BATCH_SIZE = 2**18
_FEATURE_BATCH_SIZE = 2**18
# Score thresholds are scaled by this factor before comparison with a bound, so rounding never prunes a valid pair.
_MARGIN = 1 - 1e-4

# Parallel arrays of film indices in one block and candidate indices in another.
Pairs = tuple[np.ndarray, np.ndarray]


class BlockIndex(NamedTuple):
    """Inverted index from sorted features (`traits`) to films, which are ordered by descending popularity.

    `counts` holds the length of each posting list. `steps` holds the concatenated lists, delta-encoded for compression.
    """

    ids: np.ndarray
    popularity: np.ndarray
    traits: np.ndarray
    counts: np.ndarray
    steps: np.ndarray


class Lists(NamedTuple):
    """The current top-k matches for each film in `ids`, as flattened arrays. Empty entries have a negative score."""

    ids: np.ndarray
    score: np.ndarray
    popularity: np.ndarray
    related_id: np.ndarray
    kinds: np.ndarray

    @classmethod
    def empty(cls, ids: np.ndarray, length: int) -> "Lists":
        return cls(
            ids,
            *(
                np.full(len(ids) * length, -1, dtype)
                for dtype in (float, float, np.int64, np.int8)
            ),
        )


def pack(arrays: BlockIndex | Lists) -> bytes:
    """Serialize the arrays to one compressed value for Spark to store and shuffle, grouping bytes by significance."""
    byte_planes = {
        name: [array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()]
        for name, array in _arrays_with_dtypes(arrays)
    }
    batch = pa.record_batch(byte_planes)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()


def unpack(result_type: type, packed: pa.BinaryScalar) -> BlockIndex | Lists:
    """Deserialize the output of `pack` into an instance of `result_type`."""
    batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    dtypes = (np.dtype(name.split()[1]) for name in batch.column_names)
    byte_planes = (
        np.frombuffer(column[0].as_py(), np.uint8) for column in batch.columns
    )
    return result_type(
        *(
            data.reshape(dtype.itemsize, -1).T.flatten().view(dtype)
            for data, dtype in zip(byte_planes, dtypes)
        )
    )


def index_films(films: pa.Table) -> tuple[BlockIndex, np.ndarray]:
    """Build an inverted index from rows of `id`, `popularity` and `traits`, and count the rows per feature.

    Rows with the same ID are merged into one film. Rows with a null ID are counted but not indexed.
    """
    has_id = films["id"].is_valid().to_numpy()
    feature_lists = films["traits"].combine_chunks()
    ids, row_to_film = np.unique(
        films["id"].drop_null().to_numpy(), return_inverse=True
    )
    popularity = np.full(len(ids), -np.inf)
    np.maximum.at(popularity, row_to_film, films["popularity"].to_numpy()[has_id])
    order = np.argsort(-popularity, kind="stable")
    row_to_rank = np.full(len(films), -1)
    row_to_rank[has_id] = np.argsort(order)[row_to_film]
    postings = np.repeat(row_to_rank, feature_lists.value_lengths().to_numpy())
    features, feature_indices, row_counts = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    feature_indices, postings = _sorted_unique_pairs(
        feature_indices[postings >= 0], postings[postings >= 0]
    )
    counts = np.bincount(feature_indices, minlength=len(features))
    deltas = np.diff(postings, prepend=np.int32(0))
    return (
        BlockIndex(ids[order], popularity[order], features, counts, deltas),
        row_counts,
    )


class _FilteredBlock:
    """A block limited to the `selected` features, renumbered in that order. `total` sums the unfiltered weights."""

    def __init__(self, block: BlockIndex, selected: np.ndarray):
        films = np.cumsum(block.steps, dtype=np.int32)
        self.size = len(block.ids)
        self.total = np.bincount(
            films, np.repeat(_decode_weights(block.traits), block.counts), self.size
        )
        self.counts = block.counts[selected]
        self.starts = _start_offsets(self.counts)
        self.films = films[
            _concat_ranges(_start_offsets(block.counts)[selected], self.counts)
        ]
        _, self.traits = _sorted_unique_pairs(
            self.films, np.repeat(np.arange(len(selected), dtype=np.int32), self.counts)
        )
        self.lengths = np.bincount(self.films, minlength=self.size)
        self.firsts = _start_offsets(self.lengths)

    def films_of(self, feature: int) -> np.ndarray:
        return self.films[
            self.starts[feature] : self.starts[feature] + self.counts[feature]
        ].astype(np.intp)

    def traits_of(self, films: np.ndarray) -> np.ndarray:
        return self.traits.take(
            _concat_ranges(self.firsts[films], self.lengths[films])
        ).astype(np.intp)


class _ResidualFeatures:
    """The remaining weight of each film's leading features, in total (`weight`) and summed per slot (`sketch`)."""

    def __init__(self, side: _FilteredBlock, weights: np.ndarray):
        features = np.arange(len(weights))
        counts = side.counts[: len(weights)]
        # The most frequent features get dedicated slots because they would occupy a shared slot in most films.
        self._slots = np.minimum(
            features,
            _UNSHARED_SLOTS + (features - _UNSHARED_SLOTS) % (_SLOTS - _UNSHARED_SLOTS),
        )
        max_slot_weight = np.bincount(self._slots, weights).max(initial=0)
        self._weights = weights.astype(np.min_scalar_type(int(max_slot_weight)))
        films = side.films[: counts.sum()]
        posting_weights = self._weights.repeat(counts)
        self.weight = np.bincount(films, posting_weights, side.size)
        self.sketch = np.zeros((side.size, _SLOTS), self._weights.dtype)
        np.add.at(
            self.sketch.ravel(),
            films * _SLOTS + self._slots.repeat(counts),
            posting_weights,
        )

    def drop(self, feature: int, films: np.ndarray) -> None:
        self.weight[films] -= self._weights[feature]
        self.sketch[:, self._slots[feature]][films] -= self._weights[feature]


class BlockMatcher:
    """Updates a block's top-k `lists` in place with candidates from another block or from the same block."""

    def __init__(
        self,
        query_block: BlockIndex,
        candidate_block: BlockIndex,
        lists: Lists,
        length: int,
    ):
        features, query_indices, candidate_indices = np.intersect1d(
            query_block.traits,
            candidate_block.traits,
            assume_unique=True,
            return_indices=True,
        )
        pair_counts = query_block.counts[query_indices] * (
            candidate_block.counts[candidate_indices]
            - np.array_equal(query_block.ids, candidate_block.ids)
        )
        frequency_order = np.argsort(-pair_counts)[: np.count_nonzero(pair_counts)]
        self.own = _FilteredBlock(query_block, query_indices[frequency_order])
        self.other = _FilteredBlock(candidate_block, candidate_indices[frequency_order])
        self.common = np.count_nonzero(pair_counts > _MAX_RARE_FEATURE_PAIRS)
        self.weights = _decode_weights(features[frequency_order])
        self.kinds = (
            1 << (features[frequency_order] >> WEIGHT_BITS) % 2**KIND_BITS
        ).astype(np.int8)
        self.ids = query_block.ids
        self.partners = candidate_block
        self.length = length
        self.columns = [column.reshape(-1, length) for column in lists[1:]]
        self.bars = self.columns[0][:, -1]
        self.eligible = self._eligible()

    def meet_likely(self, orderings: int) -> None:
        """Score the cheap-to-find candidates. This raises the top-k thresholds, so `meet_others` can prune most pairs."""
        hub_pairs = _batch_pairs(self._by_hubs())
        popular_pairs = _batch_pairs(self._leaders())
        for films, candidates in chain(
            hub_pairs,
            self._by_rare_traits(),
            self._neighbours(orderings),
            popular_pairs,
        ):
            self._offer(films, candidates)

    def meet_others(self) -> None:
        """Score all remaining candidates that could reach a film's top-k threshold."""
        for films, candidates in _batch_pairs(self._by_common_traits()):
            self._offer(films, candidates)

    def _eligible(self) -> np.ndarray:
        """Flag the k + 1 most popular in each group of candidates that always tie; one may be the query film itself."""
        block = self.other
        has_features = self.other.lengths > 0
        feature_hashes = np.random.default_rng(0).integers(
            2**64, size=len(self.weights), dtype=np.uint64
        )
        fingerprints = block.total.astype(np.uint64)
        fingerprints[has_features] += np.add.reduceat(
            feature_hashes[block.traits], block.firsts[has_features]
        )
        order = np.argsort(fingerprints, kind="stable")
        eligible = np.empty(block.size, bool)
        eligible[order] = _positions_in_groups(fingerprints[order]) <= self.length
        return eligible

    def _needs(self, films: np.ndarray) -> np.ndarray:
        """Return the minimum shared weight / sqrt(candidate weight) needed to reach each film's threshold."""
        return (
            _MARGIN * np.maximum(self.bars[films], 0) * np.sqrt(self.own.total[films])
        )

    def _by_rare_traits(self) -> Iterator[Pairs]:
        """Yield all pairs that share a rare feature."""
        rare_features = np.arange(self.common, len(self.weights))
        features = np.repeat(rare_features, self.own.counts[rare_features])
        films = self.own.films[len(self.own.films) - len(features) :]
        counts = self.other.counts[features]
        order = np.argsort(films)
        for batch in _group_slices(np.cumsum(counts[order]) // _PAIR_BATCH_SIZE):
            idx = order[batch]
            yield np.repeat(films[idx], counts[idx]), self.other.films[
                _concat_ranges(self.other.starts[features[idx]], counts[idx])
            ]

    def _neighbours(self, orderings: int) -> Iterator[Pairs]:
        """Pair films whose top-k list is incomplete with the adjacent candidates in each weighted MinHash ordering."""
        rng = np.random.default_rng(0)

        def compute_minhash_keys(
            side: _FilteredBlock, films: np.ndarray, samples: np.ndarray
        ) -> np.ndarray:
            features = side.traits_of(films)
            starts = _start_offsets(side.lengths[films])
            return sum(
                np.minimum.reduceat(sample[features], starts) / 1e6**n
                for n, sample in enumerate(samples)
            )

        candidates = np.flatnonzero(self.eligible & (self.other.lengths > 0))
        for _ in range(orderings):
            if not len(
                films := np.flatnonzero((self.bars < 0) & (self.own.lengths > 0))
            ):
                return
            # The minimum exponential sample picks a feature in proportion to its weight, consistently across films.
            samples = (
                rng.exponential(size=(_SAMPLES_PER_KEY, len(self.weights)))
                / self.weights
            )
            order = np.argsort(
                candidate_keys := compute_minhash_keys(self.other, candidates, samples)
            )
            positions = np.searchsorted(
                candidate_keys[order], compute_minhash_keys(self.own, films, samples)
            )
            neighbours = np.clip(
                positions[:, None] + np.arange(-_REACH, _REACH + 1), 0, len(order) - 1
            )
            yield np.repeat(films, neighbours.shape[1]), candidates[
                order[neighbours.ravel()]
            ]

    def _rests(self) -> tuple[_ResidualFeatures, _ResidualFeatures, np.ndarray]:
        """Return both sides' frequent-feature residuals and the hubs, the candidates most dominated by such features."""
        query_residuals, candidate_residuals = (
            _ResidualFeatures(side, self.weights[: self.common])
            for side in (self.own, self.other)
        )
        weight_ratios = np.where(
            self.eligible,
            candidate_residuals.weight / np.maximum(self.other.total, 1),
            0,
        )
        return (
            query_residuals,
            candidate_residuals,
            np.argsort(-weight_ratios, kind="stable")[
                : np.count_nonzero(weight_ratios) // _FILMS_PER_HUB
            ],
        )

    def _by_hubs(self) -> Iterator[Pairs]:
        """Match hubs against all films at once rather than per feature, since they appear in many top-k lists."""
        query_residuals, candidate_residuals, hubs = self._rests()
        yield from self._by_sketch(
            np.flatnonzero(query_residuals.weight),
            hubs,
            query_residuals,
            candidate_residuals,
        )

    def _by_common_traits(self) -> Iterator[Pairs]:
        """Yield all non-hub pairs that share only frequent features and could reach the film's threshold.

        When the rarest feature two films share is processed, their entire overlap is still in both residuals.
        """
        query_residuals, candidate_residuals, hubs = self._rests()
        eligible_non_hub = self.eligible.copy()
        eligible_non_hub[hubs] = False
        for feature in reversed(range(self.common)):
            films = self.own.films_of(feature)
            candidates = self.other.films_of(feature)
            yield from self._by_sketch(
                films,
                candidates[eligible_non_hub[candidates]],
                query_residuals,
                candidate_residuals,
            )
            query_residuals.drop(feature, films)
            candidate_residuals.drop(feature, candidates)

    def _by_sketch(
        self,
        films: np.ndarray,
        candidates: np.ndarray,
        query_residuals: _ResidualFeatures,
        candidate_residuals: _ResidualFeatures,
    ) -> Iterator[Pairs]:
        """Yield the pairs whose residuals could reach the film's threshold.

        The overlap is bounded by the geometric mean of the two residual weights, which sets a minimum residual-to-total
        weight ratio for the candidate. It is also bounded by the film's weight in the slots the candidate occupies.
        """
        weight_ratios = (
            candidate_residuals.weight[candidates] / self.other.total[candidates]
        )
        min_overlaps = self._needs(films)
        min_ratios = min_overlaps**2 / query_residuals.weight[films]
        if not len(
            feasible := np.flatnonzero(min_ratios <= weight_ratios.max(initial=-1))
        ):
            return
        feasible = feasible[min_ratios[feasible].argsort()]
        order = (-weight_ratios).argsort()
        candidate_counts = (-weight_ratios[order]).searchsorted(
            -min_ratios[feasible], side="right"
        )
        films = films[feasible]
        min_overlaps = min_overlaps[feasible].astype(np.float32)
        candidates = candidates[order[: candidate_counts[0]]]
        occupancy = (candidate_residuals.sketch.take(candidates, axis=0) > 0).astype(
            np.float32
        )
        occupancy *= self.other.total[candidates, None].astype(np.float32) ** -0.5
        start = 0
        while start < len(films):
            num_candidates = int(candidate_counts[start])
            stop = start + min(
                max(_PAIR_BATCH_SIZE // num_candidates, 32),
                max(128, 2**14 // num_candidates),
            )
            upper_bounds = (
                query_residuals.sketch.take(films[start:stop], axis=0).astype(
                    np.float32
                )
                @ occupancy[:num_candidates].T
            )
            rows = (upper_bounds.max(axis=1) >= min_overlaps[start:stop]).nonzero()[0]
            batch_films = films[start + rows]
            upper_bounds = upper_bounds[rows]
            hits = np.flatnonzero(upper_bounds >= min_overlaps[start + rows, None])
            if len(hits) > _CROWD * (self.length + 1) * max(len(batch_films), 64):
                # These thresholds are far too low. Scoring the highest-bound candidates first prunes most of the rest.
                top_indices = np.argpartition(-upper_bounds, self.length, axis=1)[
                    :, : self.length + 1
                ]
                self._offer(
                    batch_films.repeat(self.length + 1), candidates[top_indices.ravel()]
                )
                np.put_along_axis(upper_bounds, top_indices, -1, axis=1)
                hits = np.flatnonzero(upper_bounds >= self._needs(batch_films)[:, None])
            yield batch_films[hits // num_candidates], candidates[hits % num_candidates]
            start = stop

    def _leaders(self) -> Iterator[Pairs]:
        """Yield the most popular films as a fallback for top-k entries not filled by a feature match."""
        films = np.flatnonzero(self.bars <= 0)
        for candidate in range(min(self.length + 1, self.other.size)):
            yield films, np.full(len(films), candidate)

    def _offer(self, films: np.ndarray, candidates: np.ndarray) -> None:
        """Score the pairs on all their features and merge the candidates into each film's top-k list."""
        is_valid = self.eligible[candidates] & (
            self.ids[films] != self.partners.ids[candidates]
        )
        films, candidates = _sorted_unique_pairs(films[is_valid], candidates[is_valid])
        shared_weights, kinds = self._shared(films, candidates)
        scores = shared_weights / np.sqrt(
            np.maximum(self.own.total[films] * self.other.total[candidates], 1)
        )
        idx = np.flatnonzero(scores >= self.bars[films])
        current_scores, _, current_ids, _ = self.columns
        is_duplicate = (
            current_ids[films[idx]] == self.partners.ids[candidates[idx], None]
        ) & (current_scores[films[idx]] >= 0)
        idx = idx[~is_duplicate.any(axis=1)]
        idx = idx[
            np.lexsort((-scores[idx], films[idx]))
        ]  # The sort is stable, so ties stay in popularity order.
        idx = idx[_positions_in_groups(films[idx]) < self.length]

        updated_films, rows = np.unique(films[idx], return_inverse=True)
        positions = self.length + _positions_in_groups(rows)
        merged = [
            np.pad(
                column[updated_films], ((0, 0), (0, self.length)), constant_values=-1
            )
            for column in self.columns
        ]
        new_entries = (
            scores[idx],
            self.partners.popularity[candidates[idx]],
            self.partners.ids[candidates[idx]],
            kinds[idx],
        )
        for column, values in zip(merged, new_entries):
            column[rows, positions] = values
        order = np.lexsort((merged[2], -merged[1], -merged[0]))[:, : self.length]
        for column, values in zip(self.columns, merged):
            column[updated_films] = np.take_along_axis(values, order, axis=1)

    def _shared(
        self, films: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared feature weight and kinds of sorted pairs, using bitmasks to process 64 films at a time."""
        weights = np.zeros(len(films))
        kinds = np.zeros(len(films), np.int8)
        bitmasks = np.zeros(len(self.weights), np.uint64)
        is_first = np.diff(films, prepend=-1) > 0
        group_ids = np.cumsum(is_first)
        bits = np.uint64(1) << (group_ids % 64).astype(np.uint64)
        lengths = self.other.lengths[candidates]
        for batch in _group_slices(
            group_ids // 64 + np.cumsum(lengths) // _FEATURE_BATCH_SIZE
        ):
            group_starts = (
                np.concatenate([[0], np.flatnonzero(is_first[batch][1:]) + 1])
                + batch.start
            )
            query_features = self.own.traits_of(films[group_starts])
            candidate_features = self.other.traits_of(candidates[batch])
            np.add.at(
                bitmasks,
                query_features,
                np.repeat(bits[group_starts], self.own.lengths[films[group_starts]]),
            )
            hits = (
                bitmasks.take(candidate_features) & bits[batch].repeat(lengths[batch])
                != 0
            ).nonzero()[0]
            pair_indices = np.arange(batch.start, batch.stop).repeat(lengths[batch])[
                hits
            ]
            shared_features = candidate_features[hits]
            np.add.at(weights, pair_indices, self.weights[shared_features])
            np.bitwise_or.at(kinds, pair_indices, self.kinds[shared_features])
            bitmasks[query_features] = 0
        return weights, kinds


def _arrays_with_dtypes(arrays: BlockIndex | Lists) -> Iterator[tuple[str, np.ndarray]]:
    return (
        (f"{name} {array.dtype.str}", array) for name, array in arrays._asdict().items()
    )


def _decode_weights(features: np.ndarray) -> np.ndarray:
    return (features & 2**WEIGHT_BITS - 1).astype(float)


def _batch_pairs(chunks: Iterable[Pairs]) -> Iterator[Pairs]:
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk[0])
        if 2 * size >= _PAIR_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*pending)))


def _sorted_unique_pairs(first: np.ndarray, second: np.ndarray) -> Pairs:
    """Sort and deduplicate the pairs."""
    keys = first.astype(np.int64) << 32 | second
    keys.sort()
    keys = np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths.cumsum() - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    shifts = (starts - _start_offsets(lengths)).repeat(lengths)
    return shifts + np.arange(len(shifts))


def _group_slices(keys: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)).tolist(), len(keys)]
        )
    )


def _positions_in_groups(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its group of equal keys. `keys` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)
