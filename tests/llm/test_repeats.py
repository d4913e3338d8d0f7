"""Both ways of removing repeated text, against a search of all windows."""

import io
import random
from collections import Counter
from collections.abc import Callable, Sequence
from hashlib import sha256
from os.path import commonprefix
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from filmloom.llm import passages, queries
from filmloom.llm.passages import Excerpt
from filmloom.llm.suffix_array import build_suffix_index, remove_repeated_bytes
from filmloom.llm.suffix_automaton import (
    build_automaton,
    match_earlier_windows,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    replace_random_words,
    make_df,
    generate_text,
    words,
)


def compute_removal_masks(
    rows: list[tuple], symbols_of: Callable, width: int, within: bool
) -> list[np.ndarray]:
    """Each row's symbols in a window that is also in an earlier document, or, `within`, earlier in its own."""

    def windows(doc_id: int | None, symbols: Sequence) -> list[tuple]:
        starts = range(len(symbols) - width + 1) if doc_id is not None else ()
        return [
            (start, symbols[start : start + width], (doc_id, start * within))
            for start in starts
        ]

    texts = [(doc_id, symbols_of(text)) for doc_id, text in rows]
    first: dict = {}
    for text in texts:
        for _, window, position in windows(*text):
            first[window] = min(position, first.get(window, position))
    marks = [np.zeros(len(symbols), bool) for _, symbols in texts]
    for text, removed in zip(texts, marks):
        for start, window, position in windows(*text):
            if first[window] < position:
                removed[start : start + width] = True
    return marks


def word_tuple(text: str | None) -> tuple[str, ...]:
    return tuple(words(text))


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def mask_to_spans(marks: np.ndarray) -> tuple[tuple[int, int], ...]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks, [0]]))).tolist()
    return tuple(zip(edges[::2], edges[1::2]))


def build_corpus() -> list[tuple]:
    chance = random.Random(7)
    base = generate_text(chance, 300, "fr")
    shared = generate_text(chance, 70)
    long_text = generate_text(chance, 40_000, "de")
    texts = (
        [base] * 12
        + [replace_random_words(chance, base, 3) for _ in range(12)]
        + [base.replace(" ", "\n \t")]
    )
    texts += [
        f"{generate_text(chance, 30)} {shared} {generate_text(chance, 30)}"
        for _ in range(40)
    ]
    texts += [" ".join(shared.split()[:length]) for length in (49, 50, 51)] + [
        shared[:99],
        shared[:100],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 500,
        "é" * 120,
        "la " * 200,
        "la " * 60,
        long_text,
        replace_random_words(chance, long_text, 50),
    ]
    texts += [replace_random_words(chance, text, 1) for text in texts[12:24]]
    chance.shuffle(texts)
    rows = list(enumerate(texts, -3))
    twin = generate_text(chance, 90)
    return [*rows, *rows[:5], (None, base), (2**62, twin), (2**62, "moved " + twin)]


def build_dense_corpus() -> list[tuple]:
    """Texts of two words, in which short windows repeat in every possible way."""
    chance = random.Random(8)
    return [
        (n, " ".join(chance.choices("aé", k=chance.randint(0, 60)))) for n in range(80)
    ]


def test_repeated_passages(spark, tmp_path):
    rows = build_corpus()
    expected = Counter()
    for (doc_id, text), marks in zip(
        rows, compute_removal_masks(rows, word_tuple, 50, within=False)
    ):
        kept = " ".join(word for word, gone in zip(words(text), marks) if not gone)
        expected[
            doc_id, len(marks), marks.sum(), sha256(kept.encode()).hexdigest()
        ] += 1
    result = queries.repeated_passages(
        spark, data_dir(tmp_path, documents=make_df(spark, rows))
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_repeated_bytes(spark, tmp_path):
    rows = build_corpus()
    expected = Counter()
    for (doc_id, text), marks in zip(
        rows, compute_removal_masks(rows, utf8, 100, within=True)
    ):
        kept = np.frombuffer(utf8(text), np.uint8)[~marks]
        expected[
            doc_id,
            len(marks),
            marks.sum(),
            len(mask_to_spans(marks)),
            sha256(kept).hexdigest(),
        ] += 1
    result = queries.repeated_bytes(
        spark, data_dir(tmp_path, documents=make_df(spark, rows))
    )
    assert Counter(map(tuple, result.collect())) == expected


def assert_spans(result, rows: list[tuple], marks: list[np.ndarray]) -> None:
    found = result.select(
        "doc_id", "removed_spans", "_spans", "`a.b`", "shortened"
    ).collect()
    assert {row[2:] for row in found} == {("mine",) * 3}
    assert {(row.doc_id, tuple(map(tuple, row.removed_spans))) for row in found} == {
        (doc_id, mask_to_spans(removed)) for (doc_id, _), removed in zip(rows, marks)
    }


def test_passages_in_many_small_shards_and_a_small_broadcast(spark, as_if_large):
    rows = build_dense_corpus()
    with mock.patch.multiple(passages, _WINDOWS_AT_ONCE=37, _SYMBOLS_PER_HOME=20):
        result = remove_repeated_passages(
            make_df(spark, rows, clashing=True), 11, shard_words=40, broadcast_words=60
        )
    assert_spans(
        result, rows, compute_removal_masks(rows, word_tuple, 11, within=False)
    )


def test_bytes_in_many_small_shards(spark, as_if_large):
    rows = build_dense_corpus()
    with mock.patch.multiple(passages, _WINDOWS_AT_ONCE=37, _SYMBOLS_PER_HOME=50):
        result = remove_repeated_bytes(
            make_df(spark, rows * 3, clashing=True), 26, shard_bytes=400
        )
    assert_spans(result, rows, compute_removal_masks(rows, utf8, 26, within=True))


def test_no_documents_lose_no_bytes(spark):
    assert remove_repeated_bytes(make_df(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=7, max_size=7), min_size=1, max_size=6
    ),
    st.integers(1, 8),
)
def test_the_column_wise_index_is_the_sorted_list_of_suffixes(strings, limit):
    ranks, shared = build_suffix_index(np.array(strings, np.uint8), limit, io.BytesIO)
    suffixes = sorted(
        (string[start:], row, start)
        for row, string in enumerate(strings)
        for start in range(8)
    )
    assert all(
        ranks[row, start] == rank
        for rank, (suffix, row, start) in enumerate(suffixes)
        if suffix
    )
    neighbours = zip(suffixes, suffixes[1:])
    assert shared.tolist() == [
        0,
        *(min(limit, len(commonprefix([a[0], b[0]]))) for a, b in neighbours),
    ]


SEQUENCE_STRATEGY = st.tuples(
    st.integers(0, 4), st.lists(st.integers(0, 2), max_size=25)
)


@settings(deadline=None, max_examples=300)
@given(st.lists(SEQUENCE_STRATEGY, max_size=5), SEQUENCE_STRATEGY, st.integers(1, 5))
def test_the_automaton_finds_exactly_the_windows_of_earlier_references(
    references, probe, width
):
    def excerpt(doc_id: int, symbols: list[int]) -> Excerpt:
        return Excerpt(0, False, doc_id, 0, 0, np.array(symbols, np.int64).tobytes())

    doc_id, symbols = probe
    found = match_earlier_windows(
        build_automaton(excerpt(*reference) for reference in references),
        excerpt(*probe),
        width,
    )
    windows = [
        bytes(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    assert found.tolist() == [
        any(n < doc_id and window in bytes(held) for n, held in references)
        for window in windows
    ]
