"""Cross-document passage deduplication using suffix automata built from reference shards."""

from collections.abc import Iterable, Iterator
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, length, size, when

from filmloom.functions.columns import unique_column_name
from filmloom.llm import passages
from filmloom.llm.batches import hashed_words
from filmloom.llm.passages import Excerpt, MatchResult, WindowConfig

_WORD_BYTES = 8
_MAX_BROADCAST_BUCKETS = 2000

# Per state: its transitions, suffix link, maximum length, and the lowest id of a document that reaches it.
Automaton = tuple[list[dict[int, int]], list[int], list[int], list[int]]


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 50_000,
    broadcast_words: int = 100_000,
) -> DataFrame:
    """Remove from `text` every span of at least `min_words` words that also occurs under a lower `doc_id`.

    Candidate source passages (see `passages`) form the reference set. The most heavily probed ones form a shard of at
    most `broadcast_words`, whose automaton is broadcast to avoid shuffling widely duplicated text. The remaining
    references grow with the corpus, so they are split into shards of about `shard_words`, co-partitioned with their
    probes. Probes are streamed through their automaton to compute matching statistics. Matches are computed on the
    original input, not on the text left after removal, and words are compared by 64-bit hashes.

    Adds or replaces `removed_spans`, the maximal spans as zero-based word offsets (`start`, `stop`); all rows and
    other columns are preserved. Each span is removed along with its trailing whitespace. Null, empty and short texts
    are unchanged, as are rows with a null id, and text length is unlimited. Rows with the same id never match each
    other, whether or not they are duplicates. Empty input produces empty output.
    """
    windows = WindowConfig(min_words, np.uint64, hashed_words)
    compare = partial(
        _compare,
        windows=windows,
        shard_words=shard_words,
        broadcast_words=broadcast_words,
    )
    annotated_df = passages.with_spans(
        documents,
        passages.find_repeated_spans(documents, windows, compare),
        "removed_spans",
    )
    text = col("text").cast("string")
    temp_column = unique_column_name(annotated_df, "shortened")
    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a downstream filter.
    remove_spans_udf = arrow_udf(_remove_spans, "string").asNondeterministic()
    deduplicated_text = remove_spans_udf(
        when(size("removed_spans") > 0, text), "removed_spans"
    )
    return (
        annotated_df.withColumn(temp_column, deduplicated_text)
        .withColumn("text", coalesce(temp_column, text))
        .drop(temp_column)
    )


def build_automaton(references: Iterable[Excerpt]) -> Automaton:
    """Build a generalized suffix automaton that accepts every contiguous word sequence in the references."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths, min_doc_ids = [-1], [0], [0]

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state reached from `state` on `word`, cloning it if it also represents longer sequences."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        min_doc_ids.append(min_doc_ids[target])
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for reference in sorted(references, key=attrgetter("doc_id")):
        last = 0
        for word in _words(reference):
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            min_doc_ids.append(reference.doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, lengths, min_doc_ids


def match_earlier_windows(
    automaton: Automaton, probe: Excerpt, width: int
) -> np.ndarray:
    """Return a mask of the probe's windows of `width` words that occur in a reference with a lower document id."""
    transitions, links, lengths, min_doc_ids = automaton
    is_duplicate = []
    state = match_length = 0
    for word in _words(probe):
        while state and word not in transitions[state]:
            state = links[state]
            match_length = lengths[state]
        if word in transitions[state]:
            state = transitions[state][word]
            # Cap the match length at one window, since a longer match may first occur in a later document.
            if match_length < width:
                match_length += 1
            elif lengths[links[state]] == width:
                state = links[state]
        is_duplicate.append(match_length == width and min_doc_ids[state] < probe.doc_id)
    return np.array(is_duplicate[width - 1 :], bool)


def _compare(
    excerpts: DataFrame, windows: WindowConfig, shard_words: int, broadcast_words: int
) -> DataFrame:
    is_broadcast = col("home").isin(
        _select_broadcast_buckets(excerpts, broadcast_words)
    )
    references = excerpts.filter(is_broadcast & ~col("is_probe")).toArrow().to_batches()
    automaton = excerpts.sparkSession.sparkContext.broadcast(
        build_automaton(passages.iter_excerpts(references))
    )
    broadcast_matches = excerpts.filter(is_broadcast & col("is_probe")).mapInArrow(
        partial(_match_broadcast, automaton=automaton, windows=windows),
        passages.FINDINGS_SCHEMA,
    )
    shard_matches = passages.partition_by_bucket(
        excerpts.filter(~is_broadcast)
    ).mapInArrow(
        partial(_match_shards, windows=windows, shard_words=shard_words),
        passages.FINDINGS_SCHEMA,
    )
    return broadcast_matches.union(shard_matches)


def _select_broadcast_buckets(excerpts: DataFrame, word_budget: int) -> list[int]:
    """Greedily select buckets by probe-to-reference size ratio, up to `word_budget` reference words in total."""
    word_count = length("content") / _WORD_BYTES
    bucket_stats = excerpts.groupBy("home").agg(
        F.sum(when(col("is_probe"), word_count)).alias("demand"),
        F.sum(when(~col("is_probe"), word_count)).alias("size"),
    )
    selected = []
    for bucket in (
        bucket_stats.dropna()
        .orderBy(desc(col("demand") / col("size")), "home")
        .take(_MAX_BROADCAST_BUCKETS)
    ):
        if bucket["size"] <= word_budget:
            word_budget -= bucket["size"]
            selected.append(bucket["home"])
    return selected


def _match_broadcast(
    batches: Iterable[pa.RecordBatch], automaton: Broadcast, windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    probes = passages.iter_excerpts(batches)
    results = (
        MatchResult(
            probe, match_earlier_windows(automaton.value, probe, windows.length)
        )
        for probe in probes
    )
    return passages.build_findings(results, windows)


def _match_shards(
    batches: Iterable[pa.RecordBatch], windows: WindowConfig, shard_words: int
) -> Iterator[pa.RecordBatch]:
    for shard in passages.iter_shards(batches, shard_words * _WORD_BYTES):
        probes = [excerpt for excerpt in shard if excerpt.is_probe]
        probed_buckets = {probe.home for probe in probes}
        automaton = build_automaton(
            excerpt
            for excerpt in shard
            if excerpt.home in probed_buckets and not excerpt.is_probe
        )
        results = (
            MatchResult(probe, match_earlier_windows(automaton, probe, windows.length))
            for probe in probes
        )
        yield from passages.build_findings(results, windows)


def _words(excerpt: Excerpt) -> list[int]:
    return np.frombuffer(excerpt.content, np.int64).tolist()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.large_binary()).to_pylist(), spans)
    return pa.array(
        [
            text and _remove_word_spans(text, text_spans.as_py())
            for text, text_spans in pairs
        ],
        pa.string(),
    )


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[span[key]] for span in spans for key in ("start", "stop")),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
