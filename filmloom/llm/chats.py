"""Convert chat logs into training texts.

A log that saves a conversation after every reply stores each prefix many times. These snapshots are detected with
rolling hashes of their turns, and only conversations that are not a prefix of a longer one are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from filmloom.llm.bloom import BlockedBloomFilter
from filmloom.operators.ordering import (
    add_preceding_aggregates,
    range_partition_and_sort,
)
from filmloom.workspace import ScratchSpace, materialize

TURNS_PER_PART = 1000

_PART_KEYS = ["conv_id", "part"]
_TURN_KEYS = ["conv_id", "turn", "digest"]
_HASH_COLUMNS = ("first_hash", "second_hash")
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `after_role`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def get_maximal_parts(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return conversations that are not a prefix of a longer one: `conv_id`, 0-based `part`, `turns` (`role`, `text`).

    Conversations are compared using 128-bit hashes of their roles and texts, ordered by `turn`. Among duplicates, the
    lowest id is kept. Conversations and texts may have any length; a conversation with more than `turns_per_part`
    turns is split across several rows. Only the texts of split conversations are shuffled more than once.

    A null role becomes `unknown`, a null text becomes empty, and a null `turn` sorts last. Rows with a null `conv_id`
    are dropped. Identical rows are deduplicated; distinct rows with the same `turn` are all kept, ordered by
    hash. Other columns are ignored, and empty input produces empty output.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_LONG)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.withColumn("digest", _digest(col("role"), col("text")))
    with ScratchSpace() as scratch:
        partitioned = range_partition_and_sort(
            scratch.store(turns.select(*_TURN_KEYS).distinct()),
            _TURN_KEYS[1:],
            ["conv_id"],
        )
        running_counts = add_preceding_aggregates(
            partitioned, ["conv_id"], place=(F.sum, lit(1))
        )
        indexed_turns = scratch.store(running_counts.fillna({"place": 0})).withColumn(
            "part", _part_index(turns_per_part)
        )
        maximal_keys = materialize(_drop_duplicates_and_prefixes(indexed_turns))
        overflow_turns = materialize(
            indexed_turns.filter("part > 0").select(*_TURN_KEYS, "part")
        )

    candidate_turns = BlockedBloomFilter(maximal_keys.select("conv_id")).screen(
        turns, "conv_id"
    )
    multi_part, single_part = BlockedBloomFilter(
        overflow_turns.select("conv_id")
    ).split(candidate_turns, "conv_id")
    part_turns = (
        multi_part.distinct()
        .join(overflow_turns, _TURN_KEYS, "left")
        .unionByName(single_part, allowMissingColumns=True)
    )
    sorted_turns = _sort_turns(collect_set(struct("turn", "role", "text")))
    return (
        part_turns.fillna({"part": 0})
        .groupBy(*_PART_KEYS)
        .agg(sorted_turns.alias("turns"))
        .join(maximal_keys, _PART_KEYS)
    )


def get_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Explode the output of `get_maximal_parts` to one row per turn: `conv_id`, 0-based `place`, `role` and `text`."""
    exploded = get_maximal_parts(turns).select(
        *_PART_KEYS, posexplode("turns").alias("step", "turn")
    )
    return exploded.select(
        "conv_id", (col("part") * TURNS_PER_PART + col("step")).alias("place"), "turn.*"
    )


def render_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render `get_maximal_parts` output as `conv_id`, `part`, `n_turns`, `text` and `trained_spans`, without a shuffle.

    Concatenating the texts in `part` order gives the full conversation. `trained_spans` holds the character offsets
    (`start`, `stop`) of the trained role's messages, including the closing delimiter. Texts are not escaped, even if
    they contain the template's delimiters.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.opening), turn["role"], lit(template.after_role))
        return concat(header, turn["text"], lit(template.closing))

    def append_end_offset(acc: Column, turn: Column) -> Column:
        return array_append(
            acc, zeroifnull(try_element_at(acc, lit(-1))) + length(render_turn(turn))
        )

    def get_trained_span(turn: Column, stop: Column) -> Column:
        start = stop - length(turn["text"]) - len(template.closing)
        return when(
            turn["role"] == template.trained_role,
            struct(start.alias("start"), stop.alias("stop")),
        )

    end_offsets = aggregate("turns", array().cast("array<bigint>"), append_end_offset)
    return parts.select(
        *_PART_KEYS,
        size("turns").cast("bigint").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        array_compact(zip_with("turns", end_offsets, get_trained_span)).alias(
            "trained_spans"
        ),
    )


def render_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply `render_parts` to rows from `get_maximal_conversations`, which may have been filtered or edited."""
    sorted_turns = sort_array(collect_list(struct("place", "role", "text"))).alias(
        "turns"
    )
    return render_parts(
        turns.groupBy("conv_id", _part_index(turns_per_part).alias("part")).agg(
            sorted_turns
        ),
        template,
    )


def _drop_duplicates_and_prefixes(indexed_turns: DataFrame) -> DataFrame:
    """Deduplicate conversations by hash, keeping the lowest id, drop proper prefixes, and return the part keys."""
    # A prefix hash is the XOR of its turn hashes, each of which includes the turn's position.
    turn_hashes = {
        name: xxhash64(lit(name), "place", "digest") for name in _HASH_COLUMNS
    }
    rolling_hashes = add_preceding_aggregates(
        indexed_turns,
        ["conv_id"],
        **{name: (bit_xor, expr) for name, expr in turn_hashes.items()},
    )
    prefix_hashes = rolling_hashes.filter("place > 0").select(*_HASH_COLUMNS).distinct()
    last_part = F.max("part").alias("part")
    conv_hashes = indexed_turns.groupBy("conv_id").agg(
        last_part, *(bit_xor(expr).alias(name) for name, expr in turn_hashes.items())
    )
    deduplicated = conv_hashes.groupBy(*_HASH_COLUMNS).agg(
        last_part, F.min("conv_id").alias("conv_id")
    )
    parts = explode(sequence(lit(0), "part")).alias("part")
    return deduplicated.join(prefix_hashes, list(_HASH_COLUMNS), "anti").select(
        "conv_id", parts
    )


def _sort_turns(turns: Column) -> Column:
    """Sort an array of turns by turn number and digest, keeping only their roles and texts."""

    def add_sort_key(turn: Column) -> Column:
        digest = _digest(turn["role"], turn["text"])
        return struct(
            turn["turn"].alias("turn"),
            digest.alias("digest"),
            turn.dropFields("turn").alias("said"),
        )

    return sort_array(transform(turns, add_sort_key))["said"]


def _digest(role: Column, text: Column) -> Column:
    return unhex(md5(concat_ws(":", length(role), role, text)))


def _part_index(turns_per_part: int) -> Column:
    if turns_per_part < 1:
        raise ValueError(f"A part needs at least one turn, not {turns_per_part}")
    return floor(col("place") / turns_per_part)
