"""Detect benchmark contamination, including copies with changed numbers, names or units, using only built-in functions.

Documents and benchmark items are tokenised. A token's *template* is a typed placeholder if the token is a number, name
or unit (a *slot*), and the lowercased token otherwise. Sliding windows of templates are joined on their hashes, as are
windows of plain tokens, because changes in casing defeat name detection. A match counts only if slot values map
consistently between the item and the document. Each token is hashed to 64 bits once, so windows and slot values are
compared as integers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from filmloom.functions.columns import unique_column_name
from filmloom.llm.bloom import BlockedBloomFilter
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.parallelism import repartition_small_table
from filmloom.workspace import ScratchSpace, materialize

# Slot placeholders, used in place of a token's hash.
NUMBER, NAME, UNIT = 1, 2, 3

_TOKEN = r"[a-zA-Z\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"

# Numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of money, length, mass, volume, time, speed and proportion.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml milliliter milliliters liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph % percent degree degrees
""".split()
# Common sentence-initial words that are not treated as names when capitalised.
SENTENCE_OPENERS = """
    after an and as at before but by each every find for from given he her his how if in is it its of on she so
    that the their then there these they this to we what when where which while who why with you
""".split()

_MATCH_COLUMNS = ("item_id", "matched_tokens", "coverage", "reparameterised", "n_items")


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.8,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Add a `contaminated` flag by matching each row's full `text` against benchmark items (`item_id`, `text`).

    Matching windows of `window_size` tokens with the same relative offset between the two texts form an alignment. An
    alignment is consistent if each side's count of distinct slot values is at least `min_consistency` times the count
    of distinct value pairs. A document matches an item if consistent alignments cover at least `min_tokens` of the
    item's tokens, or a `min_coverage` fraction of them. `n_items` counts the matched items. `item_id`,
    `matched_tokens`, `coverage` and `reparameterised` describe the item with the highest coverage, with ties broken by
    lowest id. These columns are null for clean documents.

    All windows count towards coverage, regardless of how many slots they contain. However, an alignment requires at
    least one non-slot token or one verbatim window; otherwise any two sequences of numbers would match.

    Items shorter than a window must match in full, and items under `min_item_tokens` tokens are skipped as too short
    to be evidence. Null and empty texts are clean, and text length is unlimited. Null ids are treated as regular ids,
    and duplicate rows get the same result. All rows and columns are preserved, except that columns with the same name
    as an output column are overwritten. An empty benchmark flags nothing, and empty input produces empty output.
    """
    document_key = struct("doc_id", F.hash("text").alias("variant"))
    with ScratchSpace() as scratch:
        item_windows = scratch.store(
            _build_benchmark_windows(benchmark, window_size, min_item_tokens)
        )
        widths = sorted(
            {
                window_size,
                *(
                    width
                    for (width,) in item_windows.select("width").distinct().collect()
                ),
            }
        )
        tokenised = _tokenise(
            repartition_small_table(documents).select(
                document_key.alias("document"), "text"
            )
        )
        keys = [
            _window_hash(column, width)
            for column in ("words", "templates")
            for width in widths
        ]
        windows = _explode_window_starts(tokenised, lit(widths[0])).withColumn(
            "key", explode(array(*keys))
        )
        candidates = BlockedBloomFilter(
            item_windows.select("key"), bits_per_key=32
        ).screen(windows, "key")
        values = F.slice("words", col("start") + 1, window_size).alias("values")
        candidates = scratch.store(
            candidates.select("document", "key", col("start").alias("place"), values)
        )
        required_tokens = greatest(
            least(lit(min_tokens), floor(min_coverage * col("length"))), lit(1)
        )
        item_coverage = _covered(
            _match_windows(candidates, item_windows, required_tokens, scratch),
            min_consistency,
        )
        matches = item_coverage.filter(
            (col("matched_tokens") >= min_tokens) | (col("coverage") >= min_coverage)
        )
        best_match = min_by(
            struct(*_MATCH_COLUMNS[:-1]), struct(-col("coverage"), "item")
        )
        results = materialize(
            matches.groupBy("document").agg(
                best_match.withField("n_items", count("*")).alias("verdict")
            )
        )

    key_col = unique_column_name(documents, "_document")
    result_col = unique_column_name(documents, "_verdict")
    # Few documents are contaminated, so prefilter with a Bloom filter to avoid shuffling the rest.
    candidate_docs, clean_docs = BlockedBloomFilter(
        results.select("document.doc_id")
    ).split(documents, "doc_id")
    annotated = candidate_docs.withColumn(key_col, document_key).join(
        results.toDF(key_col, result_col), key_col, "left"
    )
    all_docs = annotated.unionByName(clean_docs, allowMissingColumns=True)
    match_columns = {name: col(result_col)[name] for name in _MATCH_COLUMNS}
    return all_docs.withColumns(
        {"contaminated": isnotnull(result_col), **match_columns}
    ).drop(key_col, result_col)


def _tokenise(df: DataFrame) -> DataFrame:
    """Replace `text` with its `tokens`, the hashes of the lowercased tokens (`words`) and their `templates`."""
    # Exploding a single-element array stops Spark from inlining the expensive regex into every use of the tokens.
    return (
        df.withColumn(
            "tokens", explode(array(regexp_extract_all("text", lit(_TOKEN), 0)))
        )
        .withColumn("words", transform("tokens", lambda token: xxhash64(lower(token))))
        .withColumn("templates", zip_with("tokens", "words", _to_template_token))
        .drop("text")
    )


def _to_template_token(token: Column, word: Column) -> Column:
    def is_in(vocabulary: list[str]) -> Column:
        return word.isin([xxhash64(lit(entry)) for entry in vocabulary])

    starts_with_digit = (token >= "0") & (token < chr(ord("9") + 1))
    has_uppercase = xxhash64(token) != word
    return (
        when(starts_with_digit | is_in(NUMBER_WORDS), NUMBER)
        .when(is_in(UNITS), UNIT)
        .when(
            has_uppercase & token.rlike(_CAPITALISED) & ~is_in(SENTENCE_OPENERS), NAME
        )
        .otherwise(word)
    )


def _explode_window_starts(df: DataFrame, width: Column) -> DataFrame:
    last_start = size("tokens") - width
    return df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    ).drop("tokens")


def _window_hash(column: str, width: int) -> Column:
    """Hash up to `width` tokens of the array `column`, beginning at `start`."""
    return xxhash64(*(get(column, col("start") + offset) for offset in range(width)))


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Return each item's windows with their join `key` and `slots`. `bare` flags templates that contain only slots."""
    items = _tokenise(
        benchmark.select(
            struct("item_id", F.hash("text")).alias("item"), "text"
        ).distinct()
    )
    items = items.withColumn("length", size("words")).filter(
        col("length") >= min_item_tokens
    )
    items = items.withColumn("width", least("length", lit(window_size)))
    start = col("start")
    offsets = sequence(lit(0), col("width") - 1)
    slot_offsets = F.filter(
        offsets,
        lambda offset: get("templates", start + offset).isin(NUMBER, NAME, UNIT),
    )
    slot_values = transform(slot_offsets, lambda offset: get("words", start + offset))
    verbatim_key = _window_hash("words", window_size)
    keys = array_distinct(array(verbatim_key, _window_hash("templates", window_size)))
    return (
        _explode_window_starts(items, col("width"))
        .withColumn(
            "slots", arrays_zip(slot_offsets.alias("step"), slot_values.alias("value"))
        )
        .withColumn("key", explode(keys))
        .withColumn(
            "bare", (size("slots") == col("width")) & (col("key") != verbatim_key)
        )
        .drop("words", "templates")
    )


def _match_windows(
    windows: DataFrame,
    item_windows: DataFrame,
    required_tokens: Column,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join document windows to matching item windows, for pairs whose coverage could reach `required_tokens`.

    A slot-only window matches any sequence of numbers or names, so it is only looked up at positions implied by an
    existing alignment.
    """
    slot_only = item_windows.filter("bare")
    hits = _find_anchor_matches(
        windows, item_windows.filter("NOT bare"), slot_only, required_tokens, scratch
    )
    if slot_only.isEmpty():
        return hits
    hits = scratch.store(hits)
    alignments = hits.select(
        "document", "item", (col("place") - col("start")).alias("shift")
    ).distinct()
    candidates = salted_lookup_join(
        alignments, slot_only, ["item"], spread_by="document"
    )
    candidates = candidates.withColumn("place", col("start") + col("shift")).drop(
        "shift"
    )
    return hits.unionByName(candidates.join(windows, ["document", "key", "place"]))


def _find_anchor_matches(
    windows: DataFrame,
    item_windows: DataFrame,
    slot_only: DataFrame,
    required_tokens: Column,
    scratch: ScratchSpace,
) -> DataFrame:
    """Match windows that can anchor an alignment, where they and the `slot_only` windows could cover enough tokens.

    A common phrase such as "which of the following is an example of" would produce a cross product of all documents
    and items that contain it. Common windows are therefore only looked up for pairs already matched on another window.
    """
    key_counts = (
        item_windows.groupBy("key")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    if key_counts.isEmpty():
        return salted_lookup_join(windows, item_windows, ["key"], spread_by="document")
    # Slot-only windows don't generate candidate pairs either, so they rank as most frequent and use up the token budget first.
    window_counts = salted_lookup_join(
        item_windows, key_counts, ["key"], spread_by="item"
    ).unionByName(slot_only.withColumn("holders", lit(2**63 - 1)))
    common_windows = scratch.store(
        _find_common_windows(window_counts, required_tokens).filter("NOT bare")
    )
    selective_windows = item_windows.join(common_windows, ["item", "key"], "anti")
    hits = scratch.store(
        salted_lookup_join(windows, selective_windows, ["key"], spread_by="document")
    )
    candidates = salted_lookup_join(
        hits.select("document", "item").distinct(),
        common_windows,
        ["item"],
        spread_by="document",
    )
    return hits.unionByName(candidates.join(windows, ["document", "key"]))


def _find_common_windows(
    window_counts: DataFrame, required_tokens: Column
) -> DataFrame:
    """Return each item's most frequent windows (by `holders`), keeping their total coverage below `required_tokens`."""
    token_index = explode(sequence("start", col("start") + col("width") - 1)).alias(
        "token"
    )
    sorted_counts = sort_array(collect_list("holders"), asc=False)
    thresholds = (
        window_counts.select("item", "length", "holders", token_index)
        .groupBy("item", "length", "token")
        .agg(F.max("holders").alias("holders"))
        .groupBy("item", "length")
        .agg(
            zeroifnull(
                try_element_at(sorted_counts, required_tokens.cast("int"))
            ).alias("bar")
        )
    )
    return (
        window_counts.join(thresholds, ["item", "length"])
        .filter("holders > bar")
        .drop("holders", "bar")
    )


def _covered(hits: DataFrame, min_consistency: float) -> DataFrame:
    """Compute the item's token coverage from consistent alignments for each document-item pair."""
    slot_pairs = transform(
        "slots",
        lambda slot: struct(
            slot["value"].alias("old"), get("values", slot["step"]).alias("new")
        ),
    )
    shift = (col("place") - col("start")).alias("shift")
    alignments = hits.groupBy("document", "item", "length", "width", shift).agg(
        collect_set("start").alias("starts"),
        array_distinct(flatten(collect_set(slot_pairs))).alias("pairings"),
    )
    distinct_count = least(
        *(size(array_distinct(f"pairings.{side}")) for side in ("old", "new"))
    )
    token_indices = flatten(
        transform("starts", lambda start: sequence(start, start + col("width") - 1))
    )
    return (
        alignments.filter(distinct_count >= min_consistency * size("pairings"))
        .withColumn(
            "changed", exists("pairings", lambda pair: pair["old"] != pair["new"])
        )
        .withColumn("token", explode(array_distinct(token_indices)))
        .groupBy("document", "item", "length")
        .agg(
            size(collect_set("token")).alias("matched_tokens"),
            F.max("changed").alias("reparameterised"),
        )
        .withColumns(
            {
                "item_id": col("item.item_id"),
                "coverage": col("matched_tokens") / col("length"),
            }
        )
    )
