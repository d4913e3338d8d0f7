"""Mix data sources to target weights by entropy balancing, using only built-in functions.

Sampling rates must meet each source's target word count and preserve the share of each *stratum*, such as a language.
The feasible rates with minimum relative entropy to uniform sampling are exponentially tilted: `exp(source multiplier +
stratum multiplier)`, capped at the copy limit. The multipliers minimise a convex dual, solved with Newton's method.
Given the stratum multipliers, each source multiplier can be computed exactly from that source's rows. Each iteration
therefore needs one aggregation for the gradient and the Schur complement of the Hessian, and the sources are never
collected onto a single node, regardless of their number.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from filmloom.functions.columns import quoted, unique_column_name
from filmloom.llm.batches import WORD
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.ordering import (
    add_preceding_aggregates,
    add_row_numbers,
    range_partition_and_sort,
)
from filmloom.operators.parallelism import repartition_small_table
from filmloom.workspace import ScratchSpace, materialize

# Only this many of the largest strata are balanced individually; the rest are pooled into one.
_MAX_STRATA = 255
# L2 penalty on the stratum multipliers. Relaxes the stratum shares when the source targets make them infeasible.
_RIDGE = 2e-3
_TOLERANCE = 1e-6
_ROUNDING_EPSILON = 1e-9


class _Dual(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to the sources, sorted by code point with nulls last."""
    sources = add_row_numbers(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = get(
        lit([float(weight) for weight in pattern]),
        ((col("place") - 1) % len(pattern)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    stratum: str | None = None,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    A budget of `scale` times the corpus word count is allocated to sources in proportion to their `weight` in
    `weights`. Each target is capped at `max_copies` times the source's size, and the excess is redistributed to the
    other sources. If `stratum` names a column, each of its values keeps its share of the words as far as the targets
    allow. Rates are rounded to integer copy counts by Pareto sampling, which brings each source within half a document
    of its target. The result is deterministic.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `rate`, `copies`, `taken` (the
    sampled word count) and `variant` (a hash of the text). Null is a valid source or stratum. Sources without a
    positive weight are not sampled, and the highest weight is used if a source has several. Null texts have size 0,
    and text length is unlimited. The plan includes every row, even duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty output.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs a scale of at least 0, and must allow a copy of each document"
        )
    stratum_value = col(quoted(stratum)) if stratum else lit(None)
    text = coalesce("text", lit(""))
    document_sizes = repartition_small_table(documents).select(
        "doc_id",
        "source",
        _key(col("source")).alias("source_key"),
        _key(stratum_value).alias("stratum_key"),
        regexp_count(text, lit(WORD)).cast("bigint").alias("size"),
        F.hash(text).alias("variant"),
    )
    with ScratchSpace() as scratch:
        sizes = scratch.store(document_sizes)
        cells = scratch.store(
            sizes.groupBy("source_key", "stratum_key").agg(
                F.sum("size").alias("cell_size")
            )
        )
        weights = weights.groupBy(_key(col("source")).alias("source_key")).agg(
            F.max("weight").alias("weight")
        )
        sources = cells.groupBy("source_key").agg(
            F.sum("cell_size").alias("source_size")
        )
        sources = sources.join(weights, "source_key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        cells = scratch.store(
            cells.join(
                _compute_source_targets(scratch.store(sources), scale, max_copies),
                "source_key",
            )
        )
        return materialize(
            _round_to_copies(sizes, scratch.store(_balance_rates(cells, max_copies)))
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate rows according to a `plan_mix` plan, adding or overwriting a 1-based `copy` column.

    Rows with the same id, source and text are deduplicated, and their planned copy counts are summed.
    """
    key_col = unique_column_name(documents, "_key")
    copies_col = unique_column_name(documents, "_copies")
    copy_counts = plan.groupBy(_document_key(col("variant")).alias(key_col)).agg(
        F.sum("copies").alias(copies_col)
    )
    join_key = _document_key(F.hash(coalesce("text", lit(""))))
    sampled = (
        documents.withColumn(key_col, join_key)
        .dropDuplicates([key_col])
        .join(copy_counts.filter(col(copies_col) > 0), key_col)
    )
    return sampled.withColumn("copy", explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _key(value: Column) -> Column:
    """Build a null-safe join key."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _document_key(text_hash: Column) -> Column:
    """Build a string key from the text hash, id and source. Unlike a struct, it lets a join reuse a groupBy shuffle."""
    return concat_ws(":", text_hash, _key(col("doc_id")), _key(col("source")))


def _compute_source_targets(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute target word counts by water-filling: raise the words per unit weight until no more sources are capped."""
    max_words = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (scale * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.select(
                "source_key",
                "source_size",
                least(col("weight") * level, max_words).alias("target"),
            )
        level = next_level


def _balance_rates(cells: DataFrame, max_copies: int) -> DataFrame:
    """Compute the sampling `rate` of each (source, stratum) cell using damped Newton steps on the dual."""
    stratum_sizes = cells.groupBy("stratum_key").agg(F.sum("cell_size").alias("size"))
    top_strata = [
        key
        for key, _ in stratum_sizes.orderBy(desc("size"), "stratum_key").take(
            _MAX_STRATA
        )
    ]
    stratum_index = array_position(
        lit(top_strata).cast("array<string>"), col("stratum_key")
    ).cast("int")
    cells = cells.withColumn("stratum", stratum_index)

    multipliers = np.zeros(len(top_strata) + 1)
    dual = _evaluate_dual(cells, multipliers, max_copies)
    while np.abs(dual.gradient).max() > _TOLERANCE:
        step = -np.linalg.solve(dual.hessian, dual.gradient)
        while not (
            trial_dual := _evaluate_dual(cells, multipliers + step, max_copies)
        ).value <= (dual.value + 0.1 * dual.gradient @ step + 1e-12):
            step /= 2
        multipliers, dual = multipliers + step, trial_dual
    # Floating-point sums vary slightly between runs; round the multipliers so this doesn't affect copy counts.
    return _compute_tilted_rates(cells, multipliers.round(8), max_copies)


def _compute_tilted_rates(
    cells: DataFrame, multipliers: np.ndarray, max_copies: int
) -> DataFrame:
    """Add the sampling `rate` at which each source meets its target, given the stratum multipliers.

    A candidate scaling factor is computed for each cell, assuming all cells with a higher tilt are capped. Each source
    uses its largest candidate.
    """
    source_window = Window.partitionBy("source_key")
    uncapped_window = source_window.orderBy("tilt")
    capped_size = col("source_size") - F.sum("cell_size").over(uncapped_window)
    tilted_size = F.sum(col("cell_size") * col("tilt")).over(uncapped_window)
    candidate_factor = try_divide(col("target") - max_copies * capped_size, tilted_size)
    return (
        cells.withColumn("tilt", get(lit(np.exp(multipliers).tolist()), col("stratum")))
        .withColumn("factor", greatest(candidate_factor, lit(0.0)))
        .withColumn(
            "rate",
            least(
                F.max("factor").over(source_window) * col("tilt"),
                lit(float(max_copies)),
            ),
        )
        .drop("tilt", "factor")
    )


def _evaluate_dual(cells: DataFrame, multipliers: np.ndarray, max_copies: int) -> _Dual:
    """Evaluate the dual objective, gradient and Hessian at the stratum multipliers, normalised by mix word count."""
    mass = col("cell_size") * col("rate")
    uncapped_mass = when(col("rate") < max_copies - _ROUNDING_EPSILON, mass)
    terms = {
        "size": col("cell_size"),
        "mass": mass,
        "free": uncapped_mass,
        "entropy": mass * log("rate"),
    }
    source_window = Window.partitionBy("source_key")
    coupling = try_divide(col("free") * col("other.free"), "source_free")
    pair_sums = (
        _compute_tilted_rates(cells, multipliers, max_copies)
        .groupBy("source_key", "stratum")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .withColumn("source_free", F.sum("free").over(source_window))
        .withColumn(
            "others", collect_list(struct("stratum", "free")).over(source_window)
        )
        .withColumn("other", explode("others"))
        .groupBy("stratum", col("other.stratum").alias("other_stratum"))
        .agg(*(F.sum(term) for term in (coupling, *terms)))
        .collect()
    )
    matrices = np.zeros((1 + len(terms), len(multipliers), len(multipliers)))
    for stratum, other_stratum, *values in pair_sums:
        matrices[:, stratum, other_stratum] = [value or 0 for value in values]
    sizes, masses, uncapped_masses, entropies = (
        matrix.diagonal() for matrix in matrices[1:]
    )
    total_words = masses.sum()
    if not total_words:
        return _Dual(0.0, np.zeros_like(multipliers), np.eye(len(multipliers)))
    share_residuals = masses / total_words - sizes / sizes.sum()
    return _Dual(
        multipliers @ (share_residuals + _RIDGE / 2 * multipliers)
        - entropies.sum() / total_words,
        share_residuals + _RIDGE * multipliers,
        (np.diag(uncapped_masses) - matrices[0]) / total_words
        + _RIDGE * np.eye(len(multipliers)),
    )


def _round_to_copies(documents: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign each row floor(`rate`) copies, then Pareto-sample rows for one extra copy to meet each source's target."""
    base_copies = floor(col("rate") + _ROUNDING_EPSILON)
    fraction = when(
        col("rate") - base_copies > _ROUNDING_EPSILON, col("rate") - base_copies
    )
    remaining_words = F.round(
        F.sum(col("cell_size") * fraction).over(Window.partitionBy("source_key")), 3
    )
    with_rates = salted_lookup_join(
        documents,
        cells.withColumn("missing", remaining_words),
        ["source_key", "stratum_key"],
        spread_by="doc_id",
    )
    uniform = (shiftrightunsigned(xxhash64("doc_id", "variant"), 12) + 0.5) / 2.0**52
    priority = coalesce(
        uniform / (1 - uniform) * (1 - fraction) / fraction, lit(float("inf"))
    )
    partitioned = range_partition_and_sort(
        with_rates.withColumn("priority", priority),
        ["priority", "doc_id"],
        ["source_key"],
    )
    with_running_totals = add_preceding_aggregates(
        partitioned, ["source_key"], ahead=(F.sum, col("size"))
    )
    has_extra_copy = fraction.isNotNull() & (
        coalesce("ahead", lit(0)) + col("size") / 2 < col("missing")
    )
    plan = with_running_totals.withColumn(
        "copies", base_copies + has_extra_copy.cast("bigint")
    ).withColumn("taken", expr("copies * size"))
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        "taken",
        "variant",
    )
